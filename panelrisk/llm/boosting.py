"""Small gradient-boosted trees for candidate spans: two-level trees on a few hundred to thousands of rows."""

from __future__ import annotations

import numpy as np


def _best_cut(x: np.ndarray, slope: np.ndarray, weight: np.ndarray, cuts: list[np.ndarray]) -> tuple[float, int, float]:
    """Gain, column and threshold of the best split of the rows."""
    best = (0.0, 0, np.inf)
    whole = slope.sum() ** 2 / (weight.sum() + 1)
    for column, at in enumerate(cuts):
        left = x[:, column, None] <= at
        g, h = slope @ left, weight @ left
        gain = g**2 / (h + 1) + (slope.sum() - g) ** 2 / (weight.sum() - h + 1) - whole
        if len(at) and gain.max() > best[0]:
            best = (float(gain.max()), column, float(at[gain.argmax()]))
    return best


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, rate: float = 0.3) -> np.ndarray:
    """Rows (column, threshold, column if low, threshold, column if high, threshold, four leaf values)."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 17)[:-1])) for column in x.T]
    odds, grown = np.zeros(len(x)), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, weight = y - p, p * (1 - p)
        _, column, at = _best_cut(x, slope, weight, cuts)
        tree, leaves = [column, at], []
        for side in (x[:, column] <= at, x[:, column] > at):
            _, below, below_at = _best_cut(x[side], slope[side], weight[side], cuts)
            tree += [below, below_at]
            for leaf in (side & (x[:, below] <= below_at), side & (x[:, below] > below_at)):
                leaves.append(rate * slope[leaf].sum() / (weight[leaf].sum() + 1))
        grown.append(tree + leaves)
        odds += predict_odds(np.array(grown[-1:]), x)
    return np.array(grown)


def predict_odds(trees: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Log-odds of each row."""
    odds = np.zeros(len(x))
    for column, at, low, low_at, high, high_at, *leaves in trees:
        upper = x[:, int(column)] > at
        right = np.where(upper, x[:, int(high)] > high_at, x[:, int(low)] > low_at)
        odds += np.array(leaves)[2 * upper + right]
    return odds
