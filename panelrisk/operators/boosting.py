"""Boosted trees for one bounded sample of windows, fitted with NumPy inside a Spark task.

Trees are complete binary trees over quantile bins, grown level by level on the gradient and
curvature of the logistic or the squared loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class BagModel(NamedTuple):
    """``columns`` and ``cuts`` hold the inner nodes of each tree from the root on, ``leaves`` its log-odds."""

    depth: int
    trees: int
    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    gains: np.ndarray


def fit(x: np.ndarray, y: np.ndarray, depth: int, trees: int, step: float, bins: int = 32, ridge: float = 1.0, squared: bool = False, share: float = 1.0, seed: int = 0) -> BagModel:
    """Fit ``trees`` trees to ``y``: labels 0 and 1, or any numbers under the ``squared`` loss.

    Rows go right where a column exceeds the cut.  Each tree may use a random ``share`` of the columns.
    """
    n, d = x.shape
    rng = np.random.default_rng(seed)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    codes = np.stack([np.searchsorted(edges[:, k], x[:, k], "left") for k in range(d)], axis=1)
    by_column = np.ascontiguousarray(codes.T)

    def histograms(rows: np.ndarray | slice, columns: np.ndarray, weights: np.ndarray | None) -> np.ndarray:
        """Running sums of ``weights`` (None: of rows) over the bins of each of ``columns``."""
        out = np.zeros((d, bins))
        for k in columns:
            out[k] = np.bincount(by_column[k][rows], weights, bins)
        return out.cumsum(axis=1)

    columns, cuts, leaves = np.zeros((trees, 2**depth - 1), np.int32), np.full((trees, 2**depth - 1), np.inf), np.zeros((trees, 2**depth))
    gains, odds = np.zeros(d), np.zeros(n)
    for t in range(trees):
        chance = odds if squared else 1 / (1 + np.exp(-odds))
        slope, curve = y - chance, np.ones(n) if squared else chance * (1 - chance)
        left_out = rng.random(d) >= share
        used = np.flatnonzero(~left_out)
        used = used if len(used) else np.arange(1)
        node = np.zeros(n, np.int64)
        g = h = None
        for level in range(depth):
            width = 2**level
            above_g, above_h = g, h
            g, h = np.zeros((2, width, d, bins))
            sizes = np.bincount(node, minlength=width)
            for small in range(width) if level == 0 else (2 * k + (sizes[2 * k + 1] < sizes[2 * k]) for k in range(width // 2)):
                rows = np.flatnonzero(node == small) if level else slice(None)
                g[small] = histograms(rows, used, slope[rows])
                h[small] = histograms(rows, used, None if squared else curve[rows])
                if level:
                    # The larger of two siblings is what the smaller one leaves of their parent.
                    g[small ^ 1], h[small ^ 1] = above_g[small // 2] - g[small], above_h[small // 2] - h[small]
            whole_g, whole_h = g[:, used[:1], -1:], h[:, used[:1], -1:]
            gain = g**2 / (h + ridge) + (whole_g - g) ** 2 / (whole_h - h + ridge) - whole_g**2 / (whole_h + ridge)
            gain[:, left_out] = 0
            best = gain[:, :, :-1].reshape(width, -1).argmax(axis=1)
            column, code = best // (bins - 1), best % (bins - 1)
            won = gain[np.arange(width), column, code]
            split = won > 1e-12
            np.add.at(gains, column[split], won[split])
            at = slice(width - 1, 2 * width - 1)
            columns[t, at], cuts[t, at] = column, np.where(split, edges[code, column], np.inf)
            node = 2 * node + ((codes[np.arange(n), column[node]] > code[node]) & split[node])
        value = step * np.bincount(node, slope, 2**depth) / (np.bincount(node, curve, 2**depth) + ridge)
        leaves[t] = value
        odds += value[node]
    return BagModel(depth, trees, columns, cuts, leaves, gains)


def merged(model: BagModel) -> BagModel:
    """The same model with fewer trees: those that ask the same questions become one, with the sums of their leaves.

    Small steps fit many such trees.  Sums can differ in their last digit, as they are added in another order.
    """
    alike: dict[bytes, int] = {}
    group = [alike.setdefault(columns.tobytes() + cuts.tobytes(), len(alike)) for columns, cuts in zip(model.columns, model.cuts)]
    first = np.unique(group, return_index=True)[1]
    leaves = np.zeros((len(alike), model.leaves.shape[1]))
    np.add.at(leaves, group, model.leaves)
    return model._replace(trees=len(alike), columns=model.columns[first], cuts=model.cuts[first], leaves=leaves)


def stages(model: BagModel, x: np.ndarray) -> Iterator[np.ndarray]:
    """The sum of the leaves after each tree; one array, added to in place.

    Trees share many of their cuts.  Each cut is compared once with a whole column, and trees combine the answers.
    """
    total, by_column = np.zeros(len(x)), np.ascontiguousarray(x.T)
    known: dict[tuple[int, float], np.ndarray] = {}

    def beyond(column: int, cut: float) -> np.ndarray:
        if (column, cut) not in known:
            known[column, cut] = by_column[column] > cut
        return known[column, cut]

    for columns, cuts, leaves in zip(model.columns.tolist(), model.cuts.tolist(), model.leaves):
        ways: list[np.ndarray] = []
        leaf = np.zeros(len(x), np.min_scalar_type(2**model.depth - 1))
        for level in range(model.depth):
            at = slice(2**level - 1, 2 ** (level + 1) - 1)
            answers = [beyond(column, cut) for column, cut in zip(columns[at], cuts[at])]
            for way in reversed(ways):
                answers = [left ^ ((left ^ right) & way) for left, right in zip(answers[::2], answers[1::2])]
            ways.append(answers[0])
            leaf += leaf
            leaf += answers[0]
        total += leaves.take(leaf, mode="clip")
        yield total


def predict(model: BagModel, x: np.ndarray, squared: bool = False) -> np.ndarray:
    """Probability of label 1 for each row, or the value fitted under the ``squared`` loss."""
    total = np.zeros(len(x))
    for total in stages(model, x):
        pass
    return total if squared else 1 / (1 + np.exp(-total))
