"""Linear-chain conditional random fields over hashed features, many chains at a time."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Model(NamedTuple):
    weights: np.ndarray  # bucket by label
    transitions: np.ndarray  # label by next label


def emissions(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Label scores of positions from their feature buckets; bucket 0 stands for no feature."""
    return weights[features].sum(axis=-2)


def forward_backward(scores: np.ndarray, real: np.ndarray, transitions: np.ndarray, moves: bool = True) -> tuple[np.ndarray, np.ndarray | None]:
    """Label probabilities of every position, and (if asked for) expected transitions, for chains (chain, position, label).

    ``real`` marks the positions that exist; the others fill up the ends of short chains.
    """
    follows = np.exp(transitions)
    likely = np.exp(scores - scores.max(axis=-1, keepdims=True))
    ahead, behind = np.empty_like(likely), np.ones_like(likely)
    ahead[:, 0] = likely[:, 0] / likely[:, 0].sum(axis=-1, keepdims=True)
    for t in range(1, scores.shape[1]):
        now = (ahead[:, t - 1] @ follows) * likely[:, t]
        ahead[:, t] = np.where(real[:, t, None], now / now.sum(axis=-1, keepdims=True), ahead[:, t - 1])
    for t in range(scores.shape[1] - 2, -1, -1):
        now = (likely[:, t + 1] * behind[:, t + 1]) @ follows.T
        behind[:, t] = np.where(real[:, t + 1, None], now / now.sum(axis=-1, keepdims=True), 1.0)
    both = ahead * behind
    both /= both.sum(axis=-1, keepdims=True)
    if not moves:
        return both, None
    pairs = ahead[:, :-1, :, None] * follows * (likely * behind)[:, 1:, None, :]
    pairs = pairs / pairs.sum(axis=(-1, -2), keepdims=True) * real[:, 1:, None, None]
    return both, pairs.sum(axis=(0, 1))


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The most likely labels of one chain (position, label)."""
    labels, into = range(scores.shape[1]), transitions.T.tolist()
    best, came = scores[0].tolist(), []
    for now in scores[1:].tolist():
        through = [[b + move for b, move in zip(best, moves)] for moves in into]
        came.append([t.index(max(t)) for t in through])
        best = [max(through[k]) + now[k] for k in labels]
    path = [best.index(max(best))]
    for back in reversed(came):
        path.append(back[path[-1]])
    return np.array(path[::-1])


def fit(features: np.ndarray, labels: np.ndarray, n_labels: int, buckets: int, passes: int = 12, batch: int = 64, rate: float = 0.3) -> Model:
    """Maximise the likelihood of ``labels`` (chain, position; -1 where a chain has ended) by adaptive gradient steps."""
    rng = np.random.default_rng(5)
    weights, transitions = np.zeros((buckets, n_labels)), np.zeros((n_labels, n_labels))
    seen, seen_moves = np.full(weights.shape, 1e-2), np.full(transitions.shape, 1e-2)
    for _ in range(passes):
        order = rng.permutation(len(labels))
        for rows in np.split(order, range(batch, len(order), batch)):
            f, y = features[rows], labels[rows]
            real = y >= 0
            chance, moves = forward_backward(emissions(weights, f), real, transitions)
            error = (np.eye(n_labels)[y] - chance)[real] / len(rows)
            flat = f[real]
            used, place = np.unique(flat, return_inverse=True)
            place = place.reshape(-1)
            slope = np.stack([np.bincount(place, np.repeat(error[:, k], flat.shape[1]), len(used)) for k in range(n_labels)], axis=1)
            slope -= 1e-4 * weights[used]
            slope[used == 0] = 0
            seen[used] += slope**2
            weights[used] += rate * slope / np.sqrt(seen[used])
            both = real[:, 1:]
            slope = (np.bincount((y[:, :-1] * n_labels + y[:, 1:])[both], minlength=n_labels**2).reshape(n_labels, n_labels) - moves) / len(rows)
            seen_moves += slope**2
            transitions += rate * slope / np.sqrt(seen_moves)
    return Model(weights.astype(np.float32), transitions)
