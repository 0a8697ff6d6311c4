"""Gradient-boosted trees for small training sets, evaluated in bulk by numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEPTH, TREES, RATE, SPLITS, MIN_ROWS = 3, 40, 0.3, 16, 4


class Node(NamedTuple):
    """A split at ``feature <= limit``, or a leaf whose ``value`` is added to the score."""

    value: float
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.low is None:
            return np.full(len(x), self.value)
        return np.where(x[:, self.feature] <= self.limit, self.low.predict(x), self.high.predict(x))


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int) -> Node:
    """The tree whose leaves lower the loss most, given its first and second derivatives."""
    total, weight = slope.sum(), curve.sum() + 1
    best, choice = total ** 2 / weight + 1e-6, None
    for feature in range(x.shape[1] if depth else 0):
        values = np.unique(x[:, feature])[:-1]
        for limit in values[:: max(1, len(values) // SPLITS)]:
            low = x[:, feature] <= limit
            if MIN_ROWS <= low.sum() <= len(x) - MIN_ROWS:
                s, c = slope[low].sum(), curve[low].sum()
                gain = s ** 2 / (c + 1) + (total - s) ** 2 / (weight - c)
                if gain > best:
                    best, choice = gain, (feature, float(limit), low)
    if choice is None:
        return Node(RATE * total / weight)
    feature, limit, low = choice
    return Node(0.0, feature, limit, _grow(x[low], slope[low], curve[low], depth - 1),
                _grow(x[~low], slope[~low], curve[~low], depth - 1))


class BoostedTrees(NamedTuple):
    start: float
    trees: list[Node]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row, also without any tree."""
        total = np.full(len(x), self.start) + sum(t.predict(x) for t in self.trees)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_trees(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = BoostedTrees(float(np.log(share / (1 - share))), [])
    for _ in range(TREES if len(y) else 0):
        p = model.predict(x)
        model.trees.append(_grow(x, y - p, p * (1 - p), DEPTH))
    return model
