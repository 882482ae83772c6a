"""Gradient-boosted trees over histograms, for two classes, in numpy.

Every feature is cut into at most 64 bins.  All trees are complete binary
trees of one depth, so a model is three arrays (feature and bound of each inner
node, value of each leaf) and a whole batch of rows walks down all trees with
one indexing step per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    feature: np.ndarray  # trees x inner nodes
    bound: np.ndarray  # trees x inner nodes; a value above it goes right
    leaf: np.ndarray  # trees x leaves
    start: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 of each row."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), dtype=np.int64)
        each = np.arange(len(rows))[:, None]
        inner = self.feature.shape[1]
        while len(trees) and node.size and node[0, 0] < inner:
            right = rows[each, self.feature[trees, node]] > self.bound[trees, node]
            node = 2 * node + 1 + right
        total = self.start + (self.leaf[trees, node - inner].sum(axis=1) if len(trees) else np.zeros(len(rows)))
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, ridge: float = 1.0) -> Trees:
    """Fit to ``rows`` (a float matrix) and ``labels`` (0 or 1).

    Without rows the probability is one half everywhere; with one class only,
    it is near that class everywhere.
    """
    inner, n, width = (1 << depth) - 1, len(rows), rows.shape[1]
    start = float(np.log((labels.sum() + 0.5) / (n - labels.sum() + 0.5)))
    if n == 0 or labels.min() == labels.max():
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    bounds = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)  # bins - 1 bounds for each feature
    binned = np.stack([np.searchsorted(bounds[:, f], rows[:, f], side="left") for f in range(width)], axis=1)
    offsets = np.arange(width) * BINS
    total = np.full(n, start)
    features, cuts, leaves = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(n, dtype=np.int64)
        feature, cut = np.zeros(inner, int), np.full(inner, np.inf)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            cell = ((node - first)[:, None] * width * BINS + offsets + binned).ravel()
            size = count * width * BINS
            sums = [np.bincount(cell, np.repeat(v, width), size).reshape(count, width, BINS) for v in (slope, curve)]
            left_s, left_c = (v.cumsum(axis=2)[:, :, :-1] for v in sums)
            all_s, all_c = (v.sum(axis=2, keepdims=True) for v in sums)
            gain = (
                left_s**2 / (left_c + ridge)
                + (all_s - left_s) ** 2 / (all_c - left_c + ridge)
                - all_s**2 / (all_c + ridge)
            ).reshape(count, -1)
            best = gain.argmax(axis=1)
            worth = gain[np.arange(count), best] > 1e-9
            chosen, bin_of = best // (BINS - 1), best % (BINS - 1)
            feature[first : first + count] = chosen
            cut[first : first + count] = np.where(worth, bounds[bin_of, chosen], np.inf)
            node = 2 * node + 1 + (rows[np.arange(n), feature[node]] > cut[node])
        where = node - inner
        value = rate * np.bincount(where, slope, inner + 1) / (np.bincount(where, curve, inner + 1) + ridge)
        total += value[where]
        features.append(feature), cuts.append(cut), leaves.append(value)
    return Trees(np.array(features), np.array(cuts), np.array(leaves), start)
