"""Histogram gradient-boosted trees for 0/1 targets, in numpy.

Feature values are binned once at quantiles. Each tree grows level by level from per-node
histograms of gradients, and is stored as flat arrays in heap order, so that all rows descend a
tree together with one array lookup a level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """``feature``, ``threshold``: trees x inner nodes; ``leaf``: trees x leaves; ``base``: log odds."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the target 1 for each row of features."""
        odds = np.full(len(rows), self.base)
        every, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            odds += leaf[node - inner]
        return 1 / (1 + np.exp(-odds))


def fit_forest(rows: np.ndarray, target: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
               rate: float = 0.15, smoothing: float = 2.0, least_weight: float = 1.0) -> Forest:
    """Boost ``trees`` trees of ``depth`` levels on the log loss.

    Without rows, or with one class only, the result is a constant: the smoothed share of ones.
    """
    share = (target.sum() + 1) / (len(target) + 2)
    base = float(np.log(share / (1 - share)))
    inner, width = 2**depth - 1, rows.shape[1]
    if len(np.unique(target)) < 2:
        return Forest(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, rows.T, strict=True)], axis=1)
    odds = np.full(len(rows), base)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        gradient, weight = target - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            gains = np.full((count, width, bins), -np.inf)
            for f in range(width):
                cell = (node - first) * bins + binned[:, f]
                g = np.bincount(cell, gradient, count * bins).reshape(count, bins)
                h = np.bincount(cell, weight, count * bins).reshape(count, bins)
                gl, hl = np.cumsum(g, 1), np.cumsum(h, 1)
                gr, hr = gl[:, -1:] - gl, hl[:, -1:] - hl
                gain = gl**2 / (hl + smoothing) + gr**2 / (hr + smoothing) - gl[:, -1:]**2 / (hl[:, -1:] + smoothing)
                gains[:, f] = np.where((hl >= least_weight) & (hr >= least_weight), gain, -np.inf)
            best = gains.reshape(count, -1).argmax(1)
            for k in range(count):
                f, b = divmod(int(best[k]), bins)
                if gains[k, f, b] > 1e-9 and b < len(edges[f]):
                    feature[first + k], threshold[first + k] = f, edges[f][b]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        total = np.bincount(node - inner, gradient, inner + 1)
        leaf = rate * total / (np.bincount(node - inner, weight, inner + 1) + smoothing)
        odds += leaf[node - inner]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return Forest(np.array(features), np.array(thresholds), np.array(leaves), base)
