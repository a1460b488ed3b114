"""Small gradient-boosted trees and isotonic calibration in numpy, for dense features."""

from __future__ import annotations

import numpy as np

TREES = 60
DEPTH = 3
BINS = 32
RATE = 0.2


class BoostedTrees:
    """Binary classification by trees of depth ``DEPTH`` on the logistic loss, each row counting by its weight."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, weights: np.ndarray):
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T]
        binned = np.stack([np.searchsorted(e, c) for e, c in zip(self.edges, features.T, strict=True)], axis=1)
        share = np.clip(np.average(labels, weights=weights), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        margin = np.full(len(labels), self.base)
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-margin))
            tree, leaf = self._grow(binned, weights * (chance - labels), weights * chance * (1 - chance))
            self.trees.append(tree)
            margin += tree[2][leaf]

    def _grow(self, binned: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[tuple, np.ndarray]:
        inner = (1 << DEPTH) - 1
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(binned), np.int64)
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            best, where = 1e-6, None
            g, h = slope[rows], curve[rows]
            for f, edges in enumerate(self.edges):
                if len(edges) and len(rows):
                    left_g = np.cumsum(np.bincount(binned[rows, f], g, len(edges) + 1))[:-1]
                    left_h = np.cumsum(np.bincount(binned[rows, f], h, len(edges) + 1))[:-1]
                    right_g, right_h = g.sum() - left_g, h.sum() - left_h
                    gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - g.sum() ** 2 / (h.sum() + 1)
                    if gain.max() > best:
                        best, where = gain.max(), (f, int(gain.argmax()))
            right = np.zeros(len(rows), bool)
            if where:
                feature[at], threshold[at] = where[0], self.edges[where[0]][where[1]]
                right = binned[rows, where[0]] > where[1]
            node[rows] = 2 * at + 1 + right
        leaf = node - inner
        value = -RATE * np.bincount(leaf, slope, 1 << DEPTH) / (np.bincount(leaf, curve, 1 << DEPTH) + 1)
        return (feature, threshold, value), leaf

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Log odds of label 1 for each row."""
        total, rows = np.full(len(features), self.base), np.arange(len(features))
        for feature, threshold, value in self.trees:
            node = np.zeros(len(features), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (features[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return total


def isotonic(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing curve from margin to weighted share of label 1 that fits best, as points to interpolate."""
    # Among equal margins label 1 comes first, so that they end in one block.
    order = np.lexsort((-labels, margins))
    blocks: list[list[float]] = []  # sums of weighted labels, weights and weighted margins
    for x, y, w in zip(margins[order], labels[order], weights[order], strict=True):
        blocks.append([float(w * y), float(w), float(w * x)])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    table = np.array(blocks)
    return table[:, 2] / table[:, 1], table[:, 0] / table[:, 1]
