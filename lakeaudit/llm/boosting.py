"""Small gradient-boosted trees for yes-or-no questions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete trees of equal depth: in each inner node a feature and the limit that
    leads to the right, and in each leaf what it adds to the log odds."""
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    start: float

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """The probability of a yes for each row of features."""
        node = np.zeros((len(rows), len(self.features)), np.int64)
        tree = np.arange(len(self.features))
        each = np.arange(len(rows))[:, None]
        inner = self.features.shape[1]
        while inner > 0:
            right = rows[each, self.features[tree, node]] > self.limits[tree, node]
            node = 2 * node + 1 + right
            inner = (inner - 1) // 2
        total = self.start + self.leaves[tree, node - self.features.shape[1]].sum(1)
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def boost(rows: np.ndarray, answers: np.ndarray, trees: int = 80, depth: int = 3, rate: float = 0.2,
          bins: int = 32, shrink: float = 1.0) -> Trees:
    """Fit to ``answers`` (0 or 1), each tree to the gradient that the ones before it leave."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T)], 1)
    width, inner = bins + 1, 2 ** depth - 1
    share = np.clip(answers.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total = np.full(len(rows), start)
    features, limits = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = answers - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            best = np.full(count, 1e-6)
            split = np.full(count, width)
            for f in range(rows.shape[1]):
                place = (node - first) * width + binned[:, f]
                g = np.bincount(place, slope, count * width).reshape(count, width).cumsum(1)
                h = np.bincount(place, curve, count * width).reshape(count, width).cumsum(1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = (g ** 2 / (h + shrink) + (all_g - g) ** 2 / (all_h - h + shrink)
                        - all_g ** 2 / (all_h + shrink))[:, :len(cuts[f])]
                at = gain.argmax(1)
                found = gain[np.arange(count), at]
                better = found > best
                best = np.where(better, found, best)
                features[t, first:first + count][better] = f
                limits[t, first:first + count][better] = cuts[f][at[better]]
                split[better] = at[better]
            chosen = features[t, node]
            node = 2 * node + 1 + (binned[np.arange(len(rows)), chosen] > split[node - first])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        leaves[t] = rate * g / (h + shrink)
        total += leaves[t, leaf]
    return Trees(features, limits, leaves, start)
