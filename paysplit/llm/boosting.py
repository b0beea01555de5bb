"""Small gradient-boosted trees: fitted with histograms in numpy, scored as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of equal depth.  Node ``n`` sends a row to ``2n + 1``, or to ``2n + 2`` if the row's
    value of ``feature[tree, n]`` is above ``threshold[tree, n]``; ``leaf[tree]`` holds the last level's values."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the positive class of each row of a (rows, features) array."""
        margin = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            margin += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-margin))


def fit(rows: np.ndarray, positive: np.ndarray, rising: np.ndarray, n_trees: int = 40, depth: int = 3,
        rate: float = 0.25, bins: int = 48, damping: float = 5.0) -> Trees:
    """Fit trees to the logistic loss.

    ``rising`` has one number per feature: 1 if the probability may only rise with it, -1 if it may only fall,
    0 if it is free.  A split that breaks its feature's direction is not taken, and the middle of the two sides'
    values bounds everything below either side, so the whole ensemble keeps the direction.
    """
    share = np.clip(positive.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T, strict=True)])
    inner, width = 2 ** depth - 1, bins + 2
    margin = np.full(len(rows), base)
    features, thresholds, leaves = [], [], []
    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, bend = positive - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        lowest, highest = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            best = np.full(count, 1e-6)
            at = np.zeros(count, np.int64)
            middle = np.zeros(count)
            for f, bin_of in enumerate(binned):
                key = (node - first) * width + bin_of
                g, h = (np.bincount(key, x, count * width).reshape(count, width).cumsum(1) for x in (slope, bend))
                low, high = lowest[first:first + count, None], highest[first:first + count, None]
                left = np.clip(g / (h + damping), low, high)
                right = np.clip((g[:, -1:] - g) / (h[:, -1:] - h + damping), low, high)
                whole = np.clip(g[:, -1:] / (h[:, -1:] + damping), low, high)

                def gain(value, g, h):
                    return 2 * value * g - value * value * (h + damping)

                better = gain(left, g, h) + gain(right, g[:, -1:] - g, h[:, -1:] - h) - gain(whole, g[:, -1:], h[:, -1:])
                better[(right - left) * rising[f] < 0] = 0
                better[:, len(cuts[f]):] = 0
                top = better.argmax(1)
                for n in np.flatnonzero(better[np.arange(count), top] > best):
                    best[n], at[n] = better[n, top[n]], top[n]
                    feature[first + n], threshold[first + n] = f, cuts[f][top[n]]
                    middle[n] = (left[n, top[n]] + right[n, top[n]]) / 2
            for n in range(count):
                a, b = 2 * (first + n) + 1, 2 * (first + n) + 2
                lowest[[a, b]], highest[[a, b]] = lowest[first + n], highest[first + n]
                turn = rising[feature[first + n]] if np.isfinite(threshold[first + n]) else 0
                if turn:
                    highest[a if turn > 0 else b] = lowest[b if turn > 0 else a] = middle[n]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        end = node - inner
        g, h = np.bincount(end, slope, inner + 1), np.bincount(end, bend, inner + 1)
        leaf = rate * np.clip(g / (h + damping), lowest[inner:], highest[inner:])
        margin += leaf[end]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return Trees(base, np.array(features), np.array(thresholds), np.array(leaves))
