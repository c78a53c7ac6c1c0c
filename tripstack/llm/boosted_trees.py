"""A small gradient-boosted tree classifier for tables that fit one machine."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Thresholds tried for each feature.
THRESHOLDS = 24


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order: feature and threshold of inner nodes, values of leaves."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """How much likelier 1 is than 0 for each row."""
        out, inner, row = np.full(len(x), self.prior), self.features.shape[1], np.arange(len(x))
        for feature, threshold, value in zip(self.features, self.thresholds, self.values):
            node = np.zeros(len(x), dtype=np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[row, feature[node]] > threshold[node])
            out += value[node - inner]
        return out


def train_boosted_trees(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
    """Fit to labels 0 and 1 by Newton steps of the logistic loss; without both labels only their share counts."""
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    prior, inner = float(np.log(share / (1 - share))), 2**depth - 1
    cuts = np.quantile(x, np.linspace(0, 1, THRESHOLDS + 2)[1:-1], axis=0) if len(x) else np.zeros((1, x.shape[1]))
    above = (x[:, :, None] > cuts.T[None]).reshape(len(x), cuts.size).astype(np.float32)
    row = np.arange(len(x))
    score, trees = np.full(len(x), prior), []
    for _ in range(rounds if 0 < y.sum() < len(y) else 0):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = y - chance, chance * (1 - chance)
        node = np.zeros(len(x), dtype=np.int64)
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        for nodes in (range(2**level - 1, 2 ** (level + 1) - 1) for level in range(depth)):
            sums = np.zeros((2, len(nodes), len(x)), dtype=np.float32)
            sums[0, node - nodes[0], row], sums[1, node - nodes[0], row] = slope, bend
            total = sums.sum(axis=2, keepdims=True)
            right = sums @ above
            left = total - right
            (right_g, right_h), (left_g, left_h) = right, left
            gain = right_g**2 / (right_h + 1) + left_g**2 / (left_h + 1) - total[0] ** 2 / (total[1] + 1)
            best = gain.argmax(axis=1)
            splits = gain[np.arange(len(nodes)), best] > 1e-4
            feature[nodes], cut = np.divmod(best, len(cuts))
            threshold[nodes] = np.where(splits, cuts[cut, feature[nodes]], np.inf)
            at = node - nodes[0]
            node = 2 * node + 1 + ((above[row, best[at]] > 0) & splits[at])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        score += value[leaf]
        trees.append((feature, threshold, value))
    if not trees:
        return BoostedTrees(prior, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    return BoostedTrees(prior, *(np.array(part) for part in zip(*trees)))
