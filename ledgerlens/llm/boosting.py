"""Gradient-boosted trees on binned features, with logistic loss.

A tree grows level by level from sums over all cases.  The sums are whole numbers, so
they can be added up in any order, by any number of tasks, and always give the same trees.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Slopes and curvatures are summed in units of 1 / UNIT.
UNIT = 1 << 24


class BoostedTrees:
    """Trees of ``depth`` splits on binned features, fitted one after another to what
    the earlier ones leave.  Small enough to be sent to every task."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32, least: float = 5.0):
        self.count, self.depth, self.rate, self.bins, self.least = trees, depth, rate, bins, least
        self.edges: list[np.ndarray] = []
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.start, self.level = 0.0, 0

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(self.edges)], axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """``x``: a row of numbers for each case; ``y``: 0 or 1, both present."""
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins)[1:-1])) for c in x.T]
        binned = self.binned(x)
        return self.learn(y.mean(), lambda: self.totals(binned, y, np.ones(len(y))))

    def learn(self, share: float, totals: Callable[[], np.ndarray]) -> BoostedTrees:
        """Fit to cases that only ``totals`` sees: it returns the sum of :meth:`totals`
        over them, each time for the level that is open.  ``share`` of them are 1."""
        share = np.clip(share, 1e-4, 1 - 1e-4)
        self.start = float(np.log(share / (1 - share)))
        nodes = 2 ** (self.depth + 1) - 1
        for _ in range(self.count):
            self.trees.append((np.full(nodes, -1), np.zeros(nodes, int), np.zeros(nodes)))
            for self.level in range(self.depth):
                self._split(totals())
        return self

    def totals(self, binned: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Sums of slope, curvature and weight by node of the open level, feature and bin."""
        chance = 1 / (1 + np.exp(-self._score(binned, self.trees[:-1])))
        node = self._leaf(binned, self.trees[-1], self.level) - (2 ** self.level - 1)
        here, nodes = node >= 0, 2 ** self.level
        sums = np.zeros((3, nodes, binned.shape[1], self.bins), np.int64)
        for i, part in enumerate((y - chance, chance * (1 - chance), np.ones(len(y)))):
            part = (np.rint(part * UNIT) * weight if i < 2 else weight)[here]
            for j in range(binned.shape[1]):
                cell = node[here] * self.bins + binned[here, j]
                sums[i, :, j] = np.bincount(cell, part, nodes * self.bins).reshape(nodes, self.bins)
        return sums

    def _split(self, sums: np.ndarray) -> None:
        """Split the nodes of the open level where that gains most."""
        feature, cut, value = self.trees[-1]
        worth = lambda g, h: self.rate * g / (h + 1)
        for i in range(sums.shape[1]):
            node = 2 ** self.level - 1 + i
            g, h, n = sums[0, i] / UNIT, sums[1, i] / UNIT, sums[2, i]
            all_g, all_h, all_n = g[0].sum(), h[0].sum(), n[0].sum()
            if not all_n:
                continue
            value[node] = worth(all_g, all_h)
            left_g, left_h, left_n = (np.cumsum(part, axis=1)[:, :-1] for part in (g, h, n))
            gain = left_g ** 2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g ** 2 / (all_h + 1)
            gain[(left_n < self.least) | (all_n - left_n < self.least)] = 0
            if gain.max() > 1e-6:
                j, at = np.unravel_index(gain.argmax(), gain.shape)
                feature[node], cut[node] = j, at
                value[2 * node + 1] = worth(left_g[j, at], left_h[j, at])
                value[2 * node + 2] = worth(all_g - left_g[j, at], all_h - left_h[j, at])

    @staticmethod
    def _leaf(binned: np.ndarray, tree: tuple[np.ndarray, np.ndarray, np.ndarray], depth: int) -> np.ndarray:
        """Node that each case reaches in ``depth`` steps."""
        feature, cut, _ = tree
        at, rows = np.zeros(len(binned), int), np.arange(len(binned))
        for _ in range(depth):
            j = feature[at]
            at = np.where(j >= 0, 2 * at + 1 + (binned[rows, np.maximum(j, 0)] > cut[at]), at)
        return at

    def _score(self, binned: np.ndarray, trees: list) -> np.ndarray:
        score = np.full(len(binned), self.start)
        for tree in trees:
            score += tree[2][self._leaf(binned, tree, self.depth)]
        return score

    def chance(self, x: np.ndarray) -> np.ndarray:
        """Estimated probability of 1 for each row."""
        return self.binned_chance(self.binned(x))

    def binned_chance(self, binned: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._score(binned, self.trees)))


def precise_threshold(chance: np.ndarray, truth: np.ndarray, precision: float, weight: np.ndarray | None = None) -> float:
    """Lowest threshold from which on at least ``precision`` of the cases are true;
    above 1 if there is none.  A case counts ``weight`` times."""
    order = np.argsort(-chance, kind="stable")
    weight = (np.ones(len(chance)) if weight is None else weight)[order]
    right = np.cumsum(truth[order] * weight) / np.cumsum(weight)
    last = np.append(chance[order][1:] != chance[order][:-1], True) if len(order) else np.zeros(0, bool)
    good = np.flatnonzero((right >= precision) & last)
    return float(chance[order][good[-1]]) if len(good) else 2.0
