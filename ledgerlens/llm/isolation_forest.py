"""Isolation forest anomaly detection: outliers take fewer random splits to isolate than inliers (Liu et al., 2008).

The trees are trained on normal examples only, since low-quality data is often common and similar enough to cause
masking. A standard tree then scores a point far outside the training data like the most extreme training point. To
avoid this, each node also stores its feature range, and a path terminates early with the probability that a split
drawn from that range, extended to include the point, would have isolated it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Added to every range, so that a value just outside a narrow range has little effect. Features are scaled to about 1.
_RANGE_MARGIN = 0.05


def mean_path_length(num_points: int) -> float:
    """Return the expected number of splits needed to isolate one of ``num_points`` points."""
    return 2 * sum(1 / k for k in range(2, num_points + 1))


@dataclass(frozen=True)
class IsolationTree:
    """An array-backed tree: node ``n`` has children ``2n`` and ``2n + 1``.

    A leaf's ``cost`` is its expected remaining path length.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    split: np.ndarray
    cost: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, rng: np.random.Generator) -> IsolationTree:
        num_nodes = 2 << math.ceil(math.log2(len(points)))
        tree = cls(np.zeros(num_nodes, np.intp), *np.zeros((4, num_nodes)))
        stack = [(1, points)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) <= 1 or 2 * node >= num_nodes:
                tree.cost[node] = mean_path_length(len(node_points))
                continue
            tree.feature[node] = rng.integers(points.shape[1])
            values = node_points[:, tree.feature[node]]
            tree.low[node], tree.high[node], tree.cost[node] = (
                values.min(),
                values.max(),
                1,
            )
            # A constant feature cannot split the points, but its range is still used for scoring.
            tree.split[node] = (
                rng.uniform(values.min(), values.max()) if np.ptp(values) else np.inf
            )
            above_split = values > tree.split[node]
            stack += [
                (2 * node, node_points[~above_split]),
                (2 * node + 1, node_points[above_split]),
            ]
        return tree

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.intp)
        rows = np.arange(len(points))
        length = np.zeros(len(points))
        reach_prob = np.ones(len(points))
        for _ in range(len(self.cost).bit_length() - 1):
            length += reach_prob * self.cost[node]
            value = points[rows, self.feature[node]]
            low = self.low[node]
            high = self.high[node]
            reach_prob *= (high - low + _RANGE_MARGIN) / (
                np.maximum(high, value) - np.minimum(low, value) + _RANGE_MARGIN
            )
            node = 2 * node + (value > self.split[node])
        return length


@dataclass(frozen=True)
class IsolationForest:
    trees: tuple[IsolationTree, ...]
    points_per_tree: int

    @classmethod
    def fit(
        cls, examples: np.ndarray, num_trees: int, points_per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on an independent subsample. With fewer than two examples, the forest has no trees."""
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(examples))
        samples = (
            rng.choice(examples, sample_size, replace=False)
            for _ in range(num_trees if sample_size > 1 else 0)
        )
        return cls(
            tuple(IsolationTree.grow(sample, rng) for sample in samples), sample_size
        )

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less for inliers, and all 0 if there are no trees."""
        if not self.trees:
            return np.zeros(len(points))
        mean_length = sum(tree.path_lengths(points) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_length / mean_path_length(self.points_per_tree))
