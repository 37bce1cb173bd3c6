"""Isolation forest anomaly detection (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def _expected_depth(size: np.ndarray | int) -> np.ndarray:
    """Return the average number of random splits needed to isolate one of ``size`` points."""
    num_others = np.maximum(size - 1, 1)
    return np.where(
        size > 2,
        2 * (np.log(num_others) + np.euler_gamma) - 2 * num_others / (num_others + 1),
        size == 2,
    )


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest stored as (tree, node) arrays. Node 1 is the root, and node n has children 2n and 2n + 1.

    Each node has ``size`` samples, a split ``feature`` ranging from ``low`` to ``high``, and a threshold ``cut``.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    cut: np.ndarray
    size: np.ndarray
    resolution: float

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        trees: int,
        tree_rows: int,
        resolution: float,
        seed: int,
    ) -> IsolationForest:
        """Fit each tree on ``tree_rows`` sampled points. Differences well below ``resolution`` have little effect."""
        rng = np.random.default_rng(seed)
        sample_size = min(tree_rows, len(points))
        num_levels = math.ceil(math.log2(sample_size)) + 1
        shape = (trees, 2**num_levels)
        sample_idx = np.stack(
            [rng.choice(len(points), sample_size, replace=False) for _ in range(trees)]
        )
        feature = rng.integers(points.shape[1], size=shape, dtype=np.int16)
        split_fraction = rng.random(shape)
        low = np.full(shape, np.inf, np.float32)
        high = np.full(shape, -np.inf, np.float32)
        threshold = np.zeros(shape, np.float32)
        size = np.zeros(shape, np.int32)
        tree = np.arange(trees)[:, None]
        node = np.ones((trees, sample_size), int)
        for _ in range(num_levels):
            idx = (tree, node)
            values = points[sample_idx, feature[idx]].astype(np.float32)
            np.minimum.at(low, idx, values)
            np.maximum.at(high, idx, values)
            np.add.at(size, idx, 1)
            threshold[idx] = low[idx] + split_fraction[idx] * (high[idx] - low[idx])
            node = 2 * node + (values > threshold[idx])
        return cls(feature, low, high, threshold, size, resolution)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Anomaly scores between 0 and 1. The shorter a point's mean path, the higher its score."""
        num_trees, points = len(self.size), points.astype(np.float32)
        mean_path_length = (
            sum(self._path_lengths(tree, points) for tree in range(num_trees))
            / num_trees
        )
        return 2 ** (-mean_path_length / max(_expected_depth(self.size[0, 1]), 1))

    def _path_lengths(self, tree: int, points: np.ndarray) -> np.ndarray:
        """Return each point's expected path length as if it had been in the tree's training sample.

        A point outside a node's range would have widened that range, and a split in the gap would have isolated it.
        Without this correction, a distant outlier would score no higher than a point on the sample's boundary.
        """
        feature = self.feature[tree]
        threshold = self.cut[tree]
        size = self.size[tree]
        low, high = self.low[tree], self.high[tree]
        row = np.arange(len(points))
        node = np.ones(len(points), int)
        path_length = np.zeros(len(points))
        survival_prob = np.ones(len(points))
        for _ in range(len(size).bit_length() - 2):
            is_internal = size[node] > 1
            values = points[row, feature[node]]
            clipped = np.clip(values, low[node], high[node])
            gap = np.abs(values - clipped) * is_internal
            path_length += survival_prob * is_internal
            survival_prob *= 1 - gap / (gap + high[node] - low[node] + self.resolution)
            node = np.where(is_internal, 2 * node + (clipped > threshold[node]), node)
        return path_length + survival_prob * _expected_depth(size)[node]
