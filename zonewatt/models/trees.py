"""Histogram-based regression trees, shared by the random forest and boosting models.

Trees are grown level-wise from histograms that are summed across shards. All trees in a model are stored in one
sorted node table. A node's key holds its tree ID in the upper 32 bits and its position in the lower 32 bits, where
the root is 1 and the children of n are 2n and 2n + 1.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, SparkSession

from zonewatt.models.family import ModelFamily, TrainingSet
from zonewatt.models.shards import (
    Arrays,
    Shard,
    compute_exact_quantiles,
    scoring_column,
    compute_shard_count,
    sharded,
)

_POSITION_BITS = 32
# No bin exceeds this threshold, so a row that has reached a leaf stays there.
LEAF_THRESHOLD = 255
# A split's gain must exceed this fraction of the node's mean square; smaller gains are floating-point noise.
_MIN_SPLIT_GAIN = 1e-9
# With at least this many rows per node, evaluating every node of a small tree is faster than traversing it per row.
_SCAN_ROWS_PER_NODE = 64


@dataclass(frozen=True)
class TreeFamily(ModelFamily):
    """Base class for tree ensembles. Each feature is discretized into ``max_bins`` bins; splits fall on bin edges."""

    trees: int = 100
    max_depth: int = 5
    min_leaf_rows: int = 10
    max_bins: int = 64
    rows_per_shard: int = 65_536
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.trees, self.min_leaf_rows, self.rows_per_shard) < 1:
            raise ValueError("trees, min_leaf_rows and rows_per_shard must be positive")
        if not (
            1 <= self.max_depth < _POSITION_BITS
            and 2 <= self.max_bins <= LEAF_THRESHOLD + 1
        ):
            raise ValueError(
                f"max_depth must be 1 to {_POSITION_BITS - 1}, and max_bins 2 to {LEAF_THRESHOLD + 1}"
            )

    def shards(self, data: TrainingSet) -> AbstractContextManager[RDD[Shard]]:
        return sharded(
            data.train,
            compute_shard_count(data.train_rows, self.rows_per_shard),
            self.seed,
        )

    def outputs(self, spark: SparkSession, parameters: Arrays) -> Column:
        return scoring_column(spark, parameters, ensemble_predictor)


def compute_bin_edges(shards: RDD[Shard], max_bins: int) -> np.ndarray:
    """Return one row of bin edges per feature. The edges are global quantiles and do not depend on the sharding."""
    return compute_exact_quantiles(
        shards, lambda shard: shard.inputs, np.arange(1, max_bins) / max_bins
    )


def to_bins(inputs: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map each value to its bin index, returning one matrix row per feature."""
    return np.stack(
        [np.searchsorted(bounds, values) for bounds, values in zip(edges, inputs.T)]
    ).astype(np.uint8)


def create_leaves(keys: np.ndarray, output_count: int) -> np.ndarray:
    fields = [
        ("key", "i8"),
        ("feature", "u1"),
        ("cut", "u1"),
        ("rows", "i8"),
        ("value", "f4", (output_count,)),
    ]
    nodes = np.zeros(len(keys), fields)
    nodes["key"], nodes["cut"] = keys, LEAF_THRESHOLD
    return nodes


def root_keys(tree_ids: np.ndarray) -> np.ndarray:
    return tree_ids.astype(np.int64) << _POSITION_BITS | 1


def get_tree_ids(nodes: np.ndarray) -> np.ndarray:
    return nodes["key"] >> _POSITION_BITS


def _get_node_positions(nodes: np.ndarray) -> np.ndarray:
    return nodes["key"] & (1 << _POSITION_BITS) - 1


def build_node_table(node_arrays: list[np.ndarray]) -> np.ndarray:
    nodes = np.concatenate(node_arrays)
    return nodes[np.argsort(nodes["key"])]


def prune_to_leaves(leaves: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Prune a node table to the paths that lead to ``leaves``. Every branch off those paths is collapsed to a leaf."""
    tree_prefix = leaves["key"] - _get_node_positions(leaves)
    position = _get_node_positions(leaves)
    ancestors = [leaves["key"][:0]]
    while (position := position >> 1).any():
        ancestors.append((tree_prefix + position)[position > 0])
    ancestors = np.unique(np.concatenate(ancestors))
    node_positions = _get_node_positions(nodes)
    parent_or_root = nodes["key"] - node_positions + np.maximum(node_positions >> 1, 1)
    pruned = nodes[
        np.isin(parent_or_root, ancestors) | np.isin(nodes["key"], leaves["key"])
    ]
    pruned["cut"][~np.isin(pruned["key"], ancestors)] = LEAF_THRESHOLD
    return pruned


def can_split(
    nodes: np.ndarray, max_depth: int | np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    return (_get_node_positions(nodes) < 1 << max_depth) & (
        nodes["rows"] >= 2 * min_leaf_rows
    )


class TreeRouter:
    """Routes rows to the leaves of the trees in a node table."""

    def __init__(self, nodes: np.ndarray):
        keys = np.ascontiguousarray(nodes["key"])
        self.roots = np.flatnonzero(_get_node_positions(nodes) == 1)
        self._sizes = dict(
            zip(self.roots.tolist(), np.diff(self.roots, append=len(nodes)).tolist())
        )
        self._depth = int(_get_node_positions(nodes).max()).bit_length() - 1
        self._feature = nodes["feature"].astype(np.intp)
        self._cut = np.ascontiguousarray(nodes["cut"])
        left_child = np.searchsorted(keys, keys + _get_node_positions(nodes))
        self._left = np.where(
            self._cut == LEAF_THRESHOLD, np.arange(len(nodes)), left_child
        )

    def leaves(self, bins: np.ndarray, root: int) -> np.ndarray:
        """Return the node table index of the leaf that each row reaches from the node at index ``root``."""
        row_count = bins.shape[1]
        node_count = self._sizes.get(root, 0)
        if 1 < node_count <= min(256, row_count // _SCAN_ROWS_PER_NODE):
            return np.add(self._sweep(bins, root, root), root, dtype=np.intp)
        row_indices = np.arange(row_count)
        node = self._left[root] + (bins[self._feature[root]] > self._cut[root])
        for _ in range(self._depth - 1):
            goes_right = bins.take(
                self._feature.take(node) * row_count + row_indices
            ) > self._cut.take(node)
            node = self._left.take(node) + goes_right
        return node

    def _sweep(self, bins: np.ndarray, root: int, node: int) -> np.ndarray | np.uint8:
        """Return the leaf each row would reach from ``node``, as an offset from ``root`` so that it fits in a byte."""
        if self._cut[node] == LEAF_THRESHOLD:
            return np.uint8(node - root)
        left = self._sweep(bins, root, self._left[node])
        right = self._sweep(bins, root, self._left[node] + 1)
        goes_right = (bins[self._feature[node]] > self._cut[node]).view(np.uint8)
        return left ^ goes_right * (left ^ right)


def histograms(
    bins: np.ndarray,
    node_indices: np.ndarray,
    node_count: int,
    bin_count: int,
    values: Sequence[np.ndarray],
) -> np.ndarray:
    """Compute row counts followed by the sums of each of ``values``, indexed by [statistic, node, feature, bin].

    ``node_indices`` gives the node that each row belongs to.
    """
    result = np.empty((1 + len(values), node_count, len(bins), bin_count))
    node_offsets = node_indices * bin_count
    for feature, feature_bins in enumerate(bins):
        flat_indices = node_offsets + feature_bins
        for statistic, weights in enumerate([None, *values]):
            sums = np.bincount(flat_indices, weights, node_count * bin_count)
            result[statistic, :, feature] = sums.reshape(node_count, bin_count)
    return result


def split_nodes(
    nodes: np.ndarray,
    row_counts: np.ndarray,
    weights: np.ndarray,
    sums: np.ndarray,
    min_leaf_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Give each node the split that most reduces its squared error, if it has one; return them and the children.

    ``rows`` and ``weights`` are histograms indexed [node, feature, bin], and ``sums`` has one such per output.
    Every node's value is the weighted mean of its rows. Children come in pairs, in the order of their parents.
    """
    left = np.concatenate([row_counts[None], weights[None], sums]).cumsum(axis=-1)
    right = left[..., -1:] - left
    node_totals = left[:, :, 0, -1]
    left, right = (side.reshape(*side.shape[:2], -1) for side in (left, right))

    def compute_score(stats: np.ndarray) -> np.ndarray:
        return np.einsum("o...,o...->...", stats[2:], stats[2:]) / np.maximum(
            stats[1], 1
        )

    scores = np.where(
        np.minimum(left[0], right[0]) >= min_leaf_rows,
        compute_score(left) + compute_score(right),
        0,
    )
    parents = np.flatnonzero(
        scores.max(axis=1) > compute_score(node_totals) * (1 + _MIN_SPLIT_GAIN)
    )
    best_splits = scores.argmax(axis=1)[parents]

    nodes = nodes.copy()
    nodes["rows"], nodes["value"] = (
        node_totals[0],
        (node_totals[2:] / np.maximum(node_totals[1], 1)).T,
    )
    nodes["feature"][parents], nodes["cut"][parents] = np.divmod(
        best_splits, row_counts.shape[-1]
    )
    left_keys = (nodes["key"] + _get_node_positions(nodes))[parents]
    children = create_leaves(
        np.column_stack([left_keys, left_keys + 1]).ravel(), len(sums)
    )
    child_totals = np.stack(
        [left[:, parents, best_splits], right[:, parents, best_splits]], axis=-1
    ).reshape(len(left), -1)
    children["rows"], children["value"] = (
        child_totals[0],
        (child_totals[2:] / child_totals[1]).T,
    )
    return nodes, children


def ensemble_predictor(parameters: Arrays) -> Callable[[np.ndarray], np.ndarray]:
    """Build a predictor that bins inputs by ``edges`` and adds the leaf values in ``nodes`` to each output's ``base``.

    If a tree predicts fewer values than there are outputs, trees are assigned to the outputs round-robin.
    """
    nodes = parameters["nodes"]
    base = parameters["base"]
    router = TreeRouter(nodes)
    values = np.ascontiguousarray(nodes["value"])
    stages = router.roots.reshape(-1, len(base) // values.shape[1])

    def predict(inputs: np.ndarray) -> np.ndarray:
        bins = to_bins(inputs, parameters["edges"])
        predictions = np.tile(base, (len(inputs), 1))
        for roots in stages:
            predictions += np.hstack(
                [values.take(router.leaves(bins, root), axis=0) for root in roots]
            )
        return predictions

    return predict
