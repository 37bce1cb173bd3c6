"""Multi-output random forest regression.

MLlib's forest supports a single target and shuffles a dense histogram for every node, regardless of its row count.
Here one job expands all trees, and the shards send a node's reducer whichever is smaller: histograms or raw rows.
The reducer splits a large node once. For a small node it receives all the rows and builds the entire subtree, following
Panda, Herbach, Basu and Bayardo (2009). Nodes are shuffled in batches of bounded size, so deep levels do not produce
many tiny records and no task ever holds all the rows. Subtrees of small nodes use histogram subtraction: only the
smaller sibling's histogram is computed from rows, and subtracting it from the parent's gives the other's.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast

from zonewatt.models.family import TrainingSet
from zonewatt.models.shards import Arrays, Shard, freeze_gc, keep, broadcast_parameters
from zonewatt.models.trees import (
    LEAF_THRESHOLD,
    TreeRouter,
    TreeFamily,
    compute_bin_edges,
    histograms,
    can_split,
    create_leaves,
    build_node_table,
    root_keys,
    prune_to_leaves,
    split_nodes,
    to_bins,
    get_tree_ids,
)

# Node batch limits: the approximate total row count for small nodes, or the node count for large nodes.
_NODE_BATCH_ROWS = 1 << 20
_LARGE_NODES_PER_BATCH = 64
# A node's histogram uses about as much memory as this many rows per bin.
_ROWS_PER_BIN = 20
# Trees are grown in groups with at most this many nodes, which bounds the result size of one job.
_GROUP_NODES = 1 << 21
# Per-task memory limit for a group's bootstrap counts, which take one byte per tree and row.
_BOOTSTRAP_DRAWS_PER_GROUP = 1 << 27
# Maximum row count of a small node, as a multiple of the shard size.
_SMALL_NODE_SHARDS = 8
# Chunk sizes for splitting nodes and building histograms, chosen so that the arrays fit in the CPU cache.
_NODES_PER_CHUNK = 16
_ROWS_PER_CHUNK = 1 << 15
# The shuffle buffers by record count rather than by size, so rows are sent in small chunks.
_MESSAGE_ROWS = 1 << 12


class _NodeBatch(NamedTuple):
    """A contiguous slice of the frontier: nodes of one tree that are either all small or all large."""

    start: int
    size: int
    is_small: bool


class _WeightedRows(NamedTuple):
    """Training rows, along the first axis of each array. ``weights`` holds their bootstrap counts for one tree."""

    bins: np.ndarray
    weights: np.ndarray
    targets: np.ndarray

    def at(self, indices: np.ndarray) -> _WeightedRows:
        return _WeightedRows(*(array.take(indices, axis=0) for array in self))

    def weighted(self) -> list[np.ndarray]:
        weights = self.weights.astype(np.float64)
        return [weights, *(weights * target for target in self.targets.T)]


class _BootstrappedShard(NamedTuple):
    """A shard's binned features (one matrix row per feature), targets, and bootstrap counts keyed by tree ID."""

    bins: np.ndarray
    targets: np.ndarray
    weights: dict[int, np.ndarray]


class _PartialAggregate(NamedTuple):
    """A partial aggregate for a node batch: histograms, plus raw rows not yet included in them.

    Each entry in ``parts`` pairs the rows' node indices within the batch with the rows themselves.
    """

    histograms: np.ndarray | int
    parts: list[tuple[np.ndarray, _WeightedRows]]

    def rows(self, node_count: int) -> tuple[_WeightedRows, list[np.ndarray]]:
        """Return the concatenated rows and the row indices for each node."""
        node_indices, parts = zip(*self.parts)
        return _WeightedRows(*map(np.concatenate, zip(*parts))), _group_indices(
            np.concatenate(node_indices), node_count
        )


def _group_indices(group_ids: np.ndarray, count: int) -> list[np.ndarray]:
    """Return the indices at which each ID below ``count`` occurs in ``group_ids``."""
    return np.split(
        np.argsort(group_ids, kind="stable"),
        np.bincount(group_ids, minlength=count).cumsum(),
    )[:count]


def _iter_chunks(values: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    return (
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    )


@dataclass(frozen=True)
class RandomForest(TreeFamily):
    """Bagged regression trees that consider every feature at every split."""

    max_depth: int = 15

    def fit(self, data: TrainingSet) -> Arrays:
        max_nodes = 2 * min(
            2**self.max_depth, data.train_rows // self.min_leaf_rows + 1
        )
        with self.shards(data) as shards:
            groups_per_tree = max(
                max_nodes / _GROUP_NODES,
                data.train_rows
                / shards.getNumPartitions()
                / _BOOTSTRAP_DRAWS_PER_GROUP,
            )
            groups = np.array_split(
                np.arange(self.trees),
                min(self.trees, math.ceil(self.trees * groups_per_tree)),
            )
            edges = compute_bin_edges(shards, self.max_bins)
            nodes = np.concatenate(
                [self._grow_trees(data, shards, edges, group) for group in groups]
            )
        nodes["value"] /= len(np.unique(get_tree_ids(nodes)))
        return {"edges": edges, "nodes": nodes, "base": np.zeros(data.target_count)}

    def _grow_trees(
        self,
        data: TrainingSet,
        shards: RDD[Shard],
        edges: np.ndarray,
        tree_ids: np.ndarray,
    ) -> np.ndarray:
        """Build the node table for ``tree_ids``. Executors receive only the nodes that route rows to the frontier."""
        spark = data.train.sparkSession
        node_tables = [create_leaves(tree_ids[:0], data.target_count)]
        routing_nodes = frontier = create_leaves(root_keys(tree_ids), data.target_count)
        frontier["rows"] = data.train_rows
        bootstrapped = keep(shards.map(partial(self._draw, edges, tree_ids.tolist())))
        while len(frontier):
            plan = self._bundled(
                frontier, min(_NODE_BATCH_ROWS, data.train_rows // 8 + 1)
            )
            plan_bc = broadcast_parameters(spark, {**plan, "nodes": routing_nodes})
            workload_rows = np.minimum(
                frontier["rows"], _SMALL_NODE_SHARDS * self.rows_per_shard
            ).sum()
            task_count = max(
                spark.sparkContext.defaultParallelism,
                math.ceil(workload_rows / (4 * _NODE_BATCH_ROWS)),
            )
            aggregates = bootstrapped.mapPartitions(
                partial(self._pieces, plan_bc)
            ).partitionBy(min(task_count, len(plan["bundles"])))
            results = aggregates.mapPartitions(partial(self._grow, plan_bc)).collect()
            plan_bc.destroy()
            prior_nodes = routing_nodes[~np.isin(routing_nodes["key"], frontier["key"])]
            finalized, frontier = (
                np.concatenate([frontier[:0], *(pair[i] for pair in results)])
                for i in (0, 1)
            )
            node_tables.append(finalized)
            if len(frontier):
                routing_nodes = prune_to_leaves(
                    frontier, build_node_table([prior_nodes, finalized, frontier])
                )
        bootstrapped.unpersist()
        return build_node_table(node_tables)

    def bootstrap(self, tree_id: int, shard: Shard) -> np.ndarray:
        """Return each row's bootstrap count for a tree. Poisson sampling needs no coordination between shards."""
        return (
            np.random.default_rng([self.seed, tree_id, shard.number])
            .poisson(1, len(shard.inputs))
            .astype(np.uint8)
        )

    def _draw(
        self, edges: np.ndarray, tree_ids: Sequence[int], shard: Shard
    ) -> _BootstrappedShard:
        weights = {tree_id: self.bootstrap(tree_id, shard) for tree_id in tree_ids}
        return _BootstrappedShard(to_bins(shard.inputs, edges), shard.targets, weights)

    def _bundled(self, frontier: np.ndarray, batch_rows: int) -> Arrays:
        """Sort and batch the ``frontier``. The ``bundles`` matrix has one row of ``_NodeBatch`` fields per batch."""
        is_small = frontier["rows"] <= min(
            _SMALL_NODE_SHARDS * self.rows_per_shard, 2 * batch_rows
        )
        order = np.lexsort([frontier["key"], is_small, get_tree_ids(frontier)])
        frontier = frontier[order]
        is_small = is_small[order]
        cumulative_load = np.where(
            is_small, frontier["rows"] / batch_rows, 1 / _LARGE_NODES_PER_BATCH
        ).cumsum()
        batch_keys = np.column_stack(
            [get_tree_ids(frontier), is_small, cumulative_load.astype(np.int64)]
        )
        _, starts, sizes = np.unique(
            batch_keys, axis=0, return_index=True, return_counts=True
        )
        return {
            "frontier": frontier,
            "bundles": np.column_stack([starts, sizes, is_small[starts]]),
        }

    def _pieces(
        self, plan_bc: Broadcast[Arrays], shards: Iterable[_BootstrappedShard]
    ) -> Iterator[tuple[int, _PartialAggregate]]:
        """Yield partial aggregates for one partition's shards, keyed by node batch ID."""
        freeze_gc()
        if not (shards := list(shards)):
            return
        nodes, frontier, batches = (
            plan_bc.value[name] for name in ("nodes", "frontier", "bundles")
        )
        router = TreeRouter(nodes)
        tree_ids = get_tree_ids(frontier)
        bins = np.ascontiguousarray(np.concatenate([shard.bins.T for shard in shards]))
        targets = np.concatenate([shard.targets for shard in shards])
        for tree_id, offset, count in zip(
            *np.unique(tree_ids, return_index=True, return_counts=True)
        ):
            rows = _WeightedRows(
                bins,
                np.concatenate([shard.weights[tree_id] for shard in shards]),
                targets,
            )
            position_by_node = np.full(len(nodes), count, np.min_scalar_type(count))
            position_by_node[
                np.searchsorted(nodes["key"], frontier["key"][offset : offset + count])
            ] = np.arange(count)
            root = np.searchsorted(nodes["key"], root_keys(tree_id))
            positions = np.concatenate(
                [
                    position_by_node.take(router.leaves(shard.bins, root))
                    for shard in shards
                ]
            )
            row_indices = _group_indices(
                np.maximum(
                    positions, (rows.weights == 0) * positions.dtype.type(count)
                ),
                count,
            )
            for batch_id in np.flatnonzero(tree_ids[batches[:, 0]] == tree_id).tolist():
                batch = _NodeBatch(*batches[batch_id].tolist())
                for aggregate in self._condense(
                    batch, rows, row_indices[batch.start - offset :][: batch.size]
                ):
                    yield batch_id, aggregate

    def _condense(
        self, batch: _NodeBatch, rows: _WeightedRows, row_indices: list[np.ndarray]
    ) -> Iterator[_PartialAggregate]:
        """Yield a node batch's rows in chunks or, for large nodes, their histograms if those are smaller."""
        sizes = list(map(len, row_indices))
        if (
            not batch.is_small
            and sum(sizes) >= batch.size * self.max_bins * _ROWS_PER_BIN
        ):
            yield _PartialAggregate(self._histograms(rows, row_indices), [])
            return
        node_indices = np.arange(
            batch.size, dtype=np.min_scalar_type(batch.size)
        ).repeat(sizes)
        for node_chunk, row_chunk in zip(
            _iter_chunks(node_indices, _MESSAGE_ROWS),
            _iter_chunks(np.concatenate(row_indices), _MESSAGE_ROWS),
        ):
            yield _PartialAggregate(0, [(node_chunk, rows.at(row_chunk))])

    def _histograms(
        self, rows: _WeightedRows, row_indices: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Compute node histograms, given one array of row indices per node."""
        sizes = np.array(list(map(len, row_indices)))
        result = np.empty(
            (
                2 + rows.targets.shape[1],
                len(row_indices),
                rows.bins.shape[1],
                self.max_bins,
            )
        )
        use_pairs = sizes >= 2 * self.max_bins**2
        for node in np.flatnonzero(use_pairs):
            chunks = np.array_split(
                row_indices[node],
                math.ceil(sizes[node] / max(_ROWS_PER_CHUNK, 8 * self.max_bins**2)),
            )
            result[:, node] = sum(
                self._paired_histogram(rows.at(chunk)) for chunk in chunks
            )
        if len(unpaired := np.flatnonzero(~use_pairs)):
            subset = rows.at(np.concatenate([row_indices[node] for node in unpaired]))
            node_indices = np.arange(len(unpaired)).repeat(sizes[unpaired])
            result[:, unpaired] = histograms(
                subset.bins.T,
                node_indices,
                len(unpaired),
                self.max_bins,
                subset.weighted(),
            )
        return result

    def _paired_histogram(self, rows: _WeightedRows) -> np.ndarray:
        """Compute one node's histogram two features at a time, as the marginals of their joint histogram."""
        stat_weights = [None, *rows.weighted()]
        feature_count = rows.bins.shape[1]
        bin_count = self.max_bins
        result = np.empty((len(stat_weights), feature_count, bin_count))
        for first in range(0, feature_count, 2):
            second = min(first + 1, feature_count - 1)
            joint_bins = (
                np.multiply(rows.bins[:, first], bin_count, dtype=np.intp)
                + rows.bins[:, second]
            )
            for stat_index, weights in enumerate(stat_weights):
                joint_hist = np.bincount(joint_bins, weights, bin_count**2).reshape(
                    bin_count, bin_count
                )
                result[stat_index, first], result[stat_index, second] = joint_hist.sum(
                    axis=1
                ), joint_hist.sum(axis=0)
        return result

    def _split(
        self, nodes: np.ndarray, hists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nodes with their splits, their children, and a mask of the children that can split further."""
        nodes, children = split_nodes(
            nodes, hists[0], hists[1], hists[2:], self.min_leaf_rows
        )
        return nodes, children, can_split(children, self.max_depth, self.min_leaf_rows)

    def _grow(
        self,
        plan_bc: Broadcast[Arrays],
        aggregates: Iterable[tuple[int, _PartialAggregate]],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge and expand each node batch, yielding its finalized nodes and the frontier nodes for the next job."""
        freeze_gc()
        merged: dict[int, _PartialAggregate] = {}
        for batch_id, aggregate in aggregates:
            hist_sum, parts = merged.get(batch_id, (0, []))
            parts.extend(aggregate.parts)
            merged[batch_id] = _PartialAggregate(hist_sum + aggregate.histograms, parts)
        while merged:
            batch_id, aggregate = merged.popitem()
            start, size, is_small = plan_bc.value["bundles"][batch_id].tolist()
            nodes = plan_bc.value["frontier"][start : start + size]
            if is_small:
                yield np.concatenate(
                    list(self._subtrees(nodes, *aggregate.rows(size)))
                ), nodes[:0]
            else:
                hists = aggregate.histograms + (
                    self._histograms(*aggregate.rows(size)) if aggregate.parts else 0
                )
                nodes, children, splittable = self._split(nodes, hists)
                yield np.concatenate([nodes, children[~splittable]]), children[
                    splittable
                ]

    def _subtrees(
        self, nodes: np.ndarray, rows: _WeightedRows, row_indices: list[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Build the full subtrees of small nodes from their rows, yielding the nodes and all their descendants."""
        feature_bins = np.ascontiguousarray(rows.bins.T)

        def expand_nodes(
            level: np.ndarray, row_indices: list[np.ndarray], hists: np.ndarray
        ) -> Iterator[np.ndarray]:
            level, children, splittable = self._split(level, hists)
            yield from (level, children[~splittable])
            if not splittable.any():
                return
            pair_mask = splittable.reshape(-1, 2).any(axis=1)
            parents, child_rows = (
                np.flatnonzero(level["cut"] != LEAF_THRESHOLD)[pair_mask],
                [],
            )
            children = children[pair_mask.repeat(2)]
            splittable = splittable[pair_mask.repeat(2)]
            for parent, feature, threshold in zip(
                parents, level["feature"][parents], level["cut"][parents]
            ):
                goes_right = feature_bins[feature].take(row_indices[parent]) > threshold
                child_rows += [
                    row_indices[parent].compress(~goes_right),
                    row_indices[parent].compress(goes_right),
                ]
            smaller = np.arange(0, len(children), 2) + children["rows"].reshape(
                -1, 2
            ).argmin(axis=1)
            smaller_hists = self._histograms(
                rows, [child_rows[child] for child in smaller]
            )
            larger_hists = hists.take(parents, axis=1) - smaller_hists
            # Zero out floating-point error that the subtraction leaves in empty bins.
            larger_hists[2:] *= larger_hists[0] > 0
            hists = np.concatenate([smaller_hists, larger_hists], axis=1)
            order = np.concatenate([smaller, smaller ^ 1])
            for chunk in _iter_chunks(
                np.flatnonzero(splittable[order]), _NODES_PER_CHUNK
            ):
                indices = order[chunk]
                yield from expand_nodes(
                    children[indices],
                    [child_rows[i] for i in indices],
                    hists.take(chunk, axis=1),
                )

        for start in range(0, len(nodes), _NODES_PER_CHUNK):
            chunk = slice(start, start + _NODES_PER_CHUNK)
            yield from expand_nodes(
                nodes[chunk],
                row_indices[chunk],
                self._histograms(rows, row_indices[chunk]),
            )
