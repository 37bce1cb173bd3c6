"""Gradient-boosted trees for squared error or for quantiles (Friedman, 2001).

MLlib's booster has no quantile loss, and passes over the data once per level of every tree of every target. Here each
target, level or candidate setting is a lane, and one pass grows a level of every lane's tree. Each tree is fitted to
what the trees before it left, so a lane is exactly the model that it would be alone. Of two sibling nodes only the
smaller is measured; the other's histogram is the rest of their parent's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from zonewatt.models.family import TrainingSet
from zonewatt.models.shards import (
    Arrays,
    Shard,
    freeze_gc,
    keep,
    compute_weighted_mean,
    compute_exact_quantiles,
    sum_over,
)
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
    split_nodes,
    to_bins,
    get_tree_ids,
)
from zonewatt.session import get_shared_folder

_STAGES_PER_CHECKPOINT = 10
_RESIDUAL_RESOLUTION = 1e-5
_BUCKET_BITS = 32


class BoosterSpec(NamedTuple):
    """One booster: the position of its target, its quantile level (None for squared error) and its settings."""

    target: int
    level: float | None
    max_depth: int
    learning_rate: float


class _ShardState(NamedTuple):
    """A shard's binned features and its residual matrix, which has one row per booster."""

    bins: np.ndarray
    residuals: np.ndarray


class _ResidualHistogram(NamedTuple):
    """Sparse residual ``counts`` over sorted cells, each packing a leaf's node table index and a bucket.

    The cells are delta-encoded in ``steps`` so that they compress well in a shuffle.
    """

    steps: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray, counts: np.ndarray) -> _ResidualHistogram:
        return cls(
            np.diff(cells, prepend=0),
            counts.astype(np.min_scalar_type(int(counts.max()))),
        )

    def cells(self) -> np.ndarray:
        return self.steps.cumsum()

    def merged(self, other: _ResidualHistogram) -> _ResidualHistogram:
        cells = np.concatenate([self.cells(), other.cells()])
        counts = np.concatenate([self.counts, other.counts])
        order = np.argsort(cells, kind="stable")
        cells = cells.take(order)
        starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
        return _ResidualHistogram.of(
            cells.take(starts),
            np.add.reduceat(counts.take(order), starts, dtype=np.int64),
        )


@dataclass(frozen=True)
class Boosting(TreeFamily):
    """Independent boosters of ``trees`` stages, one per target and, if levels are given, per quantile level.

    Leaf quantiles are estimated from residual histograms with geometric buckets, which can be merged across shards.
    The relative error is at most ``quantile_precision``. These histograms stay on the executors.
    """

    learning_rate: float = 0.05
    quantile_precision: float = 0.002

    supports_levels = True

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 1e-6 <= self.quantile_precision < 1:
            raise ValueError("quantile_precision must be at least 0.000001 and below 1")

    def fit(self, data: TrainingSet) -> Arrays:
        outputs = [
            (target, level)
            for level in data.levels or [None]
            for target in range(data.target_count)
        ]
        return self.fit_lanes(
            data,
            [
                BoosterSpec(*output, self.max_depth, self.learning_rate)
                for output in outputs
            ],
        )

    def fit_lanes(self, data: TrainingSet, lanes: Sequence[BoosterSpec]) -> Arrays:
        """Fit the boosters in ``lanes`` together and return a single model with one output per booster."""
        get_shared_folder(data.train.sparkSession)
        with self.shards(data) as shards:
            edges, base = compute_bin_edges(
                shards, self.max_bins
            ), _compute_base_predictions(shards, lanes)
            previous_rdd, state_rdd = shards, keep(
                shards.map(partial(_init_shard_state, lanes, edges, base))
            )
            stages = []
            for stage_idx in range(self.trees):
                stages.append(self._stage(state_rdd, lanes, stage_idx))
                previous_rdd.unpersist()
                previous_rdd, state_rdd = state_rdd, keep(
                    state_rdd.map(partial(_update_residuals, stages[-1]))
                )
                if len(stages) % _STAGES_PER_CHECKPOINT == 0:
                    state_rdd.checkpoint()
            previous_rdd.unpersist()
            state_rdd.unpersist()
        # Shift non-median quantiles slightly outward so that rounding cannot exclude a value exactly on the boundary.
        base += [
            _RESIDUAL_RESOLUTION * np.sign((spec.level or 0.5) - 0.5) for spec in lanes
        ]
        return {"edges": edges, "nodes": np.concatenate(stages), "base": base}

    def _stage(
        self, state_rdd: RDD[_ShardState], lanes: Sequence[BoosterSpec], stage_idx: int
    ) -> np.ndarray:
        """Fit one tree per booster, setting each leaf to its residual mean or quantile times the learning rate."""
        nodes = self._grow(state_rdd, lanes, stage_idx)
        node_specs = [lanes[tree_id % len(lanes)] for tree_id in get_tree_ids(nodes)]
        levels = np.array([spec.level or 0 for spec in node_specs])
        if len(
            leaves := np.flatnonzero((nodes["cut"] == LEAF_THRESHOLD) & (levels > 0))
        ):
            width = 2 * np.log1p(self.quantile_precision)
            partition_hists = state_rdd.mapPartitions(
                partial(_aggregate_residuals, lanes, nodes, width)
            )
            booster_hists = partition_hists.reduceByKey(
                _ResidualHistogram.merged, min(len(lanes), state_rdd.getNumPartitions())
            )
            quantiles = (
                booster_hists.values()
                .flatMap(partial(_leaf_quantiles, levels, width))
                .collectAsMap()
            )
            nodes["value"][leaves, 0] = [quantiles[leaf] for leaf in leaves.tolist()]
        nodes["value"][:, 0] *= [spec.learning_rate for spec in node_specs]
        return nodes

    def _grow(
        self, state_rdd: RDD[_ShardState], lanes: Sequence[BoosterSpec], stage_idx: int
    ) -> np.ndarray:
        """Fit a tree to each booster's gradients."""

        def compute_histograms(
            active_nodes: np.ndarray, other_nodes: list[np.ndarray]
        ) -> np.ndarray:
            build_histograms = partial(
                _build_gradient_histograms,
                lanes,
                self.max_bins,
                build_node_table([*other_nodes, active_nodes]),
                active_nodes["key"],
            )
            return sum_over(state_rdd, build_histograms)["histograms"]

        max_depths = np.array([spec.max_depth for spec in lanes])
        frontier = create_leaves(
            root_keys(stage_idx * len(lanes) + np.arange(len(lanes))), 1
        )
        finalized = []
        node_hists = compute_histograms(frontier, finalized)
        while True:
            parents, children = split_nodes(
                frontier,
                node_hists[0],
                node_hists[0],
                node_hists[1:],
                self.min_leaf_rows,
            )
            is_splittable = can_split(
                children,
                max_depths[get_tree_ids(children) % len(lanes)],
                self.min_leaf_rows,
            )
            if not is_splittable.any():
                return build_node_table([*finalized, parents, children])
            smaller_idx = np.arange(0, len(children), 2) + children["rows"].reshape(
                -1, 2
            ).argmin(axis=1)
            smaller_hists = compute_histograms(
                children[smaller_idx], [*finalized, parents, children[smaller_idx ^ 1]]
            )
            node_hists = node_hists[:, parents["cut"] != LEAF_THRESHOLD].repeat(
                2, axis=1
            )
            node_hists[:, smaller_idx] = smaller_hists
            node_hists[:, smaller_idx ^ 1] -= smaller_hists
            finalized += [parents, children[~is_splittable]]
            frontier = children[is_splittable]
            node_hists = node_hists[:, is_splittable]


def select_booster(parameters: Arrays, booster_idx: int) -> Arrays:
    """Extract one booster from the result of ``fit_lanes`` as a standalone model."""
    nodes = parameters["nodes"]
    base = parameters["base"]
    return {
        **parameters,
        "nodes": nodes[get_tree_ids(nodes) % len(base) == booster_idx],
        "base": base[[booster_idx]],
    }


def _compute_base_predictions(
    shards: RDD[Shard], lanes: Sequence[BoosterSpec]
) -> np.ndarray:
    """Return each booster's initial prediction: the mean or quantile of its target over all rows."""
    base_by_level = {
        None: compute_weighted_mean(
            shards, lambda shard: {"mean": shard.targets.mean(axis=0, dtype=np.float64)}
        )["mean"]
    }
    if levels := sorted({spec.level for spec in lanes} - {None}):
        base_by_level |= dict(
            zip(
                levels,
                compute_exact_quantiles(shards, lambda shard: shard.targets, levels).T,
            )
        )
    return np.array(
        [base_by_level[spec.level][spec.target] for spec in lanes], np.float64
    )


def _init_shard_state(
    lanes: Sequence[BoosterSpec], edges: np.ndarray, base: np.ndarray, shard: Shard
) -> _ShardState:
    residuals = shard.targets.T[[spec.target for spec in lanes]] - base[:, None]
    return _ShardState(to_bins(shard.inputs, edges), residuals.astype(np.float32))


def _update_residuals(nodes: np.ndarray, shard: _ShardState) -> _ShardState:
    router = TreeRouter(nodes)
    values = nodes["value"].ravel()
    predictions = [
        values.take(router.leaves(shard.bins, root)) for root in router.roots
    ]
    return _ShardState(shard.bins, shard.residuals - predictions)


def _build_gradient_histograms(
    lanes: Sequence[BoosterSpec],
    bin_count: int,
    nodes: np.ndarray,
    wanted_keys: np.ndarray,
    shard: _ShardState,
) -> Arrays:
    """Build a shard's row count and gradient histograms for the leaves in ``wanted_keys``."""
    router = TreeRouter(nodes)
    tree_ids = get_tree_ids(nodes)
    is_active = np.isin(nodes["key"], wanted_keys)
    booster_hists = []
    for root, spec, residuals in zip(router.roots, lanes, shard.residuals):
        leaf_mask = is_active & (tree_ids == tree_ids[root])
        leaf_idx = router.leaves(shard.bins, root)
        row_idx = np.flatnonzero(leaf_mask.take(leaf_idx))
        hist_idx = (leaf_mask.cumsum() - 1).take(leaf_idx[row_idx])
        gradients = _pinball_gradients(residuals[row_idx], spec.level)
        booster_hists.append(
            histograms(
                shard.bins.take(row_idx, axis=1),
                hist_idx,
                int(leaf_mask.sum()),
                bin_count,
                [gradients],
            )
        )
    return {"histograms": np.concatenate(booster_hists, axis=1)}


def _pinball_gradients(residuals: np.ndarray, level: float | None) -> np.ndarray:
    if level is None:
        return residuals.astype(np.float64)
    # Zero residuals get a zero gradient. Otherwise a booster initialized at a heavily tied value, such as zero
    # solar output at night, would have the same gradient for every row and never improve.
    return (level - (residuals < 0)) * (residuals != 0)


def _aggregate_residuals(
    lanes: Sequence[BoosterSpec],
    nodes: np.ndarray,
    width: float,
    shards: Iterable[_ShardState],
) -> Iterator[tuple[int, _ResidualHistogram]]:
    """Yield a residual histogram over a partition's shards for each quantile booster, keyed by booster index."""
    freeze_gc()
    router, shards = TreeRouter(nodes), list(shards)

    def compute_cells(booster_idx: int, shard: _ShardState) -> np.ndarray:
        bucket = np.rint(
            np.arcsinh(shard.residuals[booster_idx] / np.float64(_RESIDUAL_RESOLUTION))
            / width
        ).astype(np.int64)
        return (
            router.leaves(shard.bins, router.roots[booster_idx]) << _BUCKET_BITS
        ) + bucket

    for booster_idx, spec in enumerate(lanes):
        if shards and spec.level is not None:
            cells = np.concatenate(
                [compute_cells(booster_idx, shard) for shard in shards]
            )
            yield booster_idx, _ResidualHistogram.of(
                *np.unique(cells, return_counts=True)
            )


def _leaf_quantiles(
    levels: np.ndarray, width: float, tally: _ResidualHistogram
) -> Iterator[tuple[int, float]]:
    """Return (node index, residual quantile) for each leaf in the histogram, at that leaf's level in ``levels``."""
    cells = tally.cells()
    half_range = 1 << _BUCKET_BITS - 1
    leaves = np.unique(cells + half_range >> _BUCKET_BITS)
    cumulative_counts = np.concatenate([[0], tally.counts.cumsum(dtype=np.int64)])
    leaf_offsets = leaves << _BUCKET_BITS
    start_rank, end_rank = (
        cumulative_counts[np.searchsorted(cells, leaf_offsets + sign * half_range)]
        for sign in (-1, 1)
    )
    bucket = (
        cells[
            np.searchsorted(
                cumulative_counts,
                start_rank + np.ceil(levels[leaves] * (end_rank - start_rank)),
            )
            - 1
        ]
        - leaf_offsets
    )
    return zip(
        leaves.tolist(), (_RESIDUAL_RESOLUTION * np.sinh(bucket * width)).tolist()
    )
