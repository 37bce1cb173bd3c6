"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each row is assigned to the first virtual node clockwise from its key's hash. If that node's shard is full, the row
overflows to the next node. The ring has a fixed number of positions and rows at the same position are routed together,
so assignments can be computed from per-position counts. All row-level work uses built-in DataFrame functions.
"""

import hashlib
import heapq
import json
import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.functions.values import quote_identifier
from zonewatt.operators.ordered import with_row_index

_ADDED_COLUMNS = ("shard", "slot", "home_shard")
# Number of blocks used to index the rows at each position, so that a skewed key is spread across tasks.
_BLOCKS = 64


class _ShardAssignment(NamedTuple):
    """Maps ``rows`` rows at a ring position, starting at ``first_rank``, to ``shard``, starting at ``first_slot``."""

    position: int
    first_rank: int
    rows: int
    shard: int
    first_slot: int
    home_shard: int


def assign_shards(
    df: DataFrame,
    keys: Sequence[str],
    n_shards: int,
    slack: float = 0.0,
    tie_breakers: Sequence[str] = (),
    n_virtual_nodes: int = 128,
    ring_size: int = 1 << 15,
) -> DataFrame:
    """Add ``shard``, ``slot`` (contiguous from 0 within a shard) and ``home_shard`` (the shard before any overflow).

    Each shard is capped at ``1 + slack`` times the mean row count, rounded up. With zero slack, counts differ by at
    most one; with positive slack, fewer rows move when rows or shards are added. ``ring_size`` bounds the data that
    is collected and broadcast. It should be much larger than ``n_shards`` and constant across runs. ``df`` is
    evaluated more than once and must be deterministic.

    Null is a valid key. Rows with equal keys are distinguished by ``tie_breakers`` and may be split across shards;
    duplicate rows each get a slot. Existing columns with the output names are overwritten. Empty input produces an
    empty result.
    """
    if n_shards < 1 or n_virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "there must be a shard and a virtual node, and the slack must not be negative"
        )
    passthrough_cols = [
        quote_identifier(name)
        for name in df.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    hashed_df = df.select(
        F.struct(*passthrough_cols).alias("row"),
        F.pmod(F.xxhash64(*keys), F.lit(ring_size)).alias("position"),
        F.xxhash64(F.lit("order"), *keys, *tie_breakers).alias("order"),
    )
    counts = dict(hashed_df.groupBy("position").count().collect())
    ring = _build_hash_ring(n_shards, n_virtual_nodes, ring_size)
    routes = [
        route._asdict()
        for route in _routes(
            counts,
            ring,
            _compute_shard_capacities(sum(counts.values()), n_shards, slack),
        )
    ]
    schema = "array<struct<position long, first_rank long, rows long, shard int, first_slot long, home_shard int>>"
    routes_df = df.sparkSession.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json.dumps(routes)), schema))
    )

    ranked_df = with_row_index(
        hashed_df, ["position"], ["order"], F.pmod("order", F.lit(_BLOCKS)), "rank"
    )
    offset = F.col("rank") - F.col("first_rank")
    routed_df = ranked_df.join(F.broadcast(routes_df), "position").filter(
        (offset >= 0) & (offset < F.col("rows"))
    )
    return routed_df.select(
        "row.*", "shard", (F.col("first_slot") + offset).alias("slot"), "home_shard"
    )


def _build_hash_ring(
    n_shards: int, n_virtual_nodes: int, ring_size: int
) -> list[tuple[float, int]]:
    """Return (position, shard) for each virtual node, clockwise. Positions are independent of the shard count."""

    def hash_node(shard: int, node: int) -> float:
        return (
            int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:6])
            / 2**48
            * ring_size
        )

    return sorted(
        (hash_node(shard, node), shard)
        for shard in range(n_shards)
        for node in range(n_virtual_nodes)
    )


def _compute_shard_capacities(
    total_rows: int, n_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * total_rows / n_shards)] * n_shards
    return [
        total_rows // n_shards + (shard < total_rows % n_shards)
        for shard in range(n_shards)
    ]


def _routes(
    counts: Mapping[int, int], ring: list[tuple[float, int]], capacities: list[int]
) -> Iterator[_ShardAssignment]:
    """Assign rows in order of hop count, so that overflow rows never displace a row from its home shard.

    A position is split only when a shard fills, so there is at most one route per position plus one per shard.
    """
    node_positions = [node_position for node_position, _ in ring]
    loads = [0] * len(capacities)
    pending = sorted((0, position, 0) for position in counts)
    while pending:
        hops, position, rank = heapq.heappop(pending)
        home_node = bisect_left(node_positions, position)
        shard = ring[(home_node + hops) % len(ring)][1]
        n_assigned = min(counts[position] - rank, capacities[shard] - loads[shard])
        if n_assigned:
            yield _ShardAssignment(
                position,
                rank,
                n_assigned,
                shard,
                loads[shard],
                ring[home_node % len(ring)][1],
            )
            loads[shard] += n_assigned
        if rank + n_assigned < counts[position]:
            heapq.heappush(pending, (hops + 1, position, rank + n_assigned))
