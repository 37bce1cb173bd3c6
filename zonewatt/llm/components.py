"""Distributed connected components over an edge DataFrame."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.llm.batches import Batches, Columns, map_batches
from zonewatt.llm.tables import materialize
from zonewatt.operators.keyed import salted_left_join

EDGE_SCHEMA = "node long, root long"


def build_star_edges(src_ids: np.ndarray, dst_ids: np.ndarray) -> Columns:
    """Return an edge from each non-root node to its component's root (minimum node ID), using union-find."""
    nodes, endpoints = np.unique(
        np.concatenate([src_ids, dst_ids]), return_inverse=True
    )
    src, dst = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    non_root = nodes[root] != nodes
    return {"node": nodes[non_root], "root": nodes[root[non_root]]}


def connected_components(edges: DataFrame, block_links: int = 1_000_000) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node ID in its component. Roots get no row of their own.

    ``edges`` must have two non-null long columns. Each iteration contracts blocks of about ``block_links`` edges within
    tasks, then merges across blocks with large-star and small-star (Kiveris et al., 2014). The iteration count is
    polylogarithmic. Joins are salted against skew, so no task gets a whole large component or all neighbours of a hub.
    """
    edges = materialize(edges.toDF("node", "root"), "links")
    while True:
        blocks = edges.coalesce(max(1, math.ceil(edges.count() / block_links)))
        edges = materialize(
            map_batches(blocks, EDGE_SCHEMA, _contract, block_links), "stars"
        )
        if _is_star_forest(edges):
            return edges
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )


def _contract(batches: Batches, block_links: int) -> Iterator[Columns]:
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_buffered += len(batch)
        while num_buffered >= block_links:
            block, remainder = np.hsplit(np.hstack(buffer), [block_links])
            buffer = [remainder]
            num_buffered = num_buffered - block_links
            yield build_star_edges(*block)
    if num_buffered:
        yield build_star_edges(*np.hstack(buffer))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("root").alias("least"))
    )
    return (
        degrees.filter((F.col("least") < F.col("node")) & (F.col("degree") > 1)).count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = salted_left_join(edges, min_roots, ["root"], spread_by=["node"])
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    rewired = salted_left_join(edges, min_roots, ["node"], spread_by=["root"]).filter(
        F.col("root") != F.col("least")
    )
    return (
        min_roots.union(rewired.select("root", "least")).toDF("node", "root").distinct()
    )
