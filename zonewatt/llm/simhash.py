"""SimHash near-duplicate detection using a grid index over per-segment popcounts.

Splitting a fingerprint into segments and counting the set bits in each gives a point on an integer grid. Flipping a
bit moves the point by one step, so the Manhattan distance between points is a lower bound on the Hamming distance.
Each point is assigned to all grid cells within half the maximum distance. Any two points in range then share a cell,
and only fingerprints that share a cell are compared exactly.

Identical fingerprints are deduplicated first, and each cell emits a spanning forest instead of all matching pairs, so
the cost is not quadratic in the group size.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.llm.batches import Batches, Columns, map_batches, with_batch_columns
from zonewatt.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from zonewatt.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    filter_documents_by_key,
    materialize,
    sanitize_text,
)
from zonewatt.llm.words import WordBatch, flatten_to_bytes, prefix_sums
from zonewatt.operators.keyed import salted_left_join

HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add or replace ``fingerprint`` (long). A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are space-joined word n-grams of the full ASCII-lowercased ``text``, including duplicates. A text with
    fewer than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """
    return with_batch_columns(
        docs,
        sanitize_text(),
        "fingerprint long",
        lambda texts: _compute_fingerprints(texts, shingle_words),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    words = WordBatch(pc.ascii_lower(texts))
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    window_starts = words.window_starts(shingle_words)
    starts = np.concatenate([window_starts, words.first[short_rows]])
    ends = np.concatenate([window_starts + shingle_words, words.first[short_rows + 1]])
    text_indices = words.text_of[starts]

    joined_bytes, text_offsets = flatten_to_bytes(words.joined())
    word_offsets = prefix_sums(words.ends - words.starts + 1)
    shift = (text_offsets - word_offsets[words.first])[text_indices]
    spans = map(
        slice,
        memoryview(word_offsets[starts] + shift),
        memoryview(word_offsets[ends] + shift - 1),
    )
    shingles = map(joined_bytes.__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
    )

    # Deriving bit counts from per-byte histograms takes eight passes over the hashes instead of 64.
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256)
        for byte in hash_bytes
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    majority = 2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
    return {
        "fingerprint": np.packbits(majority, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def build_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int = 2, segments: int = 32
) -> DataFrame:
    """Build edges between distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Not every pair gets an edge, but the connected components are exact. More ``segments`` give a finer grid and fewer
    false-positive candidates, but more cells per fingerprint: with 32, about 50 up to distance 2 and about 1,200 up
    to distance 4.
    """
    if segments not in (4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "there must be 4, 8, 16 or 32 segments, and the distance must not be negative"
        )
    radius = (max_distance + 1) // 2
    cells_df = map_batches(
        fingerprints_df.select("fingerprint"),
        "cell long, fingerprint long",
        _enter,
        segments,
        radius,
    )
    return map_batches(
        cells_df.repartition("cell").sortWithinPartitions("cell"),
        EDGE_SCHEMA,
        _link_cells,
        max_distance,
    )


def _manhattan_ball(n_dims: int, radius: int) -> np.ndarray:
    """Return all integer vectors with an L1 norm of at most ``radius``."""
    ball = np.zeros((1, n_dims), int)
    steps = np.vstack([ball, np.eye(n_dims, dtype=int), -np.eye(n_dims, dtype=int)])
    for _ in range(radius):
        ball = np.unique((ball[:, None] + steps).reshape(-1, n_dims), axis=0)
    return ball


def _enter(batches: Batches, segments: int, radius: int) -> Iterator[Columns]:
    """Assign each fingerprint to the cells within ``radius`` of its point. Cell coordinates are packed into a long."""
    width = 64 // segments
    shifts = np.arange(0, 64, width)
    ball = _manhattan_ball(segments, radius)
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        points = np.bitwise_count(
            (fingerprints[:, None] >> shifts) & (2**width - 1)
        ).astype(np.int64)
        base_cells = (points << shifts).sum(axis=1)
        for offset in ball:
            neighbor_coords = points[:, offset != 0] + offset[offset != 0]
            in_bounds = ((neighbor_coords >= 0) & (neighbor_coords <= width)).all(
                axis=1
            )
            yield {
                "cell": base_cells[in_bounds] + (offset << shifts).sum(),
                "fingerprint": fingerprints[in_bounds],
            }


def _link_cells(batches: Batches, max_distance: int) -> Iterator[Columns]:
    """Verify candidates in batches sorted by cell, buffering the last cell as it may continue in the next batch."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        entries = np.hstack(
            [pending, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(
            entries, [np.searchsorted(entries[0], entries[0, -1])]
        )
        yield _verify_candidate_pairs(*complete, max_distance)
    yield _verify_candidate_pairs(*pending, max_distance)


def _verify_candidate_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Columns:
    edges = build_star_edges(fingerprints[:0], fingerprints[:0])
    indices = np.arange(len(cells))
    for offset in range(1, len(cells)):
        indices = indices[indices + offset < len(cells)]
        indices = indices[cells[indices] == cells[indices + offset]]
        if not len(indices):
            break
        left = fingerprints[indices]
        right = fingerprints[indices + offset]
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        if is_match.any():
            edges = build_star_edges(
                np.append(edges["node"], left[is_match]),
                np.append(edges["root"], right[is_match]),
            )
    return edges


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and the near-duplicate group for each row of ``docs``.

    A group is a connected component of fingerprints linked by a Hamming distance of at most ``max_distance``.
    ``component_id`` is its minimum ``doc_id`` and ``root`` is its minimum fingerprint. Null and blank texts are grouped
    like any other. Rows with null or duplicate ids are preserved; ``component_id`` is null only if every id in the
    group is null. Other columns are ignored, and empty input produces an empty result.
    """
    fingerprinted_df = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    keyed_df = materialize(
        fingerprinted_df.select(*document_key(), "fingerprint"), "fingerprints"
    )
    distinct_df = materialize(
        keyed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
        "distinct-fingerprints",
    )
    roots_df = connected_components(
        build_fingerprint_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "root")
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_ids_df = components_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    groups_df = salted_left_join(
        components_df.drop("doc_id"),
        component_ids_df,
        ["root"],
        spread_by=["fingerprint"],
    )
    return salted_left_join(
        keyed_df, groups_df, ["fingerprint"], spread_by=DOCUMENT_KEY_COLUMNS
    ).select(*DOCUMENT_KEY_COLUMNS, "fingerprint", "component_id", "root")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, unchanged: the one with the lowest ``doc_id``, nulls last.

    Ties are broken by text hash. Rows with the same id and hash are deduplicated to one.
    """
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    members_df = materialize(
        groups_df.groupBy("root", *DOCUMENT_KEY_COLUMNS).count(), "group-members"
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY_COLUMNS
    )
    ranked_df = salted_left_join(
        members_df,
        members_df.groupBy("root").agg(F.min(sort_key).alias("best")),
        ["root"],
        spread_by=DOCUMENT_KEY_COLUMNS,
    )
    flagged_df = ranked_df.withColumn("stays", sort_key == F.col("best"))
    duplicate_keys_df = materialize(
        flagged_df.filter(~F.col("stays") | (F.col("count") > 1)).select(
            *DOCUMENT_KEY_COLUMNS, "stays"
        ),
        "surplus-documents",
    )
    unique_df = filter_documents_by_key(docs, duplicate_keys_df, "left_anti")
    tied_keys_df = duplicate_keys_df.filter("stays")
    if tied_keys_df.isEmpty():
        return unique_df
    return unique_df.union(
        filter_documents_by_key(docs, tied_keys_df, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
