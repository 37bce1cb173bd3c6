"""Benchmark contamination detection with spaced seeds (Ma, Tromp and Li, 2002), tolerant of token substitutions.

A seed is a hash of the tokens that a mask selects from a span of text; the masked-out tokens may differ. Document
seeds are joined to benchmark seeds, and each hit is verified by comparing its context token by token.
A size-capped Bloom filter prunes document seeds before the join. It has no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.llm.batches import Batches, Columns, map_batches
from zonewatt.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    filter_documents_by_key,
    materialize,
    sanitize_text,
)
from zonewatt.llm.words import ALPHANUMERIC, WordBatch
from zonewatt.operators.keyed import salted_left_join

# The Bloom filter is capped at 2**22 64-bit words (32 MB). Each seed sets four bits in a single word.
_MAX_FILTER_POWER = 22
_PROBE_SHIFTS = (16, 22, 28, 34)
_SEEDS_PER_BATCH = 20_000
_MAX_BROADCAST_TOKENS = 4_000_000
_SEED_SCHEMA = "position long, seed long, context array<long>"


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: at most ``substitutions`` mismatches in ``window`` consecutive tokens.

    To guarantee that no overlap is missed, every combination of substituted positions must be avoided by some
    placement of one of the ``masks``. Benchmark items too short to meet the threshold must match in full. Items
    shorter than the contiguous mask are too short to indicate contamination and are ignored.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets
            for start in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"no mask finds a window whose tokens {substituted} are substituted"
                )

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def context(self) -> range:
        """Token offsets, relative to a seed's start, covering every window that contains the seed."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return a row per verified hit: ``doc_id``, ``text_hash``, token ``position``, ``item_id``, ``matched_tokens``.

    Tokens are lowercased alphanumeric runs, so matching ignores case, punctuation and whitespace. If several
    benchmark items share a passage, the minimum ``item_id`` is reported. Null texts produce no tokens.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    )
    item_seeds = map_batches(
        items, f"item_id long, needed int, {_SEED_SCHEMA}", _item_seeds, overlap
    )
    benchmark_seeds = item_seeds.groupBy(
        "seed", F.col("context").alias("item_context"), "needed"
    )
    benchmark_seeds = materialize(
        benchmark_seeds.agg(F.min("item_id").alias("item_id")), "benchmark-seeds"
    )

    texts = docs.select(*document_key(), sanitize_text().alias("text"))
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, text_hash long, {_SEED_SCHEMA}"
    num_seeds = benchmark_seeds.count()
    doc_seeds = map_batches(
        texts,
        schema,
        _document_seeds,
        overlap,
        _build_bloom_filter(benchmark_seeds, num_seeds),
    )
    if num_seeds * len(overlap.context) <= _MAX_BROADCAST_TOKENS:
        hits = doc_seeds.join(F.broadcast(benchmark_seeds), "seed")
    else:
        # Salt the join to handle skew: a leaked item can appear in a large fraction of the documents.
        hits = salted_left_join(
            materialize(doc_seeds, "document-seeds"),
            benchmark_seeds,
            ["seed"],
            spread_by=[*DOCUMENT_KEY_COLUMNS, "position"],
        )
    shifts = range(len(overlap.context) - overlap.window + 1)
    match_counts = [
        F.bit_count(F.shiftright("equal", shift).bitwiseAND(2**overlap.window - 1))
        for shift in shifts
    ]
    # Filtering via explode evaluates the comparison once; a plain filter would re-evaluate it for every window.
    verified_counts = F.filter(
        F.array(F.greatest(F.lit(0), *match_counts)),
        lambda count: count >= F.col("needed"),
    )
    hits_with_bitmask = hits.withColumn("equal", _token_match_bitmask())
    return hits_with_bitmask.select(
        *DOCUMENT_KEY_COLUMNS,
        "position",
        "item_id",
        F.explode(verified_counts).alias("matched_tokens"),
    )


def _token_match_bitmask() -> Column:
    """Build a bitmask with one bit per context token, set where the document and benchmark item match."""
    matches = F.zip_with(
        "context",
        "item_context",
        lambda doc_hash, item_hash: (doc_hash == item_hash).cast("long"),
    )
    return F.aggregate(matches, F.lit(0).cast("long"), lambda acc, bit: acc * 2 + bit)


def _tokenize(texts: pa.Array) -> WordBatch:
    return WordBatch(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "),
        ALPHANUMERIC,
    )


def _generate_seeds(
    tokens: WordBatch,
    overlap: OverlapConfig,
    padding: int,
    bloom: np.ndarray | None = None,
) -> Iterator[tuple]:
    """Yield batches of (text indices, seed columns). ``padding`` fills context positions outside the text."""
    for mask_idx, offsets in enumerate(overlap.offsets):
        starts, seeds = tokens.window_hashes(offsets)
        seeds += mask_idx
        candidates = (
            np.arange(len(seeds))
            if bloom is None
            else _probe_bloom_filter(bloom, seeds)
        )
        for indices in np.split(
            candidates, range(_SEEDS_PER_BATCH, len(candidates), _SEEDS_PER_BATCH)
        ):
            text_idx = tokens.text_of[starts[indices]]
            context_idx = starts[indices, None] + np.array(overlap.context)
            in_bounds = (context_idx >= tokens.first[text_idx, None]) & (
                context_idx < tokens.first[text_idx + 1, None]
            )
            context = np.where(
                in_bounds,
                tokens.hashes.view(np.int64).take(context_idx, mode="clip"),
                padding,
            )
            context_array = pa.ListArray.from_arrays(
                np.arange(len(indices) + 1) * len(overlap.context), context.ravel()
            )
            yield text_idx, {
                "position": starts[indices] - tokens.first[text_idx],
                "seed": seeds[indices],
                "context": context_array,
            }


def _item_seeds(batches: Batches, overlap: OverlapConfig) -> Iterator[Columns]:
    for batch in batches:
        tokens = _tokenize(batch["text"])
        min_matches = np.minimum(tokens.counts, overlap.window - overlap.substitutions)
        for text_idx, seeds in _generate_seeds(tokens, overlap, padding=0):
            yield {
                "item_id": batch["item_id"].take(text_idx),
                "needed": min_matches[text_idx],
                **seeds,
            }


def _document_seeds(
    batches: Batches, overlap: OverlapConfig, bloom: Broadcast
) -> Iterator[Columns]:
    for batch in batches:
        for text_idx, seeds in _generate_seeds(
            _tokenize(batch["text"]), overlap, padding=1, bloom=bloom.value
        ):
            yield {
                **{name: batch[name].take(text_idx) for name in DOCUMENT_KEY_COLUMNS},
                **seeds,
            }


def _build_bloom_filter(benchmark_seeds: DataFrame, num_seeds: int) -> Broadcast:
    size_log2 = min(math.ceil(math.log2(num_seeds + 1)) + 2, _MAX_FILTER_POWER)
    probes = (
        F.expr(f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))")
        for shift in _PROBE_SHIFTS
    )
    bitmask = reduce(lambda acc, probe: acc.bitwiseOR(probe), probes)
    words = (
        benchmark_seeds.groupBy(F.shiftrightunsigned("seed", 64 - size_log2))
        .agg(F.bit_or(bitmask))
        .toArrow()
    )
    bloom = np.zeros(2**size_log2, np.int64)
    bloom[words.column(0).to_numpy()] = words.column(1).to_numpy()
    return benchmark_seeds.sparkSession.sparkContext.broadcast(bloom)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the ``seeds`` that pass the Bloom filter."""
    words = bloom[seeds >> (65 - len(bloom).bit_length())]
    indices = np.flatnonzero(words)
    for shift in _PROBE_SHIFTS:
        indices = indices[(words[indices] >> ((seeds[indices] >> shift) & 63)) & 1 == 1]
    return indices


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_hits`` and the minimum matched ``item_id`` for each row of ``docs``.

    Rows with a null or duplicate ID are each evaluated on their own text. Null or empty texts are never flagged, and
    an empty benchmark flags nothing. Other columns are ignored, and empty input produces an empty result.
    """
    hits_by_doc = find_benchmark_hits(docs, benchmark, overlap).groupBy(
        F.struct(*DOCUMENT_KEY_COLUMNS).alias("key")
    )
    hits_by_doc = hits_by_doc.agg(
        F.count("*").alias("n_hits"), F.min("item_id").alias("item_id")
    )
    joined = docs.select(F.struct(*document_key()).alias("key")).join(
        hits_by_doc, "key", "left"
    )
    contaminated = F.col("n_hits").isNotNull().alias("contaminated")
    return joined.select(
        "key.doc_id", contaminated, F.zeroifnull("n_hits").alias("n_hits"), "item_id"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``contamination_report`` would flag, leaving the rest unchanged."""
    contaminated_keys = (
        find_benchmark_hits(docs, benchmark, overlap)
        .select(*DOCUMENT_KEY_COLUMNS)
        .distinct()
    )
    return filter_documents_by_key(
        docs, materialize(contaminated_keys, "contaminated-documents"), "left_anti"
    )
