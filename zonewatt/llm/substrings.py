"""Removal of repeated passages by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

The reference for a document is every document with a smaller id, cut into overlapping blocks.

1. An index of window hashes names, for each window of a document, one earlier block that holds it, if any does.
   Further blocks could add nothing to the result, so a passage in a million documents costs a million links.
2. Each document is joined to the texts of its blocks and factored greedily against them, word by word.
3. Factors of a window or more are the repeated spans. A repeat can straddle the end of a factor, so the next factor
   is sought from the first window that crosses that boundary.

Hashes only propose: no word is removed unless the words themselves were found in an earlier document.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.llm.batches import Batches, Columns, map_batches, mark_run_starts
from zonewatt.llm.buckets import PACKED_SCHEMA, BucketShuffle, read_buckets
from zonewatt.llm.tables import materialize, sanitize_text
from zonewatt.llm.words import WordBatch, mark_spans, prefix_sums

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start long, end long>>, kept_text string"
_INDEX_BUCKETS_PER_LINK_BUCKET = 8
# Multiplying by a large odd number spreads patterned ids across buckets to avoid skew.
_ID_MIXER = 0x5851F42D4C957F2D


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    block_words: int = 256,
    bucket_bytes: int = 6 << 20,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, always against the original input. For each row of
    ``docs``, returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as half-open word ranges, and
    ``kept_text``, the remaining words joined by spaces. ``block_words`` is the reference block size and
    ``bucket_bytes`` is the amount of text per index bucket; neither affects the result.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other. Rows with a null id
    keep all their words and are never used as references. Other columns are ignored; empty input gives empty output.
    """
    df = docs.select("doc_id", sanitize_text().alias("text"))
    # Both joins below use the same DataFrame, so Spark shuffles the texts only once.
    texts = df.filter(F.col("doc_id").isNotNull())
    null_id_docs = df.filter(F.col("doc_id").isNull())
    links = materialize(
        _find_reference_links(texts, window, block_words, bucket_bytes),
        "reference-links",
    )
    required_blocks = links.groupBy(F.col("reference").alias("doc_id")).agg(
        F.collect_set("block").alias("blocks")
    )
    source_docs = texts.join(required_blocks.hint("merge"), "doc_id")
    blocks = map_batches(
        source_docs,
        "reference long, block long, words string",
        _cut_blocks,
        window,
        block_words,
    )
    linked_blocks = links.join(blocks.hint("merge"), ["reference", "block"])
    # A document has at most one link per window, so the collected set is bounded by the document's length.
    references = linked_blocks.groupBy("doc_id").agg(
        F.collect_set("words").alias("references")
    )
    docs_with_refs = texts.join(references.hint("merge"), "doc_id", "left")
    return map_batches(
        docs_with_refs.unionByName(null_id_docs, allowMissingColumns=True),
        _RESULT_SCHEMA,
        _parse,
        window,
    )


def _find_reference_links(
    texts: DataFrame, window: int, block_words: int, bucket_bytes: int
) -> DataFrame:
    """Return distinct (``doc_id``, ``reference``, ``block``) links that cover each document's repeated passages.

    Index entries (hash, document, block) are shuffled to the leading buckets, and links to the remaining buckets.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_index_buckets = max(
        math.ceil(total_bytes / bucket_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    for_links = range(
        num_index_buckets,
        num_index_buckets
        + math.ceil(num_index_buckets / _INDEX_BUCKETS_PER_LINK_BUCKET),
    )
    shuffle = BucketShuffle(for_links.stop)
    # Sort each partition so that task retries produce the same batches.
    entries = map_batches(
        texts.sortWithinPartitions(*texts.columns),
        PACKED_SCHEMA,
        _index,
        window,
        block_words,
        for_links,
    )
    links = map_batches(
        shuffle.deliver(entries), PACKED_SCHEMA, _match_entries, for_links
    )
    return map_batches(
        shuffle.deliver(links),
        "doc_id long, reference long, block long",
        _distinct_links,
    )


def _deduplicate_triples(triples: np.ndarray) -> np.ndarray:
    sorted_triples = triples[:, np.lexsort(triples[::-1])]
    return sorted_triples[:, mark_run_starts(*sorted_triples)]


def _link_to_earliest_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of one entry per hash (smallest document id), and links from later documents to its block."""
    hashes, doc_ids, blocks = entries
    order = np.argsort(hashes)
    is_run_start = mark_run_starts(hashes[order])
    duplicate_idx = order[~(is_run_start & np.roll(is_run_start, -1))]
    duplicate_idx = duplicate_idx[
        np.lexsort((doc_ids[duplicate_idx], hashes[duplicate_idx]))
    ]
    is_run_start = mark_run_starts(hashes[duplicate_idx])
    earliest_idx = duplicate_idx[is_run_start][np.cumsum(is_run_start) - 1]
    is_earliest = np.ones(len(hashes), bool)
    is_earliest[duplicate_idx[~is_run_start]] = False
    links = np.stack(
        [doc_ids[duplicate_idx], doc_ids[earliest_idx], blocks[earliest_idx]]
    )
    return is_earliest, _deduplicate_triples(links[:, links[0] > links[1]])


def _index(
    batches: Batches, window: int, block_words: int, for_links: range
) -> Iterator[Columns]:
    """Emit index entries, linking duplicates locally so that each window is shuffled at most once per batch."""
    for batch in batches:
        words = WordBatch(batch["text"])
        starts, hashes = words.window_hashes(range(window))
        text_idx = words.text_of[starts]
        hash_sums = prefix_sums(words.hashes >> np.uint64(32))
        # Bucket by a second hash so that the collision probability does not grow with the corpus size.
        bucket_ids = (hash_sums[starts + window] - hash_sums[starts]) % for_links.start
        blocks = (starts - words.first[text_idx]) // block_words
        entries = np.stack(
            [bucket_ids, hashes, batch["doc_id"].to_numpy()[text_idx], blocks]
        )
        is_earliest, links = _link_to_earliest_entries(entries[1:])
        yield BucketShuffle(for_links.stop).send(entries.compress(is_earliest, axis=1))
        yield _send_links(links, for_links)


def _send_links(links: np.ndarray, for_links: range) -> Columns:
    bucket_ids = for_links.start + ((links[0] * _ID_MIXER) >> 32) % len(for_links)
    return BucketShuffle(for_links.stop).send(np.vstack([bucket_ids, links]))


def _match_entries(batches: Batches, for_links: range) -> Iterator[Columns]:
    """Stream each bucket and emit links, retaining only the earliest entry per hash to bound memory use."""
    for bucket, chunks in read_buckets(batches):
        index = np.empty((3, 0), np.int64)
        for records in chunks:
            if bucket in for_links:
                links = records[1:]
            else:
                index = np.hstack([index, records[1:]])
                is_earliest, links = _link_to_earliest_entries(index)
                index = index.compress(is_earliest, axis=1)
            yield _send_links(links, for_links)


def _distinct_links(batches: Batches) -> Iterator[Columns]:
    for _, chunks in read_buckets(batches):
        links = np.empty((3, 0), np.int64)
        for records in chunks:
            links = _deduplicate_triples(np.hstack([links, records[1:]]))
        yield dict(zip(("doc_id", "reference", "block"), links))


def _cut_blocks(batches: Batches, window: int, block_words: int) -> Iterator[Columns]:
    """Extract the requested blocks. Each block extends to the end of the last window that starts in it."""
    for batch in batches:
        words, blocks = WordBatch(batch["text"]), batch["blocks"].flatten().to_numpy()
        text_idx = pc.list_parent_indices(batch["blocks"]).to_numpy()
        block_starts = words.first[text_idx] + blocks * block_words
        block_ends = np.minimum(
            block_starts + block_words + window - 1, words.first[text_idx + 1]
        )
        # If two rows share an id, the shorter one may not contain the block.
        exists = block_starts < block_ends
        spans = zip(
            words.starts[block_starts[exists]], words.ends[block_ends[exists] - 1]
        )
        yield {
            "reference": batch["doc_id"].take(text_idx[exists]),
            "block": blocks[exists],
            "words": [words.data[start:end] for start, end in spans],
        }


def _parse(batches: Batches, window: int) -> Iterator[Columns]:
    for batch in batches:
        num_docs = len(batch)
        references = batch["references"]
        words = WordBatch(pa.concat_arrays([batch["text"], references.flatten()]))
        text_to_doc = np.concatenate(
            [np.arange(num_docs), pc.list_parent_indices(references).to_numpy()]
        )
        factors = np.array(
            list(_find_long_factors(words, text_to_doc, words.first[num_docs], window)),
            int,
        ).reshape(-1, 2)
        is_removed = mark_spans(len(words), *factors.T)
        yield {
            "doc_id": batch["doc_id"],
            "n_words": words.counts[:num_docs],
            "n_removed": words.total(is_removed)[:num_docs],
            "spans": _spans(words, is_removed, num_docs),
            "kept_text": words.joined(~is_removed & (words.text_of < num_docs))[
                :num_docs
            ],
        }


def _find_long_factors(
    words: WordBatch, text_to_doc: np.ndarray, num_doc_words: int, window: int
) -> Iterator[tuple[int, int]]:
    """Factorize each document against its own reference blocks, which follow the first ``num_doc_words`` words."""
    starts, hashes = words.window_hashes(range(window))
    keys = pa.array(hashes + text_to_doc[words.text_of[starts]])
    num_doc_windows = np.searchsorted(starts, num_doc_words)
    match_idx = (
        pc.index_in(keys[:num_doc_windows], keys[num_doc_windows:])
        .fill_null(-1)
        .to_numpy()
    )
    targets = starts[:num_doc_windows][match_idx >= 0]
    sources = starts[num_doc_windows:][match_idx[match_idx >= 0]]
    codes = words.codes
    text_end = words.first[1:][words.text_of]
    candidate = 0
    while candidate < len(targets):
        target = targets[candidate]
        source = sources[candidate]
        max_length = min(text_end[target] - target, text_end[source] - source)
        mismatches = (
            codes[target : target + max_length] != codes[source : source + max_length]
        )
        length = mismatches.argmax() if mismatches.any() else max_length
        if length >= window:
            yield target, target + length
        candidate = targets.searchsorted(target + max(length - window, 0), side="right")


def _spans(words: WordBatch, is_removed: np.ndarray, num_docs: int) -> pa.Array:
    """Return the maximal spans of removed words for each of the first ``num_docs`` texts."""
    run_bounds = np.append(
        np.flatnonzero(mark_run_starts(is_removed, words.text_of)), len(words)
    )
    is_span = is_removed[run_bounds[:-1]]
    starts = run_bounds[:-1][is_span]
    ends = run_bounds[1:][is_span]
    doc_offsets = words.first[words.text_of[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, words.first[: num_docs + 1]), spans
    )
