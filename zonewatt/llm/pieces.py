"""SentencePiece encoding and decoding, with a lookup table of deduplicated chunks for encoding.

SentencePiece replaces spaces with the marker "▁". If no piece in the model has a marker after another character,
text can be split before each run of markers, and its token ids are the concatenated ids of its chunks. Each distinct
chunk in the corpus is therefore tokenized once, and its ids are joined back to the positions where it occurs.

One row per position would shuffle many times the corpus size, so documents are grouped into blocks. Each block's
distinct chunks are hash-partitioned to owner tasks, and its positions are stored as compressed indices into them.
"""

import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from zonewatt.llm.batches import (
    Batches,
    Columns,
    map_batches,
    compress_ints,
    group_indices_by_label,
    decompress_ints,
    with_batch_columns,
)
from zonewatt.llm.tables import broadcast_tokenizer, sanitize_text
from zonewatt.llm.words import (
    to_object_array,
    split_distinct_chunks,
    hash_values,
    prefix_sums,
)

WORD_START_MARKER = "▁"

_BLOCK_BYTES = 7 << 20
_OUTPUT_CHUNKS = 200_000
# More owners would fragment a block's requests into rows of only a few chunks each.
_MAX_OWNERS = 4096
# A task clears its chunk cache above this size, which causes recomputation but does not affect results.
_TABLE_CHUNKS = 1_000_000


class _Block(NamedTuple):
    """Document ``d`` consists of ``chunks[codes[first[d]:first[d + 1]]]``. ``groups`` lists chunk indices by owner."""

    name: bytes
    doc_ids: pa.Array
    chunks: np.ndarray
    codes: np.ndarray
    first: np.ndarray
    owners: np.ndarray
    groups: list[np.ndarray]


def encode_pieces(docs: DataFrame, model_path: str, decode: bool = False) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full ``text``, exactly as the model encodes it.

    No BOS or EOS ids are added, and sampling is disabled. If ``decode`` is set, a ``decoded`` column holds the text
    decoded from the ids. Null or empty text yields no ids. Rows with a null or duplicate ``doc_id`` are preserved,
    other columns are ignored, and empty input yields an empty result. Raises ``ValueError`` if the model has pieces
    that cross word boundaries.

    ``docs`` is scanned twice, so its partitioning must be deterministic, as it is for a stored table.
    """
    spark = docs.sparkSession
    model = broadcast_tokenizer(spark, model_path)
    _validate_word_boundaries(_load(model))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    owners = min(num_partitions, _MAX_OWNERS)
    # Sort so that each partition produces the same blocks in both scans and on task retries.
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).sortWithinPartitions("doc_id", "text")

    requests = map_batches(
        texts, "block binary, owner long, chunks binary", _ask, model, owners
    )
    response_schema = "block binary, owner long, lengths binary, ids binary"
    responses = map_batches(
        requests.repartition(owners, "owner"), response_schema, _segment, model
    )
    by_block = responses.repartition(num_partitions, "block").groupBy("block")
    chunk_tables = by_block.agg(
        F.collect_list(F.struct("owner", "lengths", "ids")).alias("table")
    )

    position_schema = "block binary, doc_ids array<long>, first binary, codes binary"
    positions = map_batches(
        texts, position_schema, _positions, model, owners
    ).repartition(num_partitions, "block")
    output_schema = "doc_id long, ids array<int>" + (
        ", decoded string" if decode else ""
    )
    return map_batches(
        positions.join(chunk_tables.hint("merge"), "block", "left"),
        output_schema,
        _assemble,
        model,
        decode,
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``ids``. Null arrays yield empty strings; null elements are skipped."""
    model = broadcast_tokenizer(df.sparkSession, model_path)
    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    return with_batch_columns(
        df,
        ids,
        "decoded string",
        lambda id_lists: {"decoded": _decode_id_lists(_load(model), id_lists)},
    )


def _load(model: Broadcast) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.value)


def _validate_word_boundaries(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    if processor.normalize("a") != f"{WORD_START_MARKER}a" or any(
        map(re.compile(f"[^{WORD_START_MARKER}]{WORD_START_MARKER}").search, pieces)
    ):
        raise ValueError(
            "the model must mark the start of a text, and none of its pieces may run into a marker"
        )


def _decode_id_lists(
    processor: SentencePieceProcessor, id_lists: pa.ListArray
) -> list[str]:
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()
    return [
        processor.decode(ids[start:end].tolist()) if end > start else ""
        for start, end in zip(offsets, offsets[1:])
    ]


def _coalesce_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= _BLOCK_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _find_marker_run_starts(data: bytes) -> np.ndarray:
    """Return the starting byte offset of each run of markers in UTF-8 ``data``."""
    values, (lead, second, third) = (
        np.frombuffer(data, np.uint8),
        WORD_START_MARKER.encode(),
    )
    offsets = np.flatnonzero(values == lead)
    offsets = offsets[(values[offsets + 1] == second) & (values[offsets + 2] == third)]
    return offsets[np.diff(offsets, prepend=-1) != len(WORD_START_MARKER.encode())]


def _build_blocks(batches: Batches, model: Broadcast, owners: int) -> Iterator[_Block]:
    processor = _load(model)
    for block_idx, batch in enumerate(_coalesce_batches(batches)):
        normalized_texts = [
            processor.normalize(text).encode()
            for text in to_object_array(batch["text"])
        ]
        data = b"".join(normalized_texts)
        byte_offsets = prefix_sums([len(text) for text in normalized_texts])
        chunks, codes, doc_offsets = split_distinct_chunks(
            data, byte_offsets, _find_marker_run_starts(data)
        )
        block_id = xxhash.xxh3_128_digest(
            data, seed=(TaskContext.get().partitionId() << 32) + block_idx
        )
        owner_ids = (hash_values(chunks) % np.uint64(owners)).astype(np.int64)
        yield _Block(
            block_id,
            batch["doc_id"],
            chunks,
            codes,
            doc_offsets,
            *group_indices_by_label(owner_ids),
        )


def _ask(batches: Batches, model: Broadcast, owners: int) -> Iterator[Columns]:
    for block in _build_blocks(batches, model, owners):
        # Normalized text contains no spaces, so a space is a safe chunk delimiter.
        chunks = [
            zstandard.compress(b" ".join(block.chunks[group])) for group in block.groups
        ]
        yield {
            "block": [block.name] * len(chunks),
            "owner": block.owners,
            "chunks": chunks,
        }


def _positions(batches: Batches, model: Broadcast, owners: int) -> Iterator[Columns]:
    """Yield one row per block, with codes remapped to match the chunk order in the owners' responses."""
    for block in _build_blocks(batches, model, owners):
        response_indices = np.argsort(np.concatenate(block.groups or [[]])).astype(
            np.int32
        )
        yield {
            "block": [block.name],
            "doc_ids": pa.ListArray.from_arrays([0, len(block.doc_ids)], block.doc_ids),
            "first": [compress_ints(block.first)],
            "codes": [compress_ints(response_indices[block.codes])],
        }


def _segment(batches: Batches, model: Broadcast) -> Iterator[Columns]:
    """Look up the token ids of requested chunks in a per-task cache, tokenizing on a cache miss."""
    processor, cache = _load(model), {}
    marker_only_ids = [processor.piece_to_id(WORD_START_MARKER)]
    for batch in batches:
        lengths, ids = [], []
        for request in to_object_array(batch["chunks"]):
            if len(cache) > _TABLE_CHUNKS:
                cache.clear()
            chunks = zstandard.decompress(request).decode().split(" ")
            for chunk in chunks:
                if chunk not in cache:
                    # Strip the leading marker, since the model prepends one when encoding.
                    cache[chunk] = array(
                        "i", processor.encode(chunk[1:]) or marker_only_ids
                    ).tobytes()
            encoded_chunks = [cache[chunk] for chunk in chunks]
            lengths.append(
                compress_ints(np.fromiter(map(len, encoded_chunks), np.int32) // 4)
            )
            ids.append(compress_ints(np.frombuffer(b"".join(encoded_chunks), np.int32)))
        yield {
            "block": batch["block"],
            "owner": batch["owner"],
            "lengths": lengths,
            "ids": ids,
        }


def _build_chunk_table(responses: list[dict]) -> pa.ListArray:
    responses = sorted(responses, key=lambda response: response["owner"])
    lengths, ids = (
        np.concatenate(
            [
                np.empty(0, np.int32),
                *(decompress_ints(response[name]) for response in responses),
            ]
        )
        for name in ("lengths", "ids")
    )
    return pa.ListArray.from_arrays(prefix_sums(lengths), ids)


def _assemble(batches: Batches, model: Broadcast, decode: bool) -> Iterator[Columns]:
    processor = _load(model) if decode else None
    for block in (row for batch in batches for row in batch.to_pylist()):
        chunk_table = _build_chunk_table(block["table"] or [])
        doc_offsets = decompress_ints(block["first"])
        codes = decompress_ints(block["codes"])
        if len(chunk_table) != codes.max(initial=-1) + 1:
            raise RuntimeError(
                "the documents changed between two readings; store them before encoding"
            )
        for doc_indices in group_indices_by_label(doc_offsets[:-1] // _OUTPUT_CHUNKS)[
            1
        ]:
            start, end = doc_indices[0], doc_indices[-1] + 1
            ids_per_chunk = chunk_table.take(
                codes[doc_offsets[start] : doc_offsets[end]]
            )
            token_offsets = ids_per_chunk.offsets.take(
                doc_offsets[start : end + 1] - doc_offsets[start]
            )
            ids = pa.ListArray.from_arrays(token_offsets, ids_per_chunk.values)
            yield {
                "doc_id": block["doc_ids"][start:end],
                "ids": ids,
                "decoded": decode and _decode_id_lists(processor, ids),
            }
