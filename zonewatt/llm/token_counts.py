"""Token counts through a cache that is keyed by digests of the content and of the tokenizer.

A run encodes only the distinct texts that the cache lacks, and appends their counts to it. The append happens
entirely or not at all, so a stopped run leaves the cache valid. The cache takes one writer at a time.
"""

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonewatt.llm.batches import Batches, Columns, map_batches
from zonewatt.llm.tables import broadcast_tokenizer, materialize, sanitize_text
from zonewatt.llm.words import (
    to_object_array,
    split_distinct_chunks,
    flatten_to_bytes,
    prefix_sums,
)
from zonewatt.operators.keyed import salted_left_join
from zonewatt.sources.layouts import ValuePartitionLayout
from zonewatt.sources.table import Table

TokenCounter = Callable[[pa.Array], np.ndarray | list[int]]

_MAX_CACHED_CHUNKS = 500_000
_CHUNKS_PER_CALL = 2_000


def open_token_count_cache(spark: SparkSession, folder: str) -> Table:
    """The cache at ``folder``, with a partition per tokenizer."""
    schema = StructType.fromDDL(
        "tokenizer_digest string, content_digest binary, n_tokens long"
    )
    return Table(spark, folder, schema, ValuePartitionLayout("tokenizer_digest"))


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_folder: str,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, and ``n_bytes`` and ``n_tokens`` of its whole normalized ``text``.

    A ``.model`` file is read by sentencepiece and any other by tokenizers. Nothing is added, cut or padded. Another
    file or library version has other cache entries. Normalizing turns null into the empty text, which has no tokens,
    and then applies ``normalize``, if the texts are to be counted in another form, say with uniform line ends.

    Rows with a null or repeated id each get a row, other columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    is_sentencepiece = str(tokenizer_path).endswith(".model")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    cache = open_token_count_cache(spark, cache_folder)
    library = sentencepiece if is_sentencepiece else tokenizers
    version = hashlib.sha256(
        f"{library.__name__} {library.__version__} ".encode() + tokenizer.value
    ).hexdigest()

    def cached_counts() -> DataFrame:
        return (
            cache.read()
            .filter(F.col("tokenizer_digest") == version)
            .select("content_digest", "n_tokens")
        )

    content = docs.select(
        "doc_id",
        (normalize(sanitize_text()) if normalize else sanitize_text()).alias("text"),
    )
    content = content.withColumn("content_digest", F.unhex(F.sha2("text", 256)))
    digests = content.select(
        "doc_id", "content_digest", F.octet_length("text").cast("long").alias("n_bytes")
    )
    digests = materialize(digests, "content-digests")
    misses = (
        digests.select("content_digest")
        .distinct()
        .join(cached_counts(), "content_digest", "left_anti")
    )
    misses = materialize(misses, "cache-misses")
    if not misses.isEmpty():
        # Spark knows the size of the stored misses. If they are few, it drops all other texts before the shuffle.
        texts = content.groupBy("content_digest").agg(F.first("text").alias("text"))
        missing = texts.join(misses, "content_digest", "left_semi")
        counts = map_batches(
            missing,
            "content_digest binary, n_tokens long",
            _encode,
            tokenizer,
            is_sentencepiece,
        )
        cache.append(
            counts.withColumn("tokenizer_digest", F.lit(version)).hint("rebalance")
        )
    counted = salted_left_join(
        digests, cached_counts(), ["content_digest"], spread_by=["doc_id"]
    )
    return counted.select("doc_id", "n_bytes", "n_tokens")


def _encode(
    batches: Batches, tokenizer: Broadcast, is_sentencepiece: bool
) -> Iterator[Columns]:
    count = (_sentencepiece_counter if is_sentencepiece else _tokenizers_counter)(
        tokenizer.value
    )
    for batch in batches:
        yield {
            "content_digest": batch["content_digest"],
            "n_tokens": count(batch["text"]),
        }


def _sentencepiece_counter(model: bytes) -> TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return lambda texts: [
        len(processor.encode(text)) for text in to_object_array(texts)
    ]


def _tokenizers_counter(definition: bytes) -> TokenCounter:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _splits_before_spaces(tokenizer):
        return _CachedChunkCounter(tokenizer)
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False))
        for text in to_object_array(texts)
    ]


def _splits_before_spaces(tokenizer: tokenizers.Tokenizer) -> bool:
    """Whether a space after a visible character always starts a token, whatever stands around them."""
    splitter = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and splitter.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not any(
            " " in token.content or token.lstrip or token.rstrip or token.single_word
            for token in added
        )
    )


class _CachedChunkCounter:
    """Counts a text as the sum over its chunks, cut before spaces. Most chunks recur, and are encoded only once."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._tokenizer = tokenizer
        self._known: dict[bytes, int] = {}

    def __call__(self, texts: pa.Array) -> np.ndarray:
        data, bounds = flatten_to_bytes(texts)
        values = np.frombuffer(data, np.uint8)
        after_visible = (values[:-1] > ord(" ")) & (values[:-1] <= ord("~"))
        cuts = np.flatnonzero(after_visible & (values[1:] == ord(" "))) + 1
        chunks, codes, first = split_distinct_chunks(data, bounds, cuts)
        return np.diff(prefix_sums(self._counts(chunks)[codes])[first])

    def _counts(self, chunks: np.ndarray) -> np.ndarray:
        if len(self._known) > _MAX_CACHED_CHUNKS:
            self._known.clear()
        new = [chunk for chunk in chunks if chunk not in self._known]
        for start in range(0, len(new), _CHUNKS_PER_CALL):
            part = new[start : start + _CHUNKS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                [chunk.decode() for chunk in part], add_special_tokens=False
            )
            self._known.update(zip(part, map(len, encodings)))
        return np.fromiter(map(self._known.__getitem__, chunks), np.int64, len(chunks))
