"""Predefined corpus queries. Each takes a SparkSession and a folder containing its input tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and ``pages``
(page_id, url, html). Tokenizer files are loaded from ``tokenizer_folder``, which defaults to ``$TOKENIZER_DIR``.
"""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt.llm.decontamination import contamination_report
from zonewatt.llm.licenses import with_licenses
from zonewatt.llm.main_text import (
    fit_extractor,
    label_pages_by_landmarks,
    with_main_text,
)
from zonewatt.llm.pieces import encode_pieces
from zonewatt.llm.pseudonyms import pseudonymize
from zonewatt.llm.quality import evaluate_quality
from zonewatt.llm.sharding import assign_shards
from zonewatt.llm.simhash import near_duplicate_groups
from zonewatt.llm.substrings import remove_repeated_passages
from zonewatt.llm.tables import read_table, materialize, sanitize_text
from zonewatt.llm.token_counts import count_tokens
from zonewatt.session import ensure_min_partitions, new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
RECORD_OVERHEAD_BYTES = 16
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.zonewatt.pseudonym.secret"

_PUBLIC_FALLBACK_KEY = "a public key for trial runs"


def get_tokenizer_path(name: str, tokenizer_folder: str | None = None) -> str:
    return f"{tokenizer_folder or os.environ['TOKENIZER_DIR']}/{name}"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key in ``spark.zonewatt.pseudonym.secret``. If unset, log a warning and use a publicly known key."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    logging.getLogger(__name__).warning(
        "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
    )
    return _PUBLIC_FALLBACK_KEY


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule statistics and anomaly score, and whether it passes the quality filter."""
    return evaluate_quality(
        _read_documents(spark, folder), read_table(spark, folder, "labels")
    )


def shard_manifest(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shard row counts differ by at most one."""
    text_bytes = sanitize_text().cast("binary")
    records_df = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    sharded_df = assign_shards(
        records_df, ["doc_id"], shards, tie_breakers=["text_crc32", "size"]
    )
    # grown_shard is null: predicting a row's shard after adding a shard would require a purely key-based strategy.
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        *records_df.columns, strategy, "shard", "slot", grown_shard, "home_shard"
    )


def with_piece_digests(encoded_df: DataFrame) -> DataFrame:
    """Add the token count and SHA-256 digests of ``ids`` and ``decoded``, for comparing runs."""
    return encoded_df.withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), ","), 256
            ),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def piece_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    encoded_df = encode_pieces(
        _read_documents(spark, folder),
        get_tokenizer_path(PIECE_MODEL, tokenizer_folder),
        decode=True,
    )
    return with_piece_digests(encoded_df).drop("ids", "decoded")


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_folder: str | None = None,
    cache: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens. Pass a ``cache`` folder to reuse counts across runs."""
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_folder)
    counts_df = count_tokens(
        _read_documents(spark, folder),
        tokenizer_path,
        cache or new_scratch_path(spark, "token-counts"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, and summarize the result per document."""
    deduplicated_df = remove_repeated_passages(
        _read_documents(spark, folder), window=13
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming distance <= 2)."""
    groups_df = near_duplicate_groups(
        _read_documents(spark, folder), shingle_words=3, max_distance=2
    )
    return groups_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that share 13 consecutive tokens with a benchmark item, allowing up to two substitutions."""
    return contamination_report(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses and rights statements mentioned in each document."""
    return with_licenses(_read_documents(spark, folder)).drop("text", "detections")


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, plus the count and types of replacements."""
    return pseudonymize(_read_documents(spark, folder), get_pseudonym_key(spark))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text, using a model trained on pages labelled by HTML landmarks."""
    pages_df = read_table(spark, folder, "pages").select("page_id", "url", "html")
    model = fit_extractor(
        materialize(label_pages_by_landmarks(pages_df), "labelled-pages")
    )
    extracted_df = with_main_text(ensure_min_partitions(pages_df), model)
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
