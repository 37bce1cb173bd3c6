"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, pseudonymize and encode.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

The input folder contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage reads the previous stage's
full output from Parquet in the shared folder, so losing an executor recomputes at most part of one stage.

No stage truncates long texts or drops a row because its ``doc_id`` is null or duplicated, and empty input produces
empty output. Every stage except the last preserves its input columns, regardless of their names or null values.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt.llm.decontamination import drop_contaminated
from zonewatt.llm.pieces import encode_pieces
from zonewatt.llm.pseudonyms import pseudonymize
from zonewatt.llm.quality import drop_low_quality_documents
from zonewatt.llm.queries import (
    PIECE_MODEL,
    with_piece_digests,
    get_pseudonym_key,
    get_tokenizer_path,
)
from zonewatt.llm.simhash import drop_near_duplicates
from zonewatt.llm.tables import read_table, materialize
from zonewatt.session import create_session, ensure_min_partitions


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a hard rule or that the isolation forest flags as anomalous.

    Null and empty texts fail the length rule. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality_documents(
        ensure_min_partitions(docs), read_table(spark, sf_dir, "labels")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Null and empty texts form one group. Duplicate rows are reduced to one, and ties on id are broken by text hash.
    """
    return drop_near_duplicates(
        ensure_min_partitions(docs), shingle_words=3, max_distance=2
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null texts, empty texts and uncontaminated duplicates are kept."""
    return drop_contaminated(
        ensure_min_partitions(docs), read_table(spark, sf_dir, "benchmark")
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars`` for modified texts.

    No rows are dropped. Null, empty and PII-free texts are unchanged, and duplicate rows get the same pseudonyms.
    """
    pseudonymized_df = pseudonymize(
        ensure_min_partitions(docs).select(F.struct("*").alias("row"), "text"),
        get_pseudonym_key(spark),
    )
    n_chars = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return pseudonymized_df.select(updated_row.alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ``ids``, token count and digests of the ids and decoded text.

    Produces one row per input row, including duplicates. Null and empty texts have no ids.
    """
    return with_piece_digests(
        encode_pieces(
            ensure_min_partitions(docs), get_tokenizer_path(PIECE_MODEL), decode=True
        )
    ).drop("decoded")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii_pseudonyms", hide_personal_data),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` in order to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), stage_name)
    return docs


if __name__ == "__main__":
    source, target = sys.argv[1:]
    run(create_session(), source).write.parquet(target)
