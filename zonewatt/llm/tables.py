"""Helpers to read corpus tables, materialize intermediate results, and filter documents without shuffling text."""

from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt.session import new_scratch_path
from zonewatt.sources.files import Folder

# Composite key that identifies documents even if ids are null or duplicated. See ``document_key``.
DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
MAX_BROADCAST_KEYS = 500_000
MAX_TOKENIZER_BYTES = 64 << 20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def document_key() -> list[Column]:
    """Return the expressions that compute ``DOCUMENT_KEY_COLUMNS`` for a document table."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, appending underscores to ``name`` until it is unique in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that the result survives executor loss.

    Upstream shuffle files are cleaned up immediately, since they will not be read again.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, max_rows: int, *hash_cols: Column | str) -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest hashes of ``hash_cols``, regardless of partitioning."""
    unit_hash = F.shiftrightunsigned(F.xxhash64(*hash_cols), 11) / float(1 << 53)
    # Pre-filter so that each task does not send ``max_rows`` rows to the final sort.
    return (
        df.filter(unit_hash < (2 * max_rows + 100) / max(df.count(), 1))
        .orderBy(unit_hash)
        .limit(max_rows)
    )


def filter_documents_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a ``left_semi`` or ``left_anti`` join to ``keys`` on ``DOCUMENT_KEY_COLUMNS``.

    ``keys`` should be materialized, as it is counted first. Small key sets are broadcast to avoid shuffling text.
    """
    join_hint = "broadcast" if keys.count() <= MAX_BROADCAST_KEYS else "merge"
    key_column = unique_column_name(docs, "key")
    join_keys = keys.select(F.struct(*DOCUMENT_KEY_COLUMNS).alias(key_column)).hint(
        join_hint
    )
    return docs.join(join_keys, F.struct(*document_key()) == F.col(key_column), how)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a tokenizer file (local path or Hadoop URL), so executors need no access to the file."""
    folder, _, filename = str(path).rpartition("/")
    content = (
        Folder(spark, folder).read(filename)
        if ":/" in folder
        else Path(path).read_bytes()
    )
    if len(content) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer: {len(content)} bytes")
    return spark.sparkContext.broadcast(content)
