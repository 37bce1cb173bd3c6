"""Spark session setup, shared scratch space and job execution helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_REQUIRED_SETTINGS = {
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A JSON object with duplicate keys is well-formed; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup tables such as yearly capacity are broadcast if their runtime size is below this, and shuffled otherwise.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams run in cloned sessions, which share compiled code only if they share a class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. ``master`` defaults to the one from spark-submit."""
    builder = SparkSession.builder.appName("zonewatt").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that the library relies on. Every source calls this on the session it is given."""
    for key, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a session on one machine may leave the setting out; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="zonewatt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path in the shared scratch space."""
    return f"{get_shared_folder(spark)}/zonewatt/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` to the default parallelism if it has fewer partitions. Use before expensive work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def splits_of_at_most(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily cap the session's input split size at ``size`` bytes. Unsplittable files may exceed the cap."""
    if (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(_MAX_PARTITION_BYTES_SETTING)
        )
        <= size
    ):
        yield
        return
    previous_value = spark.conf.get(_MAX_PARTITION_BYTES_SETTING, None)
    spark.conf.set(_MAX_PARTITION_BYTES_SETTING, size)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_MAX_PARTITION_BYTES_SETTING)
        else:
            spark.conf.set(_MAX_PARTITION_BYTES_SETTING, previous_value)


def run_in_parallel(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so their Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
