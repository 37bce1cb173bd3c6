"""Running vectorized Python on batches of bounded size, and packing arrays for a shuffle."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonewatt.llm.tables import unique_column_name

# A batch ends with the row that takes it past this size, so a worker's memory follows the longest text at worst.
BATCH_BYTES = 2 << 20

Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]


def with_batch_columns(
    rows: DataFrame, source: Column, schema: str, kernel: Callable[[pa.Array], Columns]
) -> DataFrame:
    """Add the columns of ``schema``, which ``kernel`` computes from batches of ``source``.

    Columns of the same names are replaced. Only ``source`` is sent to Python.
    """
    fields, to_batch = _prepare_arrow_conversion(rows, schema)

    def compute(values: pa.Array) -> pa.Array:
        return to_batch(kernel(values)).to_struct_array()

    # The mark keeps the optimizer from running the kernel a second time for a filter on its result.
    result = F.arrow_udf(compute, fields).asNondeterministic()(source)
    name = unique_column_name(rows, "computed")
    return (
        rows.withColumn(name, result)
        .withColumns({field: F.col(name)[field] for field in fields.names})
        .drop(name)
    )


def map_batches(
    rows: DataFrame,
    schema: str,
    task: Callable[..., Iterator[Columns]],
    *arguments: Any
) -> DataFrame:
    """The rows that ``task(batches, *arguments)`` yields for each partition, as mappings from name to values."""
    fields, to_batch = _prepare_arrow_conversion(rows, schema)

    def run(batches: Batches) -> Batches:
        return map(to_batch, task(batches, *arguments))

    run.__name__ = task.__name__
    return rows.mapInArrow(run, fields)


def _prepare_arrow_conversion(
    rows: DataFrame, schema: str
) -> tuple[StructType, Callable[[Columns], pa.RecordBatch]]:
    rows.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    )
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)
    return fields, lambda columns: pa.RecordBatch.from_pydict(columns, arrow_schema)


def group_indices_by_label(labels: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct ``labels`` in order, and for each the positions that hold it, also in order."""
    if not len(labels):
        return labels, []
    # NumPy sorts narrow integers by radix.
    order = np.argsort(labels.astype(np.min_scalar_type(labels.max())), kind="stable")
    heads = np.flatnonzero(mark_run_starts(labels[order]))
    return labels[order[heads]], np.split(order, heads[1:])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks the rows that differ from the row before them in any of ``columns``, and the first."""
    heads = np.ones(len(columns[0]), bool)
    heads[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return heads


def compress_ints(numbers: np.ndarray, dtype: type = np.int32) -> bytes:
    """Compress integers. Bytes of equal significance are put together, where the high ones all but vanish."""
    planes = (
        np.ascontiguousarray(numbers, dtype)
        .view(np.uint8)
        .reshape(-1, np.dtype(dtype).itemsize)
        .T
    )
    return zstandard.compress(planes.tobytes(), 1)


def decompress_ints(packed: bytes, dtype: type = np.int32) -> np.ndarray:
    """The inverse of ``pack``."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.frombuffer(planes.T.tobytes(), dtype)
