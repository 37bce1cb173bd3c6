"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from zonewatt.models.family import TrainingSet
from zonewatt.sources.files import Folder
from zonewatt.sources.inputs import INPUT_TABLES

NAN = float("nan")


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_arrow_table(table_name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table with an input table's schema, filling missing columns with nulls."""
    schema = pa.schema(
        field.with_nullable(True)
        for field in to_arrow_schema(INPUT_TABLES[table_name][1])
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with an input table's schema from tuples of its leading columns."""
    column_names = INPUT_TABLES[table_name][1].names
    return spark.createDataFrame(
        to_arrow_table(table_name, (dict(zip(column_names, row)) for row in rows))
    )


def training_set(
    spark: SparkSession, inputs: np.ndarray, targets: np.ndarray, **kwargs: Any
) -> TrainingSet:
    """Build a single-zone training set from matrices, using the same samples for training and validation."""
    hours = pa.array(np.arange(len(inputs)) * 3_600_000_000, pa.timestamp("us", "UTC"))
    columns = {
        "country_code": ["AA"] * len(hours),
        "hourly": hours,
        "inputs": list(inputs),
        "targets": list(targets),
    }
    samples_df = spark.createDataFrame(pa.table(columns))
    return TrainingSet(
        samples_df,
        len(inputs),
        samples_df,
        len(inputs),
        inputs.shape[1],
        targets.shape[1],
        **kwargs,
    )


def append_input_file(input_dir: Path | str, table_name: str, table: pa.Table) -> None:
    """Append one Parquet part file to an input table."""
    table_dir = Path(input_dir) / f"{INPUT_TABLES[table_name][0]}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def read_input(input_dir: Path | str, table_name: str) -> pa.Table:
    return pq.read_table(Path(input_dir) / f"{INPUT_TABLES[table_name][0]}.parquet")


def connect_duckdb(input_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for file_name, _ in INPUT_TABLES.values():
        path = Path(input_dir) / f"{file_name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(file_name)
    return connection


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps in UTC and nulls first."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    values = [
        [_to_utc(value) for value in table[name].to_pylist()]
        for name in columns or table.column_names
    ]
    return sorted(zip(*values), key=_sort_key)


def _to_utc(value: Any) -> Any:
    if not isinstance(value, datetime):
        return value
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def _sort_key(row: tuple) -> list:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _is_close(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``.

    Key columns must come first because rows are aligned by sorting.
    """
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_before_publishing(part_of_path: str = "", after: int = 0) -> Iterator[None]:
    """Allow ``after`` writes to matching paths, then raise ``Stopped`` just before each later one is published."""
    original_publish = Folder.publish
    write_counter = count()

    def publish_or_fail(folder: Folder, staged: str, name: str) -> None:
        if part_of_path in f"{folder.path}/{name}" and next(write_counter) >= after:
            raise Stopped(f"stopped before {folder.path}/{name}")
        original_publish(folder, staged, name)

    with mock.patch.object(Folder, "publish", publish_or_fail):
        yield
