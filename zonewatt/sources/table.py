"""A Parquet table with atomic writes.

Spark writes each batch to a staging directory, which is then committed by renaming it::

    <table>/version=000000001/batch=000003-append-<label>/part=2024/*.parquet

An interrupted job therefore leaves the table unchanged. A batch's optional label is an idempotency key: writing
the same label again is a no-op, so jobs and streams can restart without duplicating rows. Replaced directories
stay on disk for in-flight readers; ``Table.superseded`` lists them for a retention job.

A table supports one writer at a time and requires a file system with atomic directory renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from zonewatt import schemas
from zonewatt.functions.values import quote_identifier
from zonewatt.periods import Period, as_window
from zonewatt.session import cached, configure
from zonewatt.sources.files import Folder
from zonewatt.sources.layouts import (
    PARTITION_COLUMN,
    TimePartitionLayout,
    PartitionLayout,
)

_APPEND, _REPLACE = "append", "replace"
_STAGING = "_staging"
_EMPTY_PARTITION = f"{PARTITION_COLUMN}=none"


class ConstraintError(ValueError):
    """Raised when a write violates a table constraint. The table is left unchanged."""


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``rows`` to match ``schema``.

    Missing nullable columns are filled with null. A null in a required column fails the job that evaluates the result.
    """
    input_cols = set(rows.columns)
    if missing_cols := [
        field.name
        for field in schema
        if not field.nullable and field.name not in input_cols
    ]:
        raise ConstraintError(f"required columns are absent: {missing_cols}")

    def build_cast_expr(field: StructField) -> str:
        name = quote_identifier(field.name)
        expr = f"CAST({name if field.name in input_cols else 'NULL'} AS {field.dataType.simpleString()})"
        if not field.nullable:
            expr = f"coalesce({expr}, raise_error('{field.name} is required'))"
        return f"{expr} AS {name}"

    return rows.selectExpr(*map(build_cast_expr, schema))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions, unlike one built from a list."""
    return (
        spark.range(1)
        .filter(F.lit(False))
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


class _Batch(NamedTuple):
    number: int
    mode: str
    label: str

    @classmethod
    def parse(cls, folder: str) -> _Batch:
        number, mode, label = folder.removeprefix("batch=").split("-", 2)
        return cls(int(number), mode, unquote(label))

    @property
    def folder(self) -> str:
        return f"batch={self.number:06d}-{self.mode}-{quote(self.label, safe='')}"


class Table:
    """A versioned Parquet table at ``path``. Reads return an empty DataFrame until the first write.

    ``on_move`` is called after each write that creates or changes the table's ``location``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: PartitionLayout | None = None,
        on_move: Callable[[], None] = lambda: None,
    ):
        self._on_move = on_move
        self.spark = configure(spark)
        self.schema = schema
        self.layout = layout or PartitionLayout()
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        return bool(self._batches())

    def location(self) -> str:
        """Return the current version's directory. It is readable as plain Parquet if it contains only appends."""
        return f"{self.path}/{self._version()}"

    def labels(self) -> list[str]:
        """Return the labels of committed batches, oldest first."""
        return [batch.label for batch in self._batches() if batch.label]

    def partitions(self) -> list[str]:
        return sorted(self._live_folders())

    def superseded(self) -> list[str]:
        """List directories that new reads no longer use. They are safe to delete once no job is using the table.

        An older replace batch is listed as a whole once all its partitions have been overwritten. Deleting it
        also removes its label.
        """
        live_folders = {
            folder for folders in self._live_folders().values() for folder in folders
        }
        stale_folders = [
            *self._versions()[:-1],
            *(f"{_STAGING}/{name}" for name in self._folder.folders(_STAGING)),
        ]
        for batch in self._batches()[:-1]:
            batch_folders = set(self._folders_of(batch).values())
            is_superseded = batch.mode == _REPLACE and not batch_folders & live_folders
            stale_folders += (
                [f"{self._version()}/{batch.folder}"]
                if is_superseded
                else sorted(batch_folders - live_folders)
            )
        return [f"{self.path}/{name}" for name in stale_folders]

    def read(self, period: Period | None = None) -> DataFrame:
        """Read all rows, or one period of a time-partitioned table, pruning the partitions of other years."""
        if period is None:
            return self._read_live(lambda partition: True)
        if not isinstance(layout := self.layout, TimePartitionLayout):
            raise ValueError(f"{self.path} is not partitioned by time")
        window = as_window(period)
        years = set(window.years)
        return self._read_live(
            lambda partition: layout.year_of(partition) in years
        ).filter(window.contains(layout.column))

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        return self._read_live(lambda partition: partition in partitions)

    def read_batch(self, label: str) -> DataFrame:
        """Read the rows written with ``label``."""
        batches = [batch for batch in self._batches() if batch.label == label]
        return self._scan(
            [folder for batch in batches for folder in self._folders_of(batch).values()]
        )

    def read_last_batch(self, skip_empty: bool = False) -> DataFrame:
        """Read the latest batch, or the latest non-empty batch if ``skip_empty`` is set."""
        newest_first = map(self._folders_of, reversed(self._batches()))
        folders = next(filter(None, newest_first) if skip_empty else newest_first, {})
        return self._scan(list(folders.values()))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the partitions that ``rows`` would be written to."""
        return self.layout.partitions_of(rows)

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append ``rows`` without deduplicating them."""
        if label not in self.labels():
            self._add_batch(rows, _APPEND, label)

    def append_absent(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose ``keys`` are not already in the table."""
        self.append(rows.join(self.read(), list(keys), "left_anti"))

    def replace_partitions(
        self, rows: DataFrame, label: str = "", also: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions that ``rows`` belong to, and truncate any in ``also`` that receive no rows."""
        if label not in self.labels():
            self._add_batch(rows, _REPLACE, label, also)

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``."""
        with cached(changes):
            if affected_partitions := self.partitions_of(changes):
                self.replace_partitions(
                    merge_fn(self.read_partitions(affected_partitions), changes),
                    also=affected_partitions,
                )

    def replace(
        self, rows: DataFrame, label: str = "", keep_labels: bool = False
    ) -> None:
        """Overwrite the table by committing a new version that contains only ``rows``.

        Set ``keep_labels`` to carry over earlier batch labels, so that replays are still skipped after a compaction.
        """
        version = self._version()
        existing_batches = self._batches()
        labels = self.labels()
        if label in labels:
            return
        retained_labels = labels if keep_labels else []
        batches = [
            _Batch(number, _APPEND, name)
            for number, name in enumerate([*retained_labels, label], start=1)
        ]
        staging_folder = f"{_STAGING}/{uuid.uuid4().hex}"
        batch_folder = f"{staging_folder}/{batches[-1].folder}"
        self._write(rows, batch_folder)
        self._show_columns(batch_folder)
        for batch in batches[:-1]:
            self._folder.make(f"{staging_folder}/{batch.folder}")
        self._refuse_if_changed(version, existing_batches)
        latest_version = max(
            (int(name.removeprefix("version=")) for name in self._versions()), default=0
        )
        self._folder.publish(staging_folder, f"version={latest_version + 1:09d}")
        self._on_move()

    def _versions(self) -> list[str]:
        return self._folder.folders(prefix="version=")

    def _version(self) -> str:
        return max(self._versions(), default=f"version={1:09d}")

    def _batches(self) -> list[_Batch]:
        return sorted(
            map(_Batch.parse, self._folder.folders(self._version(), "batch="))
        )

    def _folders_of(self, batch: _Batch, version: str | None = None) -> dict[str, str]:
        parent = f"{version or self._version()}/{batch.folder}"
        names = [
            name
            for name in self._folder.folders(parent, f"{PARTITION_COLUMN}=")
            if name != _EMPTY_PARTITION
        ]
        return {
            unquote(name.removeprefix(f"{PARTITION_COLUMN}=")): f"{parent}/{name}"
            for name in names
        }

    def _live_folders(self) -> dict[str, list[str]]:
        live_folders: dict[str, list[str]] = {}
        version = self._version()
        for batch in self._batches():
            for partition, folder in self._folders_of(batch, version).items():
                retained_folders = (
                    live_folders.get(partition, []) if batch.mode == _APPEND else []
                )
                live_folders[partition] = [*retained_folders, folder]
        return live_folders

    def _read_live(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        live_folders = self._live_folders()
        return self._scan(
            [
                folder
                for partition in filter(partition_filter, live_folders)
                for folder in live_folders[partition]
            ]
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(
            schemas.schema(
                self.schema, schemas.optional(schemas.STRING, PARTITION_COLUMN)
            )
        )
        reader = reader.options(basePath=self.location(), pathGlobFilter="*.parquet")
        stored_df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return self.layout.restore(stored_df).select(*self.schema.names)

    def _add_batch(
        self, rows: DataFrame, mode: str, label: str, also: Collection[str] = ()
    ) -> None:
        version = self._version()
        existing_batches = self._batches()
        batch = _Batch(
            existing_batches[-1].number + 1 if existing_batches else 1, mode, label
        )
        staging_folder = f"{_STAGING}/{uuid.uuid4().hex}"
        self._write(rows, staging_folder)
        if not existing_batches:
            self._show_columns(staging_folder)
        for partition in set(also) - {
            name.removeprefix(f"{PARTITION_COLUMN}=")
            for name in self._folder.folders(staging_folder)
        }:
            self._folder.make(f"{staging_folder}/{PARTITION_COLUMN}={partition}")
        self._refuse_if_changed(version, existing_batches)
        self._folder.make(version)
        self._folder.publish(staging_folder, f"{version}/{batch.folder}")
        if not existing_batches:
            self._on_move()

    def _show_columns(self, first_batch_folder: str) -> None:
        """Write an empty file if a version's first batch has no rows, so readers of ``location`` can infer the schema."""
        if not self._folder.folders(first_batch_folder):
            self.layout.arrange(self._scan([])).drop(PARTITION_COLUMN).write.parquet(
                f"{self.path}/{first_batch_folder}/{_EMPTY_PARTITION}"
            )

    def _refuse_if_changed(
        self, expected_version: str, expected_batches: list[_Batch]
    ) -> None:
        """Raise if a concurrent writer committed during this write. This is a best-effort check, not a lock."""
        if (self._version(), self._batches()) != (expected_version, expected_batches):
            raise RuntimeError(
                f"another job changed {self.path} during this write; run this one again"
            )

    def _write(self, rows: DataFrame, folder: str) -> None:
        output_df = self.layout.arrange(conform_to_schema(rows, self.schema))
        try:
            output_df.write.partitionBy(PARTITION_COLUMN).parquet(
                f"{self.path}/{folder}"
            )
        except SparkRuntimeException as error:
            if error.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            raise ConstraintError(
                f"{self.path}: {error.getMessageParameters()['errorMessage']}"
            ) from error


def save_result(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new version of the table at ``path`` and return a DataFrame that reads it back."""
    table = Table(rows.sparkSession, path, rows.schema.toNullable())
    table.replace(rows)
    return table.read()
