"""A log-structured keyed table for frequent small changes, where write cost scales with batch size, not table size.

Each write appends a numbered run of rows, and reads merge the rows for each key. Tiered compaction limits the
number of runs: every 8th write compacts the seven preceding runs, every 64th also compacts the seven larger runs
before those, and so on. After n writes a row has been rewritten about log(n) / log(8) times, and a read opens at
most seven times that many runs.

Each run is committed with a single rename. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Collection
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonewatt.session import configure
from zonewatt.sources.files import Folder
from zonewatt.sources.layouts import PARTITION_COLUMN, PartitionLayout
from zonewatt.sources.table import conform_to_schema, create_empty_df

FAN_IN = 8

_MAX_LEVELS = 10


class KeySet(NamedTuple):
    """Distinct key values (``rows``) and, if known, the ``partitions`` that contain them."""

    rows: DataFrame
    partitions: Collection[str] | None = None


def keep_all(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. Use as the ``collapse`` function of an append-only table."""
    return rows


class ChangeLog:
    """A merge-on-read table at ``path``. Reads return no rows until the first write.

    ``collapse`` reduces rows of ``schema`` to one per key, and must be commutative and associative.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        collapse: Callable[[DataFrame], DataFrame],
        layout: PartitionLayout,
    ):
        self.spark = configure(spark)
        self.schema = schema
        self.layout = layout
        self._collapse = collapse
        self._folder = Folder(spark, path)

    def runs(self) -> list[int]:
        """Return the active run numbers, oldest first, without listing the directory."""
        runs = [0]
        for level in reversed(range(_MAX_LEVELS)):
            while self._folder.exists(_format_run_name(runs[-1] + FAN_IN**level)):
                runs.append(runs[-1] + FAN_IN**level)
        return runs[1:]

    def next_run(self) -> int:
        return max(self.runs(), default=0) + 1

    def superseded(self) -> list[str]:
        """Return the directories that new reads no longer use. They can be deleted once no job is using the table."""
        unused_dirs = set(self._folder.folders()) - set(
            map(_format_run_name, self.runs())
        )
        return [f"{self._folder.path}/{name}" for name in sorted(unused_dirs)]

    def read(self, keys: KeySet | None = None) -> DataFrame:
        """Return one row per key. If given, ``keys`` prunes partitions and filters rows before they are merged."""
        runs = self.runs()
        df = self._scan(runs, keys and keys.partitions)
        if keys:
            df = df.join(keys.rows, keys.rows.columns, "left_semi")
        return (self._collapse(df) if len(runs) > 1 else df).select(*self.schema.names)

    def add(self, rows: DataFrame, label: str = "") -> None:
        """Write ``rows`` as a new run. A write that repeats the previous write's ``label`` is skipped as a replay."""
        runs = self.runs()
        run_number = self.next_run()
        marker = f"_label-{quote(label, safe='')}"
        if label and self._folder.exists(
            f"{_format_run_name(run_number - 1)}/{marker}"
        ):
            return
        compaction_span = max(
            FAN_IN**level
            for level in range(_MAX_LEVELS)
            if run_number % FAN_IN**level == 0
        )
        to_compact_df = self._scan(
            [run for run in runs if run > run_number - compaction_span]
        )
        merged_df = self._collapse(
            conform_to_schema(rows, self.schema).union(to_compact_df)
        ).select(*self.schema.names)
        staging_dir = f"_staging-{uuid.uuid4().hex}"
        self.layout.arrange(merged_df).write.partitionBy(PARTITION_COLUMN).parquet(
            f"{self._folder.path}/{staging_dir}"
        )
        self._folder.make(f"{staging_dir}/{marker}")
        self._folder.publish(staging_dir, _format_run_name(run_number))

    def _scan(
        self, runs: list[int], partitions: Collection[str] | None = None
    ) -> DataFrame:
        paths = [
            f"{self._folder.path}/{run}/{name}"
            for run in map(_format_run_name, runs)
            for name in self._folder.folders(run, f"{PARTITION_COLUMN}=")
            if partitions is None
            or name.removeprefix(f"{PARTITION_COLUMN}=") in partitions
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )


def _format_run_name(run: int) -> str:
    return f"run-{run:09d}"
