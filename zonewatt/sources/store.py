"""Storage for five append-only time series tables and the forecast ledger, under one root directory."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonewatt import schemas
from zonewatt.columns import LEDGER_KEY, TIME
from zonewatt.functions.values import all_matching_labels
from zonewatt.operators import ledger_rules
from zonewatt.periods import Period
from zonewatt.schemas import INT, LONG, optional
from zonewatt.session import (
    configure,
    run_in_parallel,
    new_scratch_path,
    splits_of_at_most,
)
from zonewatt.sources.catalog import TableView
from zonewatt.sources.inputs import Inputs, replace_nan_with_null
from zonewatt.sources.layouts import TimePartitionLayout, HourColumnLayout
from zonewatt.sources.table import ConstraintError, Table

# Lineage columns identify each row's source record. They are stored but excluded from the table's public schema.
_LINEAGE_SCHEMAS = {
    **dict.fromkeys(schemas.SERIES_TABLES, optional(LONG, "record_id")),
    "weather": schemas.schema(
        optional(LONG, "payload_id"), optional(INT, "hour_index")
    ),
    "ledger": optional(LONG, "submission_id"),
}
# Tables that hourly views average. The others are sampled on the hour, so their timestamp already equals the hour.
_AVERAGED_TABLES = ("weather", "load")
# Keep splits small: each task sorts its whole input, and readings take over 20x their Parquet size in memory.
_FILL_SPLIT_BYTES = 16 << 20


class Store:
    """The ``weather``, ``load``, ``generation``, ``capacity``, ``flows`` and ``ledger`` tables.

    Each table is partitioned by UTC year.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> Table:
        """Return the named table, including its lineage columns."""
        if name not in schemas.STORED_TABLES:
            raise ValueError(
                f"the store has no table {name!r}; it has {list(schemas.STORED_TABLES)}"
            )
        schema = schemas.schema(schemas.STORED_TABLES[name], _LINEAGE_SCHEMAS[name])
        layout = (
            HourColumnLayout(TIME)
            if name in _AVERAGED_TABLES
            else TimePartitionLayout(TIME)
        )
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            layout,
            on_move=partial(self._refresh_view, name),
        )

    def read(self, name: str, period: Period | None = None) -> DataFrame:
        """Read a table, optionally filtered to a UTC year, an inclusive range of years or a time window."""
        return replace_nan_with_null(
            self.table(name).read(period).select(*schemas.STORED_TABLES[name].names)
        )

    def read_around(self, name: str, rows: DataFrame) -> DataFrame:
        """Read the year partitions that ``rows`` belong to, the only ones that can contain conflicting keys."""
        table = self.table(name)
        return table.read_partitions(
            table.partitions_of(rows) if table.exists() else []
        )

    def location(self, name: str) -> str:
        return self.table(name).location()

    def view(self, name: str) -> str:
        """Register a catalog view for a table and return its name. The view is refreshed after each overwrite."""
        location = self.location(name) if self.table(name).exists() else None
        return TableView(self.spark, self.folder, name).point_at(
            "parquet", location, has_hour=name in _AVERAGED_TABLES
        )

    def _refresh_view(self, name: str) -> None:
        if TableView(self.spark, self.folder, name).exists():
            self.view(name)

    def quarantine(self, name: str, schema: StructType) -> Table:
        """Return a quarantine table for rejected rows of ``schema``, with an added ``reason`` column."""
        return Table(
            self.spark,
            f"{self.folder}/quarantine/{name}",
            schemas.quarantine_schema(schema),
        )

    def fill(
        self, inputs: Inputs, names: Sequence[str] = tuple(schemas.STORED_TABLES)
    ) -> None:
        """Bulk load tables from an input directory.

        Time series tables are overwritten with the input rows. The ledger is a permanent record and is never
        overwritten: a new store imports the input ledger with its original ids, and an existing ledger only
        receives missing keys. In both cases, ``ConstraintError`` is raised if a row violates the ledger's rules.
        """
        with splits_of_at_most(inputs.spark, _FILL_SPLIT_BYTES):
            run_in_parallel(
                self.spark, [partial(self._fill, inputs, name) for name in names]
            )

    def _fill(self, inputs: Inputs, name: str) -> None:
        table = self.table(name)
        if name != "ledger":
            table.replace(inputs.read(name))
        elif table.exists():
            self.append(
                name,
                inputs.read(name).join(table.read(), LEDGER_KEY, "left_anti"),
                arrival=["data_id"],
            )
        else:
            self._check_ledger_rules(inputs.read(name))
            table.replace(inputs.read_verbatim(name))

    def append(
        self,
        name: str,
        rows: DataFrame,
        label: str = "",
        arrival: Sequence[str] | None = None,
    ) -> None:
        """Append rows in time order, assigning new ``data_id`` values greater than all existing ones.

        Timestamp ties are broken by the ``arrival`` columns (the lineage columns by default), so the latest
        arrival gets the highest id and takes precedence. NaN is stored as null. The whole batch is rejected with
        ``ConstraintError`` if a required value is missing or, for the ledger, if any rule is violated. Passing a
        ``label`` makes the append idempotent.
        """
        table = self.table(name)
        if label in table.labels():
            return
        rows = replace_nan_with_null(rows)
        if name == "ledger":
            self._check_ledger_rules(rows)
        arrival = _LINEAGE_SCHEMAS[name].names if arrival is None else arrival
        # Sort by every column to spread skewed timestamps across tasks and keep ids deterministic on task retry.
        sort_cols = [
            column
            for column in dict.fromkeys([TIME, *arrival, *table.schema.names])
            if column in rows.columns
        ]
        # Ids increase monotonically, so the latest non-empty batch contains the maximum.
        max_id = (
            table.read_last_batch(skip_empty=True).agg(F.max("data_id")).first()[0] or 0
        )
        sorted_df = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        table.append(
            sorted_df.withColumn(
                "data_id", F.monotonically_increasing_id() + (max_id + 1)
            ),
            label,
        )

    def _check_ledger_rules(self, rows: DataFrame) -> None:
        existing_df = self.read_around("ledger", rows)
        rows = rows.unionByName(
            existing_df.filter(F.lit(False)), allowMissingColumns=True
        )
        row_violations = rows.select(
            F.explode(
                all_matching_labels(ledger_rules.row_violation_conditions())
            ).alias("rule")
        )
        key_violations = ledger_rules.compute_key_stats(rows, existing_df, TIME).select(
            F.explode(all_matching_labels(ledger_rules.key_violation_conditions()))
        )
        if violation_counts := dict(
            row_violations.union(key_violations).groupBy("rule").count().collect()
        ):
            raise ConstraintError(
                f"the ledger refuses the batch; breaches per rule: {violation_counts}"
            )


def open_store(spark: SparkSession, folder: str | None = None) -> Store:
    """Open the store at ``folder``, defaulting to a new, empty store in the shared scratch directory."""
    return Store(spark, folder or new_scratch_path(spark, "store"))
