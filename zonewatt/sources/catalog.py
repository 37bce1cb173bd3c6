"""Spark catalog views over a source's tables, on which other views can be built.

A view created from a DataFrame keeps the file listing from creation time. These views are defined in SQL over a
path instead, so Spark lists the files on every read and picks up newly appended rows.
"""

import hashlib

from pyspark.sql import SparkSession

from zonewatt import schemas
from zonewatt.columns import HOUR, TIME
from zonewatt.functions.time import HOUR_MICROS
from zonewatt.functions.values import quote_identifier

MICROS_PAST_HOUR = f"pmod(unix_micros({TIME}), {HOUR_MICROS})"

_HOUR_START = f"timestamp_micros(unix_micros({TIME}) - {MICROS_PAST_HOUR})"


class TableView:
    """A catalog view over ``table`` in the source at ``folder``, exposing the table's columns plus ``hourly``."""

    def __init__(self, spark: SparkSession, folder: str, table: str):
        self._spark, self._table = spark, table
        self.name = f"default.zonewatt_{table}_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self.name)

    def point_at(
        self, file_format: str, location: str | None, has_hour: bool = False
    ) -> str:
        """Create or replace the view over ``location`` and return its name. Without a location, the view is empty."""
        schema = schemas.STORED_TABLES[self._table]
        measures = schemas.measure_columns(self._table)
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        relation = (
            f"{file_format}.{quote_identifier(location)}"
            if location
            else f"(SELECT {null_columns} WHERE false)"
        )
        columns = ", ".join(
            f"nanvl({name}, NULL) AS {name}" if name in measures else name
            for name in schema.names
        )
        hour_expr = HOUR if location and has_hour else _HOUR_START
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT {columns}, {hour_expr} AS {HOUR} FROM {relation}"
        )
        return self.name
