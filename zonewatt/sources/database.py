"""JDBC access to time series tables in a SQL database."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from zonewatt import schemas
from zonewatt.columns import TIME
from zonewatt.periods import Period, TimeWindow, as_window
from zonewatt.schemas import STRING, TIMESTAMP
from zonewatt.session import configure, materialize, ensure_min_partitions
from zonewatt.sources.inputs import INPUT_TABLES, replace_nan_with_null
from zonewatt.sources.table import conform_to_schema, create_empty_df

URL_SETTING = "spark.zonewatt.jdbc.url"
TABLE_SETTING = "spark.zonewatt.jdbc.table"

_ROW_NUMBER = "staged_row"
# JDBC converts naive timestamps using the JVM time zone, so they are sent as UTC strings.
_UTC_TIMESTAMP_NTZ = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({TIME}) * INTERVAL '0.000001' SECOND"
# They are read back as components, because an embedded database also formats full timestamps in the JVM time zone.
_TIMESTAMP_PARTS = {
    "clock_day": "CAST(CAST({} AS DATE) AS CHAR(10))",
    "clock_hour": "CAST({{fn HOUR({})}} AS INTEGER)",
    "clock_minute": "CAST({{fn MINUTE({})}} AS INTEGER)",
    "clock_text": "CAST({} AS VARCHAR(32))",
}


class DatabaseTable:
    """The table ``name`` at a JDBC ``url``. The first append creates it if it does not exist.

    Its ``time_stamp`` column may be time zone aware or naive; a naive column holds UTC regardless of the client and
    database time zones. ``connections`` limits how many tasks access the database concurrently. ``options``, such as
    ``user``, are passed to Spark's JDBC source.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: StructType,
        connections: int = 8,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.name = name
        self.schema = schema
        self._connections = connections
        self._options = {
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **(options or {}),
        }
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)

    def execute(self, statement: str) -> None:
        """Execute a SQL statement in its own transaction."""
        with self._connection() as (connection, _):
            connection.createStatement().executeUpdate(statement)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` atomically, including duplicates. If ``data_id`` is absent, the database must generate it.

        A task that fails just after committing is retried and would insert its rows twice. To prevent this, tasks
        write rows with unique IDs to a staging table, and a single statement deduplicates and inserts them.
        """
        write_schema = StructType(
            [
                field
                for field in self.schema
                if field.name != "data_id" or field.name in df.columns
            ]
        )
        df = ensure_min_partitions(
            replace_nan_with_null(conform_to_schema(df, write_schema))
        )
        if not self.exists():
            self._write(
                df.withColumn(TIME, F.expr(_UTC_TIMESTAMP_NTZ)).limit(0), self.name
            )
        columns = self._columns()
        df, decode_exprs = self._staged(
            df, has_time_zone=columns[TIME].dataType == TIMESTAMP
        )
        numbered_df = materialize(
            df.withColumn(_ROW_NUMBER, F.monotonically_increasing_id())
        )
        quote = self._dialect.quoteIdentifier
        staging_table = f"zonewatt_staging_{uuid.uuid4().hex}"
        select_list = ", ".join(decode_exprs[name] for name in write_schema.names)
        target_columns = ", ".join(
            quote(columns[name].name) for name in write_schema.names
        )
        self._write(numbered_df.limit(0), staging_table)
        try:
            self._write(numbered_df, staging_table)
            dedup_query = f"SELECT {select_list} FROM (SELECT DISTINCT * FROM {staging_table}) staged"
            self.execute(f"INSERT INTO {self.name} ({target_columns}) {dedup_query}")
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def _staged(
        self, df: DataFrame, has_time_zone: bool
    ) -> tuple[DataFrame, dict[str, str]]:
        """Return ``df`` encoded for lossless JDBC transfer, and the SQL expression that decodes each column."""
        quote = self._dialect.quoteIdentifier
        decode_exprs = {name: quote(name) for name in df.columns}
        encoded_columns = {}
        if not has_time_zone:
            encoded_columns[TIME] = F.expr(_UTC_TIMESTAMP_NTZ).cast("string")
            # Derby's cast uses the JVM time zone, which shifts timestamps that fall in a DST gap.
            parse_template = (
                "TIMESTAMP({})"
                if self.url.startswith("jdbc:derby")
                else "CAST({} AS TIMESTAMP)"
            )
            decode_exprs[TIME] = parse_template.format(quote(TIME))
        # Spark binds a null string as a CLOB, which a VARCHAR column may reject.
        for name in (
            field.name
            for field in self.schema
            if field.dataType == STRING and field.nullable
        ):
            encoded_columns |= {
                name: F.coalesce(name, F.lit("")),
                f"has_{name}": F.isnotnull(name).cast("int"),
            }
            decode_exprs[name] = (
                f"CASE WHEN {quote(f'has_{name}')} = 1 THEN {quote(name)} END"
            )
        return df.withColumns(encoded_columns), decode_exprs

    def with_new_ids(self, df: DataFrame) -> DataFrame:
        """Assign ``data_id`` values above the stored maximum, or drop the column if the database auto-increments it."""
        id_column = self._dialect.quoteIdentifier(self._columns()["data_id"].name)
        with self._connection() as (connection, _):
            execute_query = connection.createStatement().executeQuery
            if (
                execute_query(f"SELECT {id_column} FROM {self.name} WHERE 1 = 0")
                .getMetaData()
                .isAutoIncrement(1)
            ):
                return df.drop("data_id")
            result_set = execute_query(f"SELECT MAX({id_column}) FROM {self.name}")
            result_set.next()
            max_id = result_set.getLong(1)
        return df.withColumn("data_id", F.monotonically_increasing_id() + (max_id + 1))

    def read(self, period: Period | None = None) -> DataFrame:
        """Read all rows, or those in ``period``. The filter is pushed down as one time range per connection."""
        columns = self._columns()
        time_field = columns[TIME]
        time_column = self._dialect.quoteIdentifier(columns[TIME].name)
        window = self._years(time_column) if period is None else as_window(period)
        if window is None:
            return create_empty_df(self.spark, self.schema)

        def to_sql_literal(timestamp: datetime) -> str:
            utc_text = timestamp.astimezone(UTC).replace(tzinfo=None).isoformat(" ")
            return (
                f"TIMESTAMP WITH TIME ZONE '{utc_text}+00:00'"
                if time_field.dataType == TIMESTAMP
                else f"{{ts '{utc_text}'}}"
            )

        stride = (window.end - window.start) // self._connections
        bounds = map(
            to_sql_literal,
            [
                *(window.start + i * stride for i in range(self._connections)),
                window.end,
            ],
        )
        predicates = [
            f"{time_column} >= {start} AND {time_column} < {end}"
            for start, end in pairwise(bounds)
        ]
        read_jdbc = partial(
            self.spark.read.jdbc,
            self.url,
            predicates=predicates,
            properties=self._options,
        )
        if time_field.dataType == TIMESTAMP:
            return replace_nan_with_null(
                conform_to_schema(read_jdbc(self.name).toDF(*columns), self.schema)
            )
        part_exprs = ", ".join(
            f"{template.format(time_column)} AS {name}"
            for name, template in _TIMESTAMP_PARTS.items()
        )
        df = read_jdbc(f"(SELECT own.*, {part_exprs} FROM {self.name} own) timed").toDF(
            *columns, *_TIMESTAMP_PARTS
        )
        seconds = F.substring_index("clock_text", ":", -1)
        timestamp = F.format_string(
            "%s %s:%s:%sZ", "clock_day", "clock_hour", "clock_minute", seconds
        ).cast("timestamp")
        return replace_nan_with_null(
            conform_to_schema(df.withColumn(TIME, timestamp), self.schema)
        )

    def _years(self, time_column: str) -> TimeWindow | None:
        """Return a window that covers all rows in any time zone, or None if the table is empty."""
        year_exprs = f"{{fn YEAR(MIN({time_column}))}} AS first_year, {{fn YEAR(MAX({time_column}))}} AS last_year"
        query = f"(SELECT {year_exprs} FROM {self.name}) ends"
        first_year, last_year = self.spark.read.jdbc(
            self.url, query, properties=self._options
        ).first()
        if first_year is None:
            return None
        window = as_window((int(first_year), int(last_year)))
        return TimeWindow(
            window.start - timedelta(days=1), window.end + timedelta(days=1)
        )

    def _columns(self) -> dict[str, StructField]:
        """Return the table's fields as defined in the database, keyed by lowercase name."""
        schema = self.spark.read.jdbc(
            self.url, self.name, properties=self._options
        ).schema
        return {field.name.lower(): field for field in schema}

    def _write(self, df: DataFrame, table: str) -> None:
        varchar_types = ", ".join(
            f"{field.name} VARCHAR(32000)"
            for field in df.schema
            if field.dataType == STRING
        )
        writer = df.write.options(
            createTableColumnTypes=varchar_types, numPartitions=self._connections
        )
        writer.jdbc(self.url, table, "append", self._options)

    def exists(self) -> bool:
        with self._connection() as (connection, options):
            return self._jdbc().JdbcUtils.tableExists(connection, options)

    def _jdbc(self) -> Any:
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    @contextmanager
    def _connection(self) -> Iterator[tuple[Any, Any]]:
        """Yield a connection from Spark's connection factory, along with its JDBC options."""
        scala_options = self.spark._jvm.PythonUtils.toScalaMap(self._options)
        options = self._jdbc().JdbcOptionsInWrite(self.url, self.name, scala_options)
        connection = self._dialect.createConnectionFactory(options).apply(-1)
        try:
            yield connection, options
        finally:
            connection.close()


class Database:
    """A source whose time series and ledger tables are stored in a SQL database.

    ``tables`` maps logical names such as ``load`` to database table names, which default to the input table names.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        tables: Mapping[str, str] | None = None,
        **table_settings: Any,
    ):
        self.spark = configure(spark)
        self.url = url
        self._table_settings = table_settings
        self._names = {
            name: INPUT_TABLES[name][0] for name in schemas.STORED_TABLES
        } | dict(tables or {})

    def table(self, name: str) -> DatabaseTable:
        return DatabaseTable(
            self.spark,
            self.url,
            self._names[name],
            schemas.STORED_TABLES[name],
            **self._table_settings,
        )

    def read(self, name: str, period: Period | None = None) -> DataFrame:
        return self.table(name).read(period)


def get_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL configured in ``spark.zonewatt.jdbc.url``.

    In local mode the setting is optional and defaults to a new in-memory Derby database, which needs no server
    and is visible only to this process.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return url
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:zonewatt_{uuid.uuid4().hex};create=true"
