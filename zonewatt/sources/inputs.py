"""Readers for a directory of input tables, each a file or subdirectory named ``<table>.<format>``."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from zonewatt import schemas
from zonewatt.columns import HOUR, TIME
from zonewatt.functions.values import quote_identifier, row_hash
from zonewatt.periods import Period, as_window
from zonewatt.session import configure
from zonewatt.sources.catalog import TableView

# Maps the logical name that jobs use for each input to its base file name and schema.
INPUT_TABLES = {
    "weather": ("weather_readings", schemas.WEATHER),
    "load": ("load_readings", schemas.LOAD),
    "generation": ("generation_readings", schemas.GENERATION_READINGS),
    "capacity": ("capacity_snapshots", schemas.CAPACITY),
    "flows": ("flow_readings", schemas.FLOWS),
    "ledger": ("forecast_ledger", schemas.LEDGER),
    "payloads": ("weather_payloads", schemas.WEATHER_PAYLOADS),
    "feed": ("market_feed", schemas.MARKET_FEED),
    "sites": ("weather_sites", schemas.WEATHER_SITES),
    "neighbors": ("zone_neighbors", schemas.ZONE_NEIGHBORS),
    "predictions": ("saved_predictions", schemas.PREDICTIONS),
    "inbox": ("ledger_inbox", schemas.LEDGER_INBOX),
}
# Fail on records that don't match the schema instead of parsing them as nulls.
_READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
    "csv": {
        "mode": "FAILFAST",
        "timeZone": "UTC",
        "header": True,
        "enforceSchema": False,
        "escape": '"',
    },
}


class Source(Protocol):
    """Reads the five time series and the ledger by name. Implemented by ``Inputs``, ``Store`` and ``Database``."""

    spark: SparkSession

    def read(self, name: str, period: Period | None = None) -> DataFrame:
        """Read a table, optionally filtered to ``period``. Missing values are null, never NaN."""


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN, the feeds' missing-value marker, with null. Aggregates skip nulls but propagate NaN."""
    columns = {
        quote_identifier(field.name): isinstance(field.dataType, DoubleType)
        for field in df.schema
    }
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if is_double else name
            for name, is_double in columns.items()
        )
    )


class Inputs:
    """Reads the tables in an input directory with their declared schemas, in batch or as streams.

    ``file_format`` is ``parquet``, ``orc``, ``json`` (JSON Lines) or ``csv`` (with a header).
    """

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        if file_format not in _READ_OPTIONS:
            raise ValueError(
                f"the format must be one of {list(_READ_OPTIONS)}, not {file_format!r}"
            )
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")
        self.file_format = file_format

    def _file_name(self, name: str) -> str:
        return f"{INPUT_TABLES[name][0]}.{self.file_format}"

    def location(self, name: str) -> str:
        return f"{self.folder}/{self._file_name(name)}"

    def read_verbatim(self, name: str) -> DataFrame:
        """Read a table exactly as stored, preserving NaN values."""
        schema = INPUT_TABLES[name][1]
        options = _READ_OPTIONS[self.file_format]
        return self.spark.read.load(
            self.location(name), self.file_format, schema, **options
        )

    def delivery(self, name: str) -> str:
        """Return a fingerprint of a table's current contents. It covers every value and is independent of row order."""
        df = self.read_verbatim(name)
        row_count, checksum = df.agg(
            F.count("*"), F.sum(row_hash(df.columns).cast("decimal(38, 0)"))
        ).first()
        return f"{name}_{row_count}_{int(checksum or 0) % 2**64:016x}"

    def view(self, name: str) -> str:
        """Register a table as a catalog view and return the view name."""
        if self.file_format not in ("parquet", "orc"):
            raise ValueError(
                f"views need files that carry their types; load the {self.file_format} files into a store"
            )
        return TableView(self.spark, self.folder, name).point_at(
            self.file_format, self.location(name)
        )

    def read(self, name: str, period: Period | None = None) -> DataFrame:
        """Read a table, replacing NaN with null. The ``period`` filter is pushed down to the scan."""
        df = self.read_verbatim(name)
        if period is not None:
            df = df.filter(
                as_window(period).contains(HOUR if name == "predictions" else TIME)
            )
        return replace_nan_with_null(df)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, oldest file first, replacing NaN with null."""
        reader = self.spark.readStream.schema(INPUT_TABLES[name][1]).options(
            **_READ_OPTIONS[self.file_format]
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A stream's path must be a directory or a glob. The braces form a glob that also matches a single file.
        return replace_nan_with_null(
            reader.load(f"{self.folder}/{{{self._file_name(name)}}}", self.file_format)
        )
