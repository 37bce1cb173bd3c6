"""Schemas of the input and stored tables. Non-nullable fields are required on write."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from zonewatt.columns import (
    CAPACITIES,
    FORECASTS,
    GENERATION,
    HOUR,
    QUANTILES,
    TARGETS,
    TIME,
    WEATHER_MEASURES,
    ZONE,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING, TIMESTAMP = StringType(), TimestampType()


def required(data_type: DataType, *names: str) -> StructType:
    return StructType([StructField(name, data_type, nullable=False) for name in names])


def optional(data_type: DataType, *names: str) -> StructType:
    return StructType([StructField(name, data_type) for name in names])


def schema(*structs: StructType) -> StructType:
    """Concatenate the fields of ``structs`` into one schema, preserving order."""
    return StructType([field for struct in structs for field in struct])


def hourly_schema(*measures: str) -> StructType:
    """Build the schema for a table of ``measures`` with one row per zone and hour."""
    return schema(
        required(STRING, ZONE), required(TIMESTAMP, HOUR), optional(DOUBLE, *measures)
    )


def quarantine_schema(base_schema: StructType) -> StructType:
    """Build the schema for a quarantine table, which stores rejected rows with their rejection reason."""
    return schema(base_schema, required(STRING, "reason"))


_BASE_FIELDS = schema(required(LONG, "data_id"), required(TIMESTAMP, TIME))

WEATHER = schema(
    _BASE_FIELDS, required(STRING, ZONE, "loc"), optional(DOUBLE, *WEATHER_MEASURES)
)
LOAD = schema(_BASE_FIELDS, required(STRING, ZONE), optional(DOUBLE, "total_load"))
GENERATION_READINGS = schema(
    _BASE_FIELDS, required(STRING, ZONE), optional(DOUBLE, *GENERATION)
)
CAPACITY = schema(_BASE_FIELDS, required(STRING, ZONE), optional(DOUBLE, *CAPACITIES))
FLOWS = schema(
    _BASE_FIELDS,
    required(STRING, "from_zone"),
    optional(STRING, "to_zone"),
    optional(DOUBLE, "flow_mw"),
)
LEDGER = schema(
    _BASE_FIELDS,
    required(STRING, ZONE, "model"),
    required(DOUBLE, *FORECASTS),
    optional(DOUBLE, *QUANTILES),
    optional(STRING, "situation"),
)

SERIES_TABLES = {
    "weather": WEATHER,
    "load": LOAD,
    "generation": GENERATION_READINGS,
    "capacity": CAPACITY,
    "flows": FLOWS,
}
STORED_TABLES = {**SERIES_TABLES, "ledger": LEDGER}

WEATHER_PAYLOADS = schema(
    required(LONG, "payload_id"),
    required(TIMESTAMP, "fetched_at"),
    required(STRING, "loc"),
    optional(STRING, "response_json"),
)
MARKET_FEED = schema(
    required(LONG, "record_id"),
    required(TIMESTAMP, "fetched_at"),
    required(STRING, "dataset", "start_date", "end_date"),
    optional(STRING, ZONE, "to_zone", "time_text", "technology", "measure_type"),
    optional(DOUBLE, "mw"),
)
WEATHER_SITES = schema(
    required(STRING, "loc", ZONE),
    required(BOOLEAN, "offshore"),
    required(DOUBLE, "latitude", "longitude"),
)
ZONE_NEIGHBORS = required(STRING, "from_zone", "to_zone")
PREDICTIONS = schema(
    required(LONG, "data_id"),
    required(STRING, "model", ZONE),
    required(TIMESTAMP, HOUR),
    optional(DOUBLE, "alpha", *TARGETS),
)
LEDGER_INBOX = schema(
    required(LONG, "submission_id", "batch_id"),
    optional(TIMESTAMP, TIME),
    optional(STRING, ZONE, "model"),
    optional(DOUBLE, *FORECASTS, *QUANTILES),
    optional(STRING, "situation"),
)
COLUMN_STATISTICS = schema(
    required(STRING, "column_name"),
    required(LONG, "value_count"),
    optional(DOUBLE, "mean", "scale"),
)


def zone_column(table: str) -> str:
    """Return the name of a stored table's zone column."""
    return "from_zone" if table == "flows" else ZONE


def measure_columns(table: str) -> list[str]:
    """Return the names of a stored table's measure columns."""
    return [field.name for field in STORED_TABLES[table] if field.dataType == DOUBLE]
