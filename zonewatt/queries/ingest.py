"""Ingest raw weather responses and market records into typed time series."""

from pyspark.sql import DataFrame, SparkSession

from zonewatt.columns import TIME, WEATHER_MEASURES, ZONE
from zonewatt.operators import market, profiles, weather
from zonewatt.periods import HISTORY_YEARS, YearsLike
from zonewatt.plans import ingest
from zonewatt.sources.inputs import Inputs
from zonewatt.sources.store import open_store


def _read_valid_records(spark: SparkSession, folder: str) -> DataFrame:
    return market.filter_valid_records(Inputs(spark, folder).read("feed"))


def load_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize raw load records into typed zone, timestamp and MW columns."""
    return market.load_series(_read_valid_records(spark, folder))


def generation_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract solar, offshore wind and onshore wind output from the full generation mix."""
    return market.generation_series(_read_valid_records(spark, folder)).drop(
        "record_id"
    )


def capacity_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract installed solar, offshore wind and onshore wind capacity from the raw snapshots."""
    return market.capacity_series(_read_valid_records(spark, folder)).drop("record_id")


def flows_normalize(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append outbound flows for all listed neighbours to the flows table in time order and return the new rows."""
    flows_df = market.flow_series(
        _read_valid_records(spark, folder), Inputs(spark, folder).read("neighbors")
    )
    store = open_store(spark, output)
    store.append("flows", flows_df)
    return store.table("flows").read_last_batch().select(*flows_df.columns)


def request_windows_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each market request's local date range to UTC and count its out-of-range records."""
    return market.summarize_request_windows(Inputs(spark, folder).read("feed"))


def market_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    start_date: str = "2020-01-01",
    end_date: str = "2025-01-01",
) -> DataFrame:
    """Append a date range of the market feed to four tables and return their control totals per zone."""
    read = Inputs(spark, folder).read
    store = open_store(spark, output)
    ingest.ingest_market(
        read("feed"), store, start_date, end_date, neighbors=read("neighbors")
    )
    tables = {
        name: store.read(name) for name in ("load", "generation", "capacity", "flows")
    }
    return profiles.control_totals(tables, ["table_name", ZONE], "mw_sum")


def weather_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Explode raw weather responses by site and hour, append them to the weather table and return the new rows."""
    read = Inputs(spark, folder).read
    store = open_store(spark, output)
    ingest.ingest_weather(read("payloads"), read("sites"), store)
    appended_df = store.table("weather").read_last_batch()
    return appended_df.select(
        "payload_id", "hour_index", ZONE, "loc", TIME, *WEATHER_MEASURES
    )


def weather_payload_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid weather responses and return them with their rejection reasons."""
    read = Inputs(spark, folder).read
    quarantine_table = ingest.rejected_payloads_table(open_store(spark, output))
    parsed_df = weather.parse_payloads(read("payloads"), read("sites"))
    quarantine_table.append_absent(
        weather.get_rejected_payloads(parsed_df), ["payload_id"]
    )
    return quarantine_table.read().select("payload_id", "loc", "fetched_at", "reason")


def history_backfill(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    years: YearsLike = HISTORY_YEARS,
) -> DataFrame:
    """Backfill the store with weather and market data for ``years`` and return row counts per year and table."""
    store = open_store(spark, output)
    ingest.backfill(Inputs(spark, folder), store, years)
    return ingest.count_rows_per_request_year(store)
