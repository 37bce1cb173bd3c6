"""Transform the raw market feed (one value per record) into load, generation, capacity and flow series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.columns import CAPACITIES, GENERATION, TIME, ZONE
from zonewatt.functions.time import (
    MARKET_TIME_ZONE,
    hours_between,
    local_midnight,
    parse_date,
    parse_offset_time,
)
from zonewatt.functions.values import with_pushdown_barrier, first_matching_label
from zonewatt.operators.keyed import join_dimension

# The feed's names for the three renewable technologies, in the order of the generation columns.
TECHNOLOGIES = ["Solar", "Wind Offshore", "Wind Onshore"]
# The feed's measure type for a plant's output, as opposed to its consumption.
OUTPUT_MEASURE = "Actual Aggregated"


def with_timestamp(feed: DataFrame) -> DataFrame:
    """Add ``time_stamp`` by parsing ``time_text`` with its UTC offset. Unparseable values become null.

    A feed that already has the column is returned unchanged, so a job can parse once and reuse the result.
    """
    return (
        feed
        if TIME in feed.columns
        else feed.withColumn(
            TIME, with_pushdown_barrier(parse_offset_time(F.col("time_text")))
        )
    )


def _is_valid_record() -> Column:
    return F.col(ZONE).isNotNull() & F.col(TIME).isNotNull()


def compact_feed(feed: DataFrame) -> DataFrame:
    """Parse the feed and, to save space, null out raw columns in valid records. Only rejected records need them."""
    raw_cols = ["fetched_at", "start_date", "end_date", "time_text"]
    return with_timestamp(feed).withColumns(
        {name: F.when(~_is_valid_record(), F.col(name)) for name in raw_cols}
    )


def filter_valid_records(feed: DataFrame) -> DataFrame:
    """Keep records with a zone and a parseable timestamp, as the other operators in this module expect."""
    return with_timestamp(feed).filter(_is_valid_record())


def get_rejected_records(feed: DataFrame) -> DataFrame:
    """Return invalid records in their raw form, with a rejection ``reason``."""
    reason = first_matching_label(
        {"no_zone": F.col(ZONE).isNull(), "bad_time": F.col(TIME).isNull()}
    )
    return (
        with_timestamp(feed)
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .drop(TIME)
    )


def _is_dataset(dataset: str) -> Column:
    return F.col("dataset") == dataset


def load_records(records: DataFrame) -> DataFrame:
    return records.filter(_is_dataset("load"))


def generation_records(records: DataFrame) -> DataFrame:
    is_output = F.col("measure_type") == OUTPUT_MEASURE
    return records.filter(
        _is_dataset("generation") & is_output & F.col("technology").isin(TECHNOLOGIES)
    )


def capacity_records(records: DataFrame) -> DataFrame:
    return records.filter(
        _is_dataset("capacity") & F.col("technology").isin(TECHNOLOGIES)
    )


def flow_records(records: DataFrame, neighbors: DataFrame | None) -> DataFrame:
    """Return flows matching a border and direction in ``neighbors``, or all flows if ``neighbors`` is None."""
    flows = records.filter(_is_dataset("flow"))
    if neighbors is None:
        return flows
    borders = neighbors.select(
        F.col("from_zone").alias(ZONE), "to_zone", F.lit(True).alias("listed")
    ).distinct()
    return (
        join_dimension(flows, borders, [ZONE, "to_zone"], ["record_id"])
        .filter("listed")
        .drop("listed")
    )


def load_series(records: DataFrame) -> DataFrame:
    """Return one row per load record, including duplicates and nulls."""
    return load_records(records).select(
        "record_id", ZONE, TIME, F.col("mw").alias("total_load")
    )


def flow_series(records: DataFrame, neighbors: DataFrame | None) -> DataFrame:
    """Return one row per outbound flow record, including duplicates and nulls."""
    return flow_records(records, neighbors).select(
        "record_id",
        TIME,
        F.col(ZONE).alias("from_zone"),
        "to_zone",
        F.col("mw").alias("flow_mw"),
    )


def generation_series(records: DataFrame) -> DataFrame:
    """Return solar, offshore wind and onshore wind generation per zone and timestamp."""
    return _pivot_technologies(generation_records(records), GENERATION)


def capacity_series(records: DataFrame) -> DataFrame:
    """Return installed solar, offshore wind and onshore wind capacity per zone and timestamp."""
    return _pivot_technologies(capacity_records(records), CAPACITIES)


def _pivot_technologies(records: DataFrame, output_cols: Sequence[str]) -> DataFrame:
    """Pivot in a single aggregation, using the latest record per technology even if its value is null."""
    latest_values = (
        F.max_by(
            "mw", F.when(F.col("technology") == technology, F.col("record_id"))
        ).alias(name)
        for technology, name in zip(TECHNOLOGIES, output_cols)
    )
    return records.groupBy(ZONE, TIME).agg(
        F.max("record_id").alias("record_id"), *latest_values
    )


def market_series(
    records: DataFrame, neighbors: DataFrame | None
) -> dict[str, DataFrame]:
    """Return all four series keyed by table name. ``record_id`` identifies each row's latest source record."""
    return {
        "load": load_series(records),
        "generation": generation_series(records),
        "capacity": capacity_series(records),
        "flows": flow_series(records, neighbors),
    }


def summarize_request_windows(
    feed: DataFrame, time_zone: str = MARKET_TIME_ZONE
) -> DataFrame:
    """Convert each request's local date range to timestamps and count its records inside and outside that range."""
    request_keys = ["dataset", ZONE, "start_date", "end_date"]
    start, end = (
        local_midnight(parse_date(F.col(bound)), time_zone)
        for bound in ("start_date", "end_date")
    )
    inside_count = F.count_if(
        (F.col(TIME) >= F.col("start_utc")) & (F.col(TIME) < F.col("end_utc"))
    )
    return (
        with_timestamp(feed.filter(F.col(ZONE).isNotNull()))
        .withColumns({"start_utc": start, "end_utc": end})
        .groupBy(*request_keys, "start_utc", "end_utc")
        .agg(
            hours_between("start_utc", "end_utc").alias("window_hours"),
            F.count("*").alias("record_count"),
            (F.count("*") - F.count(TIME)).alias("unreadable_count"),
            inside_count.alias("inside_count"),
            (F.count(TIME) - inside_count).alias("outside_count"),
        )
    )
