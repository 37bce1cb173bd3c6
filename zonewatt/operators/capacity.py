"""Installed capacity and capacity factors (generation as a fraction of capacity)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.columns import (
    CAPACITIES,
    COMBINED_FACTOR,
    GENERATION,
    HOUR,
    TECHNOLOGY_FACTORS,
    TIME,
    ZONE,
)
from zonewatt.functions.time import local_date, utc_year
from zonewatt.functions.values import first_matching_label, stack_rows, total
from zonewatt.operators.keyed import latest

SNAPSHOT_YEAR = "snapshot_year"


def yearly_capacity(snapshots_df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return the latest snapshot per zone and year, with the number of snapshots in that year as ``snapshot_count``.

    Set ``time_zone`` for feeds that timestamp snapshots at local New Year, or they are assigned to the previous year.
    """
    with_year_df = snapshots_df.withColumn(
        SNAPSHOT_YEAR, F.year(local_date(TIME, time_zone))
    )
    return latest(
        with_year_df,
        [ZONE, SNAPSHOT_YEAR],
        [TIME, *CAPACITIES],
        extra=[F.count("*").alias("snapshot_count")],
    )


def with_capacity(
    hourly_df: DataFrame, snapshots_df: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Left-join the capacity columns and ``snapshot_count`` on zone and UTC year.

    They are null for years without a snapshot; earlier years are not forward-filled. The snapshot table grows with the
    number of zones, so Spark broadcasts it only while it is under the broadcast threshold and shuffles otherwise.
    """
    capacity_df = yearly_capacity(snapshots_df, time_zone).drop(TIME)
    with_year_df = hourly_df.withColumn(SNAPSHOT_YEAR, utc_year(HOUR))
    return with_year_df.join(capacity_df, [ZONE, SNAPSHOT_YEAR], "left").drop(
        SNAPSHOT_YEAR
    )


def to_capacity_factors(
    hourly_df: DataFrame, snapshots_df: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Convert the three MW generation columns to capacity factors and add the combined factor.

    A technology with zero or unknown capacity gets a null factor and is excluded from both the numerator and the
    denominator of the combined factor. A missing reading for an included technology makes the combined factor null,
    because a reporting gap does not imply zero generation. Values are not clipped.
    """
    capacities = {name: F.zeroifnull(f"{name}_capacity") for name in TECHNOLOGY_FACTORS}
    included_generation = (
        F.when(mw != 0, F.col(name)).otherwise(0.0) for name, mw in capacities.items()
    )
    factors = {name: F.try_divide(name, mw) for name, mw in capacities.items()}
    factors[COMBINED_FACTOR] = F.try_divide(
        total(included_generation), total(capacities.values())
    )
    return with_capacity(hourly_df, snapshots_df, time_zone).withColumns(factors)


def find_duplicate_snapshots(
    snapshots_df: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Return the zone-years that have more than one snapshot."""
    yearly_df = yearly_capacity(snapshots_df, time_zone)
    return yearly_df.filter(F.col("snapshot_count") > 1).select(
        ZONE, SNAPSHOT_YEAR, "snapshot_count"
    )


def find_capacity_conflicts(
    snapshots_df: DataFrame, generation_df: DataFrame
) -> DataFrame:
    """Return zone-years with multiple snapshots (``repeated``) or with generation but no snapshot (``missing``)."""

    def count_by_zone_year(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(ZONE, utc_year(TIME).alias("utc_year")).agg(
            F.count("*").alias(alias)
        )

    count_cols = ["snapshot_count", "generation_rows"]
    yearly_df = count_by_zone_year(snapshots_df, count_cols[0]).join(
        count_by_zone_year(generation_df, count_cols[1]), [ZONE, "utc_year"], "full"
    )
    problem = first_matching_label(
        {
            "repeated": F.col("snapshot_count") > 1,
            "missing": F.col("snapshot_count") == 0,
        }
    )
    yearly_df = yearly_df.fillna(0, count_cols).select(
        ZONE, "utc_year", problem.alias("problem"), *count_cols
    )
    return yearly_df.filter(F.col("problem").isNotNull())


def find_capacity_overruns(hourly_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Return each zone, UTC year and technology where generation exceeded installed capacity in at least one hour."""
    technologies = {
        name: {"mw": F.col(name), "capacity_mw": F.col(mw)}
        for name, mw in zip(GENERATION, CAPACITIES)
    }
    overrun_hour = F.when(F.col("mw") > F.col("capacity_mw"), F.col(HOUR))
    return (
        with_capacity(hourly_df, snapshots_df)
        .select(ZONE, HOUR, stack_rows("technology", technologies))
        .groupBy(ZONE, utc_year(HOUR).alias("utc_year"), "technology", "capacity_mw")
        .agg(
            F.max("mw").alias("peak_mw"),
            F.count("mw").alias("hour_count"),
            F.count(overrun_hour).alias("overrun_hours"),
            F.min(overrun_hour).alias("first_overrun"),
        )
        .filter(F.col("overrun_hours") > 0)
    )
