"""Compute hourly grid metrics per bidding zone from raw weather, load, generation and flow readings.

Each series is aggregated to one row per zone and hour before it is joined. Map-side aggregation reduces duplicates
and skewed zones, and all joins reuse the partitioning of the aggregates, so they add no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.columns import (
    AVERAGED_MEASURES,
    GENERATION,
    HOUR,
    TIME,
    WEATHER_MEANS,
    ZONE,
    ZONE_HOUR,
)
from zonewatt.functions.time import (
    MARKET_TIME_ZONE,
    hour_start,
    hours_between,
    local_date,
    local_midnight,
    is_hour_aligned,
)
from zonewatt.functions.values import stack_rows, total
from zonewatt.operators.keyed import join_on_zone_hour, latest


def with_hour(readings: DataFrame) -> DataFrame:
    """Add ``hourly``, each reading's timestamp truncated to the UTC hour."""
    return readings.withColumn(HOUR, hour_start(TIME))


def filter_on_the_hour(readings: DataFrame) -> DataFrame:
    """Keep readings timestamped exactly on the hour and rename the timestamp to ``hourly``."""
    return readings.filter(is_hour_aligned(TIME)).withColumnRenamed(TIME, HOUR)


def net_load_mw() -> Column:
    """Return load minus solar and wind generation, or null if any term is null."""
    return F.col("avg_load_mw") - total(GENERATION)


def net_balance() -> Column:
    """Return net load minus outflow. Imports are not counted."""
    return net_load_mw() - F.col("outflow_mw")


def renewable_fraction() -> Column:
    """Return the unclipped ratio of solar and wind generation to load, or null if load is zero."""
    return F.try_divide(total(GENERATION), "avg_load_mw")


def hourly_load(load: DataFrame) -> DataFrame:
    """Compute the mean load and reading count per zone and hour, including duplicates and ignoring nulls."""
    return (
        with_hour(load)
        .groupBy(*ZONE_HOUR)
        .agg(
            F.avg("total_load").alias("avg_load_mw"),
            F.count("total_load").alias("reading_count"),
        )
    )


def hourly_weather(weather: DataFrame) -> DataFrame:
    """Compute the unweighted means of six weather measures per zone and hour, ignoring nulls."""
    means = (
        F.avg(measure).alias(name)
        for measure, name in zip(AVERAGED_MEASURES, WEATHER_MEANS)
    )
    return with_hour(weather).groupBy(*ZONE_HOUR).agg(*means)


def hourly_generation(generation: DataFrame) -> DataFrame:
    """Return the latest revision of each zone's on-the-hour generation, even if it contains nulls."""
    return latest(filter_on_the_hour(generation), ZONE_HOUR, GENERATION).drop("data_id")


def mean_generation(generation: DataFrame) -> DataFrame:
    """Average all generation readings per zone and hour."""
    return (
        with_hour(generation)
        .groupBy(*ZONE_HOUR)
        .agg(*(F.avg(name).alias(name) for name in GENERATION))
    )


def sum_border_flows(border_flows: DataFrame) -> DataFrame:
    """Sum ``flow_mw`` into hourly outflow per source zone. Expects one row per border and hour."""
    return border_flows.groupBy("from_zone", HOUR).agg(
        F.sum("flow_mw").alias("outflow_mw"), F.count("flow_mw").alias("border_count")
    )


def hourly_flows(flows: DataFrame) -> DataFrame:
    """Compute each zone's outflow from on-the-hour readings, using the latest revision per border."""
    return sum_border_flows(
        latest(filter_on_the_hour(flows), ["from_zone", "to_zone", HOUR], ["flow_mw"])
    )


def mean_flows(flows: DataFrame) -> DataFrame:
    """Compute each zone's outflow from hourly means per border, so reporting frequency does not affect weighting."""
    border_flows = (
        with_hour(flows)
        .groupBy("from_zone", "to_zone", HOUR)
        .agg(F.avg("flow_mw").alias("flow_mw"))
    )
    return sum_border_flows(border_flows)


def hourly_exchange(flows: DataFrame) -> DataFrame:
    """Compute each zone's ``outflow_mw`` and ``inflow_mw`` from the latest on-the-hour revision per border.

    A direction with no flows yields 0, and one with only null flows yields null. Both are computed in one scan.
    """
    border_flows = latest(
        filter_on_the_hour(flows), ["from_zone", "to_zone", HOUR], ["flow_mw"]
    )
    direction_fields = {
        "outflow_mw": {ZONE: F.col("from_zone")},
        "inflow_mw": {ZONE: F.col("to_zone")},
    }

    def sum_flows(direction: str) -> Column:
        in_direction = F.col("direction") == direction
        return (
            F.when(
                F.bool_or(in_direction), F.sum(F.when(in_direction, F.col("flow_mw")))
            )
            .otherwise(0.0)
            .alias(direction)
        )

    zone_flows = border_flows.select(
        HOUR, "flow_mw", stack_rows("direction", direction_fields)
    ).dropna(subset=ZONE)
    return zone_flows.groupBy(*ZONE_HOUR).agg(*map(sum_flows, direction_fields))


def join_outflow(hourly_df: DataFrame, outflow: DataFrame) -> DataFrame:
    """Inner-join ``outflow`` on its source zone and hour."""
    return join_on_zone_hour(hourly_df, outflow.withColumnRenamed("from_zone", ZONE))


def net_load(load: DataFrame, generation: DataFrame) -> DataFrame:
    """Return load, generation and net load for the zone-hours present in both series."""
    hourly_df = join_on_zone_hour(hourly_load(load), hourly_generation(generation))
    return hourly_df.select(
        *ZONE_HOUR, "avg_load_mw", *GENERATION, net_load_mw().alias("net_load_mw")
    )


def renewable_share(load: DataFrame, generation: DataFrame) -> DataFrame:
    """Compute the solar and wind share of hourly load. ``renewable_share_percent`` is a fraction despite its name."""
    return net_load(load, generation).select(
        *ZONE_HOUR,
        "avg_load_mw",
        "solar_generation",
        total(GENERATION).alias("renewable_total_mw"),
        renewable_fraction().alias("renewable_share_percent"),
    )


def grid_balance(load: DataFrame, generation: DataFrame, flows: DataFrame) -> DataFrame:
    """Compute net load minus outflow. Hours without an on-the-hour flow reading are dropped."""
    hourly_df = join_outflow(net_load(load, generation), hourly_flows(flows))
    return hourly_df.select(
        *ZONE_HOUR, "avg_load_mw", net_balance().alias("net_balance")
    )


def balance_with_imports(
    load: DataFrame, generation: DataFrame, flows: DataFrame
) -> DataFrame:
    """Compute net load minus outflow plus inflow for hours with any flow. Each flow nets to zero across its zones."""
    hourly_df = join_on_zone_hour(net_load(load, generation), hourly_exchange(flows))
    balance = (net_balance() + F.col("inflow_mw")).alias("net_balance")
    return hourly_df.select(
        *ZONE_HOUR, "avg_load_mw", "outflow_mw", "inflow_mw", balance
    )


def mean_grid_balance(
    load: DataFrame, generation: DataFrame, flows: DataFrame
) -> DataFrame:
    """Compute the grid balance from all readings within each hour, rather than only those on the hour."""
    hourly_df = join_outflow(
        join_on_zone_hour(hourly_load(load), mean_generation(generation)),
        mean_flows(flows),
    )
    return hourly_df.select(
        *ZONE_HOUR,
        "avg_load_mw",
        total(GENERATION).alias("renewable_total_mw"),
        "outflow_mw",
        net_balance().alias("net_balance"),
    )


def weather_generation(weather: DataFrame, generation: DataFrame) -> DataFrame:
    """Inner-join hourly weather means with generation in MW on zone and hour."""
    return join_on_zone_hour(hourly_weather(weather), hourly_generation(generation))


def forecast_features(
    weather: DataFrame, load: DataFrame, generation: DataFrame, flows: DataFrame
) -> DataFrame:
    """Return grid balance, weather, generation and renewable share for the zone-hours present in all four series."""
    hourly_df = join_outflow(
        join_on_zone_hour(net_load(load, generation), hourly_weather(weather)),
        hourly_flows(flows),
    )
    return hourly_df.select(
        *ZONE_HOUR,
        net_balance().alias("net_balance"),
        *WEATHER_MEANS,
        *GENERATION,
        renewable_fraction().alias("renewable_share_percent"),
    )


def daily_energy(
    load: DataFrame, generation: DataFrame, time_zone: str = MARKET_TIME_ZONE
) -> DataFrame:
    """Compute energy in MWh per zone and local day, over hours where load and all generation values are non-null.

    ``day_hours`` is 23 or 25 on DST transition days, so ``complete_hours`` can be compared with it.
    """
    renewable_cols = ["solar_mwh", "wind_off_mwh", "wind_on_mwh"]
    energy_cols = dict(zip(["avg_load_mw", *GENERATION], ["load_mwh", *renewable_cols]))
    daily_df = (
        join_on_zone_hour(hourly_load(load), mean_generation(generation))
        .dropna(subset=list(energy_cols))
        .groupBy(ZONE, local_date(HOUR, time_zone).alias("local_day"))
        .agg(
            F.count("*").alias("complete_hours"),
            *(F.sum(mw).alias(mwh) for mw, mwh in energy_cols.items()),
        )
    )
    start, end = (
        local_midnight(F.date_add("local_day", offset), time_zone) for offset in (0, 1)
    )
    return daily_df.select(
        ZONE,
        "local_day",
        hours_between(start, end).cast("int").alias("day_hours"),
        "complete_hours",
        *energy_cols.values(),
        F.try_divide(total(renewable_cols), "load_mwh").alias("renewable_share"),
    )
