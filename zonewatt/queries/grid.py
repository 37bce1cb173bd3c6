"""Hourly and daily grid metrics per bidding zone."""

from pyspark.sql import DataFrame, SparkSession

from zonewatt.columns import ZONE
from zonewatt.operators import grid
from zonewatt.operators.profiles import approximate_quantiles
from zonewatt.plans import relations, views
from zonewatt.sources.inputs import Inputs

DURATION_CURVE_LEVELS = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean load per zone and hour."""
    return grid.hourly_load(Inputs(spark, folder).read("load"))


def hourly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly means of six weather measures across each zone's sites."""
    return grid.hourly_weather(Inputs(spark, folder).read("weather"))


def hourly_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total outbound cross-border flow per zone and hour."""
    return grid.hourly_flows(Inputs(spark, folder).read("flows"))


def net_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly net load: demand minus solar and wind generation."""
    read = Inputs(spark, folder).read
    return grid.net_load(read("load"), read("generation"))


def renewable_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of hourly demand met by solar and wind."""
    read = Inputs(spark, folder).read
    return grid.renewable_share(read("load"), read("generation"))


def grid_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly net load minus outbound flows, using on-the-hour generation and flow readings."""
    read = Inputs(spark, folder).read
    return grid.grid_balance(read("load"), read("generation"), read("flows"))


def grid_balance_with_imports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly grid balance including inbound flows, so flows between neighbouring zones cancel out."""
    read = Inputs(spark, folder).read
    return grid.balance_with_imports(read("load"), read("generation"), read("flows"))


def grid_balance_hour_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly net load minus outbound flows, averaging all readings within each hour."""
    read = Inputs(spark, folder).read
    return grid.mean_grid_balance(read("load"), read("generation"), read("flows"))


def weather_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Join hourly weather with renewable generation."""
    return relations.get_hourly_relation(Inputs(spark, folder), "weather_generation")


def forecast_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main feature table: grid balance, weather, generation and renewable share per zone and hour."""
    return relations.get_hourly_relation(Inputs(spark, folder), "forecast_features")


def daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Return demand and renewable energy per Central European day, accounting for 23- and 25-hour DST days."""
    read = Inputs(spark, folder).read
    return grid.daily_energy(read("load"), read("generation"))


def net_load_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate net load percentiles per zone, giving the duration curve of required residual capacity."""
    return approximate_quantiles(
        net_load(spark, folder),
        [ZONE],
        "net_load_mw",
        DURATION_CURVE_LEVELS,
        "hour_count",
    )


def grid_views_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six grid SQL views and return a per-zone summary of each."""
    views.publish_views(Inputs(spark, folder))
    return views.summarize_views(spark)
