"""Build the twelve features and four targets used for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.columns import FEATURES, HOUR, TARGETS, WEATHER_MEANS, ZONE_HOUR
from zonewatt.functions.calendar import encode_calendar_features
from zonewatt.functions.values import any_null
from zonewatt.operators.capacity import to_capacity_factors
from zonewatt.periods import Splits


def with_calendar_features(hourly_df: DataFrame) -> DataFrame:
    """Add the six calendar features. Together with the six weather means, they form the model's feature set."""
    return hourly_df.withColumns(encode_calendar_features(HOUR))


def with_split(hourly_df: DataFrame, splits: Splits) -> DataFrame:
    """Add a ``split`` column and drop rows whose year is not in any split."""
    return hourly_df.withColumn("split", splits.label(HOUR)).filter(
        F.col("split").isNotNull()
    )


def build_features_and_targets(
    hourly_df: DataFrame, snapshots: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Build features and capacity-factor targets from weather means and generation in MW per zone and hour.

    No rows are dropped and no values are imputed. ``time_zone`` determines the year of each capacity snapshot.
    """
    return with_calendar_features(
        to_capacity_factors(hourly_df, snapshots, time_zone)
    ).select(*ZONE_HOUR, *FEATURES, *TARGETS)


def has_features() -> Column:
    """Return a condition that is true when no feature is null."""
    # Calendar features are never null. Checking them would make Spark compute them for every raw reading.
    return ~any_null(WEATHER_MEANS)


def is_complete_example() -> Column:
    """Return a condition that is true when no feature or target is null, as training and testing require."""
    return has_features() & ~any_null(TARGETS)
