"""Queries for each step of preparing the forecast models' features and targets."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt import schemas
from zonewatt.columns import (
    CALENDAR_FEATURES,
    CAPACITIES,
    FEATURES,
    HOUR,
    TARGETS,
    TIME,
    ZONE,
    ZONE_HOUR,
)
from zonewatt.functions.time import MARKET_TIME_ZONE, utc_year
from zonewatt.operators import capacity, grid, scaling, sequences
from zonewatt.operators.features import with_calendar_features, with_split
from zonewatt.periods import TRAIN_VALID, TRAIN_VALID_TEST, Splits, Years, YearsLike
from zonewatt.plans import relations
from zonewatt.plans.experiment import Experiment, training_frame_table
from zonewatt.session import new_scratch_path
from zonewatt.sources.inputs import Inputs
from zonewatt.sources.table import Table

logger = logging.getLogger(__name__)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return cyclical encodings of month, day of year and hour for every zone-hour with weather data."""
    features_df = relations.build_weather_features(Inputs(spark, folder))
    return features_df.select(
        *ZONE_HOUR, utc_year(HOUR).alias("utc_year"), *CALENDAR_FEATURES
    )


def capacity_by_local_year(
    spark: SparkSession, folder: str, years: YearsLike = (2021, 2024)
) -> DataFrame:
    """Return capacity per zone and Central European year, so a snapshot at local New Year belongs to the new year."""
    snapshots_df = Inputs(spark, folder).read(
        "capacity", Years.of(years).window(MARKET_TIME_ZONE)
    )
    yearly_df = capacity.yearly_capacity(snapshots_df, MARKET_TIME_ZONE)
    return yearly_df.select(
        ZONE,
        capacity.SNAPSHOT_YEAR,
        utc_year(TIME).alias("utc_year"),
        TIME,
        *CAPACITIES
    )


def capacity_factors(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the yearly capacity and the four capacity factors for each zone-hour with generation data.

    Zone-years with duplicate snapshots use the latest one and are reported in a table at ``output``.
    """
    read = Inputs(spark, folder).read
    snapshots_df = read("capacity")
    duplicates_df = capacity.find_duplicate_snapshots(snapshots_df)
    report_table = Table(
        spark,
        output or new_scratch_path(spark, "repeated-snapshots"),
        duplicates_df.schema,
    )
    report_table.replace(duplicates_df)
    if report_table.partitions():
        logger.warning(
            "some zone-years have more than one capacity snapshot; see %s",
            report_table.location(),
        )
    factors_df = capacity.to_capacity_factors(
        grid.hourly_generation(read("generation")), snapshots_df
    )
    return factors_df.select(*ZONE_HOUR, *CAPACITIES, *TARGETS)


def training_frame(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    splits: Splits = TRAIN_VALID_TEST,
) -> DataFrame:
    """Write the twelve features and four targets to a table that can be read by split, and return its contents."""
    table = training_frame_table(
        spark, output or new_scratch_path(spark, "training-frame")
    )
    table.replace(relations.build_training_frame(Inputs(spark, folder), splits))
    return table.read()


def scaler_stats(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    train_years: YearsLike = (2020, 2022),
) -> DataFrame:
    """Store the mean and scale of every feature and target over the training years, for ``Scaler`` to reuse."""
    train_df = relations.build_training_frame(
        Inputs(spark, folder), Splits(train_years)
    )
    table = Table(
        spark, output or new_scratch_path(spark, "scaler"), schemas.COLUMN_STATISTICS
    )
    table.replace(scaling.compute_column_statistics(train_df, [*FEATURES, *TARGETS]))
    return table.read()


def standardized_frame(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    splits: Splits = TRAIN_VALID_TEST,
) -> DataFrame:
    """Standardize the complete rows using saved training statistics. Only the test targets are left unscaled."""
    experiment = Experiment.prepare(
        Inputs(spark, folder), output or new_scratch_path(spark, "experiment"), splits
    )
    return scaling.standardize_splits(experiment.examples(), experiment.scaler)


def sequence_windows(spark: SparkSession, folder: str, length: int = 24) -> DataFrame:
    """Build a sliding window of the preceding rows' features for each zone-hour, as input for sequence models."""
    features_df = with_calendar_features(
        relations.get_hourly_relation(Inputs(spark, folder), "weather_generation")
    )
    timesteps_df = features_df.select(*ZONE_HOUR, F.array(*FEATURES).alias("step"))
    samples_df = sequences.build_sliding_windows(timesteps_df, F.col("step"), length)
    return samples_df.select(*ZONE_HOUR, "window_start", "gap_free", "feature_window")


def split_sequences(
    spark: SparkSession,
    folder: str,
    length: int = 24,
    splits: Splits = TRAIN_VALID_TEST,
) -> DataFrame:
    """Return the sequence samples and their targets for each split. Windows never cross split boundaries."""
    df = relations.build_training_frame(Inputs(spark, folder), splits)
    samples_df = sequences.build_sliding_windows(df, None, length, keys=[ZONE, "split"])
    return samples_df.select(
        *ZONE_HOUR, "split", "window_start", "window_end", *TARGETS
    )


def training_batches(
    spark: SparkSession, folder: str, epochs: int = 3, splits: Splits = TRAIN_VALID
) -> DataFrame:
    """Assign the training and validation rows to deterministically shuffled batches for each epoch."""
    hourly_df = relations.get_hourly_relation(
        Inputs(spark, folder), "weather_generation", splits.span
    )
    return sequences.assign_shuffled_batches(
        with_split(hourly_df.select(*ZONE_HOUR), splits), epochs
    )
