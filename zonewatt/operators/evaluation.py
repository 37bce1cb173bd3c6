"""Evaluate point predictions against actual capacity factors.

Predictions and actuals are both in wide format, with one column per target. They are joined before being
unpivoted to one row per target, so only a quarter as many rows are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewatt.columns import HOUR, TARGETS, ZONE, ZONE_HOUR
from zonewatt.functions import metrics
from zonewatt.functions.time import add_hours, utc_date, utc_hour
from zonewatt.functions.values import stack_rows
from zonewatt.operators.features import with_split
from zonewatt.operators.keyed import join_on_zone_hour, latest
from zonewatt.operators.scaling import compute_column_statistics
from zonewatt.periods import Splits

ACTUAL_SERIES = "Actual"


def residual() -> Column:
    return F.col("actual") - F.col("prediction")


def get_latest_point_predictions(
    predictions: DataFrame, models: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest point prediction per model, zone and hour, optionally filtered to ``models``."""
    point_predictions = predictions.filter(F.col("alpha").isNull())
    if models is not None:
        point_predictions = point_predictions.filter(F.col("model").isin(list(models)))
    return latest(point_predictions, ["model", *ZONE_HOUR], TARGETS).drop("data_id")


def unpivot_targets(
    wide_df: DataFrame, value_col: str, keys: Sequence[str] = ZONE_HOUR
) -> DataFrame:
    """Unpivot to one row per key and target, with the value in ``value_col``. Null values are kept."""
    return wide_df.unpivot(list(keys), TARGETS, "target", value_col)


def join_actuals(
    predictions: DataFrame, actuals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join predictions to actuals on zone and hour, and unpivot to ``target``, ``actual`` and ``prediction``.

    The other columns of ``predictions`` are kept. Either value may be null. ``how="left"`` keeps all predictions.
    """
    renamed_actuals = actuals.select(
        *ZONE_HOUR, *(F.col(name).alias(f"{name}_actual") for name in TARGETS)
    )
    target_fields = {
        name: {"actual": F.col(f"{name}_actual"), "prediction": F.col(name)}
        for name in TARGETS
    }
    other_cols = [name for name in predictions.columns if name not in TARGETS]
    return join_on_zone_hour(predictions, renamed_actuals, how=how).select(
        *other_cols, stack_rows("target", target_fields)
    )


def filter_complete_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.col("actual").isNotNull() & F.col("prediction").isNotNull())


def residuals(pairs: DataFrame) -> DataFrame:
    """Add a ``residual`` column: actual minus prediction."""
    return pairs.withColumn("residual", residual())


def scores(
    pairs: DataFrame, keys: Sequence[str], count_col: str = "pair_count"
) -> DataFrame:
    """Compute the count, ``rmse``, ``mae`` and ``r2`` of the non-null actual/prediction pairs per key."""
    return (
        filter_complete_pairs(pairs)
        .groupBy(*keys)
        .agg(
            F.count("*").alias(count_col),
            metrics.rmse(residual()).alias("rmse"),
            metrics.mae(residual()).alias("mae"),
            metrics.r2(F.col("actual"), residual()).alias("r2"),
        )
    )


def with_rmse_rank(
    scores_df: DataFrame, keys: Sequence[str], decimals: int | None = None
) -> DataFrame:
    """Rank models per key from 1 by ascending ``rmse``, optionally rounded to ``decimals``. Model name breaks ties."""
    rmse = F.col("rmse") if decimals is None else F.round("rmse", decimals)
    return scores_df.withColumn(
        "rmse_rank",
        F.row_number().over(Window.partitionBy(*keys).orderBy(rmse, "model")),
    )


def rank_on_common_hours(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Rank models per zone and target on the hours they all predicted, so skipping hours gives no advantage.

    Errors are aggregated by the number of models that predicted each hour, then matched to the zone's model count.
    Only those aggregates are joined on zone, never the hourly rows.
    """
    model_counts = predictions.groupBy(ZONE).agg(
        F.count_distinct("model").alias("model_count")
    )
    scores_df = (
        filter_complete_pairs(join_actuals(predictions, actuals))
        .withColumn(
            "model_count", F.count("*").over(Window.partitionBy(*ZONE_HOUR, "target"))
        )
        .groupBy(ZONE, "target", "model", "model_count")
        .agg(F.count("*").alias("common_hours"), metrics.rmse(residual()).alias("rmse"))
        .join(model_counts, [ZONE, "model_count"], "left_semi")
        .drop("model_count")
    )
    return with_rmse_rank(scores_df, [ZONE, "target"], decimals=9)


def error_profile(pairs: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE per model, target, UTC month and UTC hour of day, across all zones."""
    month = F.month(utc_date(HOUR)).alias("utc_month")
    hour = utc_hour(HOUR).alias("utc_hour")
    return (
        filter_complete_pairs(pairs)
        .groupBy("model", "target", month, hour)
        .agg(
            F.count("*").alias("pair_count"),
            F.avg(residual()).alias("bias"),
            metrics.mae(residual()).alias("mae"),
            metrics.rmse(residual()).alias("rmse"),
        )
    )


def skill_over_persistence(
    predictions: DataFrame, actuals: DataFrame, lag_hours: int = 24
) -> DataFrame:
    """Compute the RMSE skill score per model and target against a persistence baseline lagged by ``lag_hours``.

    Both are scored on the same hours. A ``skill`` of 1 is perfect; 0 or less is no better than the baseline.
    """
    baseline = actuals.select(ZONE, add_hours(HOUR, lag_hours).alias(HOUR), *TARGETS)
    sources = {"prediction": predictions, "actual": actuals, "naive": baseline}
    struct_dfs = (
        df.withColumn(source, F.struct(*TARGETS)).drop(*TARGETS)
        for source, df in sources.items()
    )
    target_fields = {
        name: {source: F.col(source)[name] for source in sources} for name in TARGETS
    }
    return (
        join_on_zone_hour(*struct_dfs)
        .select("model", stack_rows("target", target_fields))
        .dropna(subset=list(sources))
        .groupBy("model", "target")
        .agg(
            F.count("*").alias("pair_count"),
            metrics.rmse(residual()).alias("rmse"),
            metrics.rmse(F.col("actual") - F.col("naive")).alias("persistence_rmse"),
        )
        .withColumn("skill", 1 - F.try_divide("rmse", "persistence_rmse"))
    )


def standardized_mse(
    predictions: DataFrame, actuals: DataFrame, splits: Splits
) -> DataFrame:
    """Mean squared error per model and split, each target measured in standard deviations of its training years."""
    training_actuals = actuals.filter(splits.years["train"].window().contains(HOUR))
    # One row per target.
    scales = compute_column_statistics(training_actuals, TARGETS).select(
        F.col("column_name").alias("target"),
        F.coalesce("scale", F.lit(1.0)).alias("scale"),
    )
    return (
        with_split(filter_complete_pairs(join_actuals(predictions, actuals)), splits)
        .groupBy("model", "split", "target")
        .agg(
            F.count("*").alias("pairs"), F.sum(residual() * residual()).alias("squares")
        )
        .join(F.broadcast(scales), "target")
        .groupBy("model", "split")
        .agg(
            F.sum("pairs").alias("pair_count"),
            (F.sum(F.col("squares") / F.col("scale") ** 2) / F.sum("pairs")).alias(
                "mse"
            ),
        )
    )


def union_with_actuals(
    predictions: DataFrame, actuals: DataFrame, series_label: Column
) -> DataFrame:
    """Union labelled predictions with one copy of the actuals, for plotting. Each series keeps its own hours."""
    columns = [*ZONE_HOUR, *TARGETS]
    wide_df = predictions.select(*columns, series_label.alias("series")).unionByName(
        actuals.select(*columns, F.lit(ACTUAL_SERIES).alias("series"))
    )
    long_df = unpivot_targets(wide_df, "capacity_factor", [*ZONE_HOUR, "series"])
    return long_df.select(*ZONE_HOUR, "target", "series", "capacity_factor")
