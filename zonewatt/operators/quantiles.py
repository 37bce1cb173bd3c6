"""Validate, repair and score quantile predictions.

These operators expect one row per model, zone, hour and quantile level (``alpha``), as returned by
``get_latest_quantile_predictions``. Arrays collected per zone-hour are thus bounded by a model's number of levels.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewatt.columns import PREDICTION_KEY, TARGETS, ZONE_HOUR
from zonewatt.functions import metrics
from zonewatt.functions.values import stack_rows
from zonewatt.operators.evaluation import filter_complete_pairs, join_actuals, residual
from zonewatt.operators.keyed import join_on_zone_hour, latest

_FORECAST_KEYS = ["model", *ZONE_HOUR]


def get_latest_quantile_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per model, zone, hour and quantile level, excluding point predictions."""
    return latest(
        predictions.filter(F.col("alpha").isNotNull()), PREDICTION_KEY, TARGETS
    ).drop("data_id")


def rearrange_quantiles(
    predictions: DataFrame,
    keys: Sequence[str] = _FORECAST_KEYS,
    targets: Sequence[str] = TARGETS,
) -> DataFrame:
    """Sort each forecast's values per target, nulls last, and reassign them to its levels in ascending order.

    This is the monotone rearrangement of Chernozhukov, Fernández-Val and Galichon (2010). Quantiles that are
    already ordered are unchanged.
    """
    columns = ["alpha", *targets]
    # collect_list drops nulls and arrays_zip pads shorter arrays with them, so nulls end up last.
    sorted_arrays = predictions.groupBy(*keys).agg(
        *(F.sort_array(F.collect_list(c)).alias(c) for c in columns)
    )
    return sorted_arrays.select(*keys, F.inline(F.arrays_zip(*columns)))


def count_crossings(predictions: DataFrame) -> DataFrame:
    """Count the zone-hours with crossing (out-of-order) quantiles per model and target.

    Ties are not crossings. A missing value at any of the model's levels counts as a crossing, unless the model
    has only one level.
    """
    forecast_window = Window.partitionBy(*_FORECAST_KEYS).orderBy("alpha")

    def is_non_decreasing(name: str) -> Column:
        return F.col(name) >= F.coalesce(F.lag(name).over(forecast_window), name)

    level_counts = predictions.groupBy("model").agg(
        F.count_distinct("alpha").alias("level_count")
    )
    has_crossing = (F.col("level_count") > 1) & (
        F.col("sound_levels") < F.col("level_count")
    )
    return (
        predictions.withColumns({name: is_non_decreasing(name) for name in TARGETS})
        .groupBy(*_FORECAST_KEYS)
        .agg(*(F.count_if(name).alias(name) for name in TARGETS))
        .select(
            "model",
            stack_rows(
                "target", {name: {"sound_levels": F.col(name)} for name in TARGETS}
            ),
        )
        .groupBy("model", "target", "sound_levels")
        .count()
        .join(level_counts, "model")
        .groupBy("model", "target")
        .agg(
            F.sum("count").alias("hour_count"),
            F.sum(F.when(has_crossing, F.col("count")).otherwise(0)).alias(
                "crossed_count"
            ),
        )
        .withColumn("any_crossing", F.col("crossed_count") > 0)
    )


def pinball_loss(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute the mean pinball loss per model and level, and its sum over the model's levels as ``joint_loss``."""
    return (
        filter_complete_pairs(join_actuals(predictions, actuals))
        .groupBy("model", "alpha")
        .agg(
            F.count("*").alias("pair_count"),
            metrics.pinball(residual(), F.col("alpha")).alias("pinball_loss"),
        )
        .withColumn(
            "joint_loss", F.sum("pinball_loss").over(Window.partitionBy("model"))
        )
    )


def compute_calibration(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute the shares of actuals below, and at or below, the prediction per model, target and level.

    A calibrated level lies between the two shares. Otherwise ``calibration_gap`` is the nearer share minus the
    level, and is positive when the model overpredicts.
    """
    alpha = F.col("alpha")
    return (
        filter_complete_pairs(join_actuals(predictions, actuals))
        .groupBy("model", "target", alpha)
        .agg(
            F.count("*").alias("pair_count"),
            F.avg((residual() < 0).cast("double")).alias("share_below"),
            F.avg((residual() <= 0).cast("double")).alias("share_at_most"),
        )
        .withColumn(
            "calibration_gap",
            F.greatest("share_below", F.least("share_at_most", alpha)) - alpha,
        )
    )


def interval_coverage(
    predictions: DataFrame, actuals: DataFrame, lower: float = 0.1, upper: float = 0.9
) -> DataFrame:
    """Compare empirical and nominal coverage of the prediction interval between two levels, bounds inclusive."""
    if not lower < upper:
        raise ValueError(
            f"the lower level {lower} must be below the upper level {upper}"
        )
    bound_aggs = {"low": F.min, "high": F.max}
    intervals = (
        predictions.filter(F.col("alpha").isin(lower, upper))
        .groupBy(*_FORECAST_KEYS)
        .agg(
            *(
                F.when(F.count(c) == 2, agg(c)).alias(f"{c}_{bound}")
                for c in TARGETS
                for bound, agg in bound_aggs.items()
            )
        )
    )
    target_fields = {
        c: {
            "actual": F.col(c),
            **{bound: F.col(f"{c}_{bound}") for bound in bound_aggs},
        }
        for c in TARGETS
    }
    covered_count = F.count_if(F.col("actual").between(F.col("low"), F.col("high")))
    return (
        join_on_zone_hour(intervals, actuals.select(*ZONE_HOUR, *TARGETS))
        .select("model", stack_rows("target", target_fields))
        .dropna(subset=["actual", "low"])
        .groupBy("model", "target")
        .agg(
            F.count("*").alias("case_count"),
            covered_count.alias("covered_count"),
            (covered_count / F.count("*")).alias("coverage"),
            (covered_count / F.count("*") - (upper - lower)).alias("coverage_gap"),
            F.avg(F.col("high") - F.col("low")).alias("mean_width"),
        )
    )
