"""Queries that evaluate saved predictions from earlier runs against actuals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from zonewatt.columns import ZONE_HOUR
from zonewatt.operators import evaluation, quantiles
from zonewatt.periods import (
    TEST_YEAR,
    TRAIN_VALID_TEST,
    Period,
    Splits,
    TimeWindow,
    as_window,
)
from zonewatt.plans import bands, relations, reports
from zonewatt.session import new_scratch_path
from zonewatt.sources.inputs import Inputs


def _read_predictions_and_actuals(
    spark: SparkSession, folder: str, period: Period | None
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, folder)
    return evaluation.get_latest_point_predictions(
        inputs.read("predictions", period)
    ), relations.build_actuals(inputs, period)


def _read_quantile_predictions(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    return quantiles.get_latest_quantile_predictions(
        Inputs(spark, folder).read("predictions", period)
    )


def actuals_long(
    spark: SparkSession, folder: str, period: Period = TEST_YEAR
) -> DataFrame:
    """Return the ground truth in long format, with one series per zone and target."""
    return evaluation.unpivot_targets(
        reports.get_ground_truth(Inputs(spark, folder), period), "actual"
    )


def model_scorecard(
    spark: SparkSession,
    folder: str,
    period: Period = TEST_YEAR,
    models: Sequence[str] | None = None,
) -> DataFrame:
    """Compute RMSE, MAE and R2 per zone and target for the selected models (by default, all saved models)."""
    inputs = Inputs(spark, folder)
    return reports.scorecard(inputs.read("predictions"), inputs, period, models)


def forecast_vs_actual(
    spark: SparkSession,
    folder: str,
    model: str = "cedar",
    start: str = "2024-06-16",
    end: str = "2024-06-17",
) -> DataFrame:
    """Return one model's predictions and the actual capacity factors as time series over a UTC window."""
    inputs = Inputs(spark, folder)
    return reports.forecast_vs_actual(
        inputs.read("predictions"), inputs, model, TimeWindow.of(start, end)
    )


def model_overlay(
    spark: SparkSession,
    folder: str,
    models: Sequence[str] = ("alder", "birch", "Elm v2.1"),
    start: str = "2024-01-01",
    end: str = "2024-12-30",
) -> DataFrame:
    """Return one prediction series per model and a single series of actual capacity factors over a UTC window."""
    inputs = Inputs(spark, folder)
    return reports.model_overlay(
        inputs.read("predictions"), inputs, models, TimeWindow.of(start, end)
    )


def prediction_residuals(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Join point predictions to actuals and compute the residuals."""
    joined_df = evaluation.join_actuals(
        *_read_predictions_and_actuals(spark, folder, period)
    )
    return evaluation.residuals(
        joined_df.select("model", *ZONE_HOUR, "target", "actual", "prediction")
    )


def model_ranking(
    spark: SparkSession, folder: str, period: Period = TEST_YEAR
) -> DataFrame:
    """Rank the saved models by RMSE per zone and target, using only the hours that all of them predicted."""
    return evaluation.rank_on_common_hours(
        *_read_predictions_and_actuals(spark, folder, period)
    )


def error_profile(
    spark: SparkSession, folder: str, period: Period = TEST_YEAR
) -> DataFrame:
    """Compute each model's bias, MAE and RMSE by target, UTC month and hour of day."""
    return evaluation.error_profile(
        evaluation.join_actuals(*_read_predictions_and_actuals(spark, folder, period))
    )


def forecast_skill(
    spark: SparkSession, folder: str, period: Period = TEST_YEAR
) -> DataFrame:
    """Compute each saved model's skill score against a 24-hour persistence baseline."""
    inputs = Inputs(spark, folder)
    window = as_window(period)
    actuals_df = relations.build_actuals(
        inputs, TimeWindow(window.start - timedelta(days=1), window.end)
    )
    return evaluation.skill_over_persistence(
        evaluation.get_latest_point_predictions(inputs.read("predictions", window)),
        actuals_df,
    )


def standardized_mse(
    spark: SparkSession, folder: str, splits: Splits = TRAIN_VALID_TEST
) -> DataFrame:
    """Each model's mean squared error in standardized units per split; a gap between splits shows overfitting."""
    return evaluation.standardized_mse(
        *_read_predictions_and_actuals(spark, folder, splits.span), splits
    )


def pinball_loss(
    spark: SparkSession, folder: str, period: Period = TEST_YEAR
) -> DataFrame:
    """Compute each model's pinball loss per quantile level and summed across levels."""
    actuals_df = relations.build_actuals(Inputs(spark, folder), period)
    return quantiles.pinball_loss(
        _read_quantile_predictions(spark, folder, period), actuals_df
    )


def interval_coverage(
    spark: SparkSession, folder: str, period: Period = TEST_YEAR
) -> DataFrame:
    """Compare the empirical coverage of each model's P10-P90 prediction interval with the nominal 80 percent."""
    actuals_df = relations.build_actuals(Inputs(spark, folder), period)
    return quantiles.interval_coverage(
        _read_quantile_predictions(spark, folder, period), actuals_df
    )


def conformal_bands(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    start: str = "2024-01-01",
    end: str = "2024-07-01",
    level: float = 0.8,
) -> DataFrame:
    """Build a conformal interval for each point prediction, calibrated on the model's errors in an earlier UTC window.

    Coverage per model and target is logged and saved under ``output`` along with the intervals.
    """
    inputs = Inputs(spark, folder)
    output = output or new_scratch_path(spark, "bands")
    return bands.calibrate_prediction_intervals(
        inputs.read("predictions"), inputs, output, TimeWindow.of(start, end), level
    )[0]


def quantile_calibration(
    spark: SparkSession, folder: str, period: Period = TEST_YEAR
) -> DataFrame:
    """Compute the fraction of actuals below each predicted quantile, to show which interval bound is miscalibrated."""
    actuals_df = relations.build_actuals(Inputs(spark, folder), period)
    return quantiles.compute_calibration(
        _read_quantile_predictions(spark, folder, period), actuals_df
    )


def quantile_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hours whose predicted quantiles are out of order, per model and target."""
    return quantiles.count_crossings(_read_quantile_predictions(spark, folder))


def quantile_rearrange(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the saved quantile predictions across levels to remove quantile crossings."""
    return quantiles.rearrange_quantiles(_read_quantile_predictions(spark, folder))
