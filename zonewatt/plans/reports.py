"""Forecast dashboard tables: scorecards and time series for plotting predictions against actuals.

The ground truth here is limited to zone-hours present in all four input series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.columns import HOUR, ZONE
from zonewatt.operators import evaluation
from zonewatt.periods import Period, TimeWindow, as_window
from zonewatt.plans import relations
from zonewatt.sources.inputs import Source, replace_nan_with_null


def get_ground_truth(
    source: Source, period: Period, snapshot_time_zone: str = "UTC"
) -> DataFrame:
    return relations.build_actuals(
        source, period, "forecast_features", snapshot_time_zone
    )


def _get_point_predictions(
    predictions_df: DataFrame, period: Period, models: Sequence[str] | None
) -> DataFrame:
    return evaluation.get_latest_point_predictions(
        replace_nan_with_null(predictions_df.filter(as_window(period).contains(HOUR))),
        models,
    )


def scorecard(
    predictions_df: DataFrame,
    source: Source,
    period: Period,
    models: Sequence[str] | None = None,
    snapshot_time_zone: str = "UTC",
) -> DataFrame:
    """Compute RMSE, MAE and R2 per zone, model and target. If ``models`` is None, all saved models are scored.

    Each model is scored on the hours that it predicted.
    """
    actuals_df = get_ground_truth(source, period, snapshot_time_zone)
    joined_df = evaluation.join_actuals(
        _get_point_predictions(predictions_df, period, models), actuals_df
    )
    return evaluation.scores(joined_df, [ZONE, "model", "target"])


def _build_plot_series(
    predictions_df: DataFrame,
    source: Source,
    models: Sequence[str],
    window: TimeWindow,
    series_name: Column,
) -> DataFrame:
    return evaluation.union_with_actuals(
        _get_point_predictions(predictions_df, window, models),
        get_ground_truth(source, window),
        series_name,
    )


def forecast_vs_actual(
    predictions_df: DataFrame, source: Source, model: str, window: TimeWindow
) -> DataFrame:
    """Return the ``Predicted`` and ``Actual`` series for one model within a time window."""
    return _build_plot_series(
        predictions_df, source, [model], window, F.lit("Predicted")
    )


def model_overlay(
    predictions_df: DataFrame, source: Source, models: Sequence[str], window: TimeWindow
) -> DataFrame:
    """Return one series per selected model and a single ``Actual`` series within a time window."""
    return _build_plot_series(predictions_df, source, models, window, F.col("model"))
