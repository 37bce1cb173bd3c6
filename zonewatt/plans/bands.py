"""Add conformal prediction intervals to saved point forecasts and evaluate their coverage on later hours."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.columns import HOUR
from zonewatt.operators import conformal, evaluation
from zonewatt.periods import Period, as_window
from zonewatt.plans import relations
from zonewatt.sources.inputs import Source, replace_nan_with_null
from zonewatt.sources.table import save_result

logger = logging.getLogger(__name__)


def calibrate_prediction_intervals(
    predictions: DataFrame,
    source: Source,
    folder: str,
    calibration_period: Period,
    level: float = 0.8,
) -> tuple[DataFrame, DataFrame]:
    """Compute each model's margins from its errors in ``calibration_period`` and apply them to all later predictions.

    Saves the ``margins``, ``bands`` and ``coverage`` tables in ``folder`` and returns the last two.
    """
    window = as_window(calibration_period)
    points = evaluation.get_latest_point_predictions(replace_nan_with_null(predictions))
    is_holdout = F.col(HOUR) >= F.lit(window.end)
    calibration_pairs = evaluation.join_actuals(
        points.filter(window.contains(HOUR)), relations.build_actuals(source, window)
    )
    holdout_pairs = evaluation.join_actuals(
        points.filter(is_holdout),
        relations.build_actuals(source).filter(is_holdout),
        "left",
    )
    margins = save_result(
        conformal.compute_margins(calibration_pairs, level), f"{folder}/margins"
    )
    intervals = save_result(
        conformal.with_prediction_intervals(holdout_pairs, margins), f"{folder}/bands"
    )
    coverage = save_result(conformal.coverage(intervals, level), f"{folder}/coverage")
    if logger.isEnabledFor(logging.INFO):
        for row in coverage.toLocalIterator():
            logger.info("band coverage: %s", row.asDict())
    return intervals, coverage
