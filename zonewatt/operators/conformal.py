"""Split conformal prediction intervals (Lei et al., 2018): a point forecast plus or minus a quantile of past errors.

If future errors are exchangeable with the calibration errors, the intervals achieve at least their nominal coverage.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.columns import ZONE_HOUR
from zonewatt.operators.evaluation import residual
from zonewatt.operators.keyed import join_dimension
from zonewatt.operators.ordered import kth_smallest

_SERIES_KEYS = ["model", "target"]


def compute_margins(calibration_df: DataFrame, level: float) -> DataFrame:
    """Compute the ``margin`` per model and target: the absolute error at rank ``ceil(level * (n + 1))`` out of n.

    Errors are pooled across zones. Models with too few errors for the requested level are omitted.
    """
    if not 0 < level < 1:
        raise ValueError(
            f"the level of a band must lie between 0 and 1, not at {level}"
        )
    # Use exact arithmetic, as floating-point error could round an integer product up to the next rank.
    ratio = Fraction(level).limit_denominator(10**6)

    def compute_rank(count: Column) -> Column:
        return F.call_function(
            "div",
            (count + 1) * ratio.numerator + ratio.denominator - 1,
            F.lit(ratio.denominator),
        )

    return kth_smallest(
        calibration_df.withColumn("margin", F.abs(residual())),
        _SERIES_KEYS,
        "margin",
        compute_rank,
    )


def with_prediction_intervals(
    predictions_df: DataFrame, margins_df: DataFrame
) -> DataFrame:
    """Return non-null predictions with unclipped bounds and a ``covered`` flag for whether they contain the actual.

    The bounds and the flag are null if there is no margin. ``covered`` is also null if the actual is missing.
    """
    prediction = F.col("prediction")
    margin = F.col("margin")
    return join_dimension(
        predictions_df.dropna(subset="prediction"), margins_df, _SERIES_KEYS, ZONE_HOUR
    ).select(
        "model",
        *ZONE_HOUR,
        "target",
        prediction,
        (prediction - margin).alias("lower_bound"),
        (prediction + margin).alias("upper_bound"),
        (F.abs(residual()) <= margin).alias("covered"),
    )


def coverage(intervals_df: DataFrame, level: float) -> DataFrame:
    """Compute empirical coverage and its gap to the nominal ``level`` per model and target, ignoring null flags."""
    empirical_coverage = F.avg(F.col("covered").cast("double"))
    return intervals_df.groupBy(*_SERIES_KEYS).agg(
        F.count("covered").alias("case_count"),
        F.lit(level).alias("nominal"),
        empirical_coverage.alias("coverage"),
        (empirical_coverage - level).alias("coverage_gap"),
    )
