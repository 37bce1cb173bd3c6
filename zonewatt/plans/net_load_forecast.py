"""Forecast net load (demand minus solar and wind generation), with a prediction interval for reserve planning.

::

    <folder>/frame/         features and net load, by split
    <folder>/model/         pooled curves and per-zone scale factors
    <folder>/predictions/   quantile predictions and actuals per zone and hour for the test years
    <folder>/report/        skipped row counts and prediction interval coverage

Each run saves new versions of all four outputs. The report is written last.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt import schemas
from zonewatt.columns import ZONE, ZONE_HOUR
from zonewatt.models.net_load import NetLoadModel
from zonewatt.operators.features import has_features
from zonewatt.periods import Splits, YearsLike
from zonewatt.plans import relations
from zonewatt.sources.files import Snapshots
from zonewatt.sources.inputs import Source
from zonewatt.sources.table import Table, create_empty_df, save_result

logger = logging.getLogger(__name__)

_PREDICTIONS_SCHEMA = schemas.hourly_schema("alpha", "actual_mw", "prediction_mw")


@dataclass(frozen=True)
class NetLoadReport:
    """Row counts and interval coverage for a net load forecast run.

    ``untrained_zones`` counts zones with test examples but no training examples; ``untrained_rows`` counts their
    test examples. ``coverage`` is the fraction of test actuals between the lowest and highest predicted quantiles,
    or None if there are no predictions.
    """

    train_rows: int
    incomplete_rows: int
    untrained_zones: int
    untrained_rows: int
    coverage: float | None
    nominal_coverage: float


def run_net_load_forecast(
    source: Source,
    folder: str,
    *,
    train_years: YearsLike,
    test_years: YearsLike,
    levels: Sequence[float] = (0.1, 0.5, 0.9),
) -> tuple[DataFrame, NetLoadReport]:
    """Fit and save a model on the training years, then return its predictions for the test years and a report.

    If there are no training examples, no model is saved and the predictions are empty.
    """
    spark, levels = source.spark, sorted(set(levels))
    if not levels or not all(0 < level < 1 for level in levels):
        raise ValueError(
            f"a net load forecast needs quantile levels between 0 and 1, not {levels}"
        )
    df = save_result(
        relations.build_net_load_frame(source, Splits(train_years, test=test_years)),
        f"{folder}/frame",
    )
    counts = _count_rows(df)
    predictions_table = Table(spark, f"{folder}/predictions", _PREDICTIONS_SCHEMA)
    if counts["train_rows"]:
        NetLoadModel.fit(df.filter(_is_example("train")), levels).save(
            f"{folder}/model"
        )
        predictions_df = NetLoadModel.load(spark, f"{folder}/model").predict(
            df.filter(_is_example("test"))
        )
        predictions_table.replace(
            predictions_df.withColumnRenamed("net_load_mw", "actual_mw")
        )
    else:
        predictions_table.replace(create_empty_df(spark, _PREDICTIONS_SCHEMA))
    nominal = round(levels[-1] - levels[0], 12)
    report = NetLoadReport(
        **counts,
        coverage=_compute_coverage(predictions_table.read()),
        nominal_coverage=nominal,
    )
    Snapshots(spark, f"{folder}/report").save(asdict(report))
    logger.info("forecast net load: %s", report)
    return predictions_table.read(), report


def _is_complete() -> Column:
    return has_features() & F.col("net_load_mw").isNotNull()


def _is_example(split: str) -> Column:
    return _is_complete() & (F.col("split") == split)


def _count_rows(df: DataFrame) -> dict[str, int]:
    conditions = {
        "train": _is_example("train"),
        "test": _is_example("test"),
        "incomplete": ~_is_complete(),
    }
    zone_counts_df = df.groupBy(ZONE).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    untrained_rows = F.when(F.col("train") == 0, F.col("test"))
    totals_df = zone_counts_df.agg(
        F.sum("train").alias("train_rows"),
        F.sum("incomplete").alias("incomplete_rows"),
        F.count_if(untrained_rows > 0).alias("untrained_zones"),
        F.sum(untrained_rows).alias("untrained_rows"),
    )
    return totals_df.fillna(0).first().asDict()


def _compute_coverage(predictions_df: DataFrame) -> float | None:
    is_covered = F.first("actual_mw").between(
        F.min("prediction_mw"), F.max("prediction_mw")
    )
    return (
        predictions_df.groupBy(*ZONE_HOUR)
        .agg(is_covered.cast("double").alias("held"))
        .agg(F.avg("held"))
        .first()[0]
    )
