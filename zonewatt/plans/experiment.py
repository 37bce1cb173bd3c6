"""Manage an experiment: a stored training frame and the models, predictions and reports derived from it.

::

    <folder>/frame/             features and targets, partitioned by split
    <folder>/preparation/       split years, row counts and scaling statistics
    <folder>/settings/<name>/   model type and settings
    <folder>/epochs/<name>/     per-epoch neural network checkpoints
    <folder>/models/<name>/     fitted model and its scaler
    <folder>/predictions/       test predictions per model; raw_predictions/ before quantile rearrangement
    <folder>/reports/<name>/    written last, so it also serves as the model's completion marker

Steps whose output already exists are skipped, so an interrupted run resumes when restarted. The frame is
immutable once written; to train on newer data, use a new folder.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt import schemas
from zonewatt.columns import FEATURES, TARGETS, ZONE, ZONE_HOUR
from zonewatt.models.epochs import Epoch
from zonewatt.models.family import TrainingSet
from zonewatt.models.forecaster import Forecaster, ModelSpec, with_inputs
from zonewatt.operators import evaluation, quantiles
from zonewatt.operators.features import is_complete_example
from zonewatt.operators.scaling import Scaler
from zonewatt.periods import Splits, YearsLike
from zonewatt.plans import relations
from zonewatt.session import run_in_parallel
from zonewatt.sources.files import Snapshots
from zonewatt.sources.inputs import Source
from zonewatt.sources.layouts import ValuePartitionLayout
from zonewatt.sources.prediction_sets import PredictionSets
from zonewatt.sources.table import Table

logger = logging.getLogger(__name__)


def training_frame_table(spark: SparkSession, path: str) -> Table:
    """Return the training frame table, partitioned by ``split`` to allow partition pruning."""
    split_field = schemas.required(schemas.STRING, "split")
    value_fields = schemas.optional(schemas.DOUBLE, *FEATURES, *TARGETS)
    return Table(
        spark,
        path,
        schemas.schema(schemas.hourly_schema(), split_field, value_fields),
        ValuePartitionLayout("split"),
    )


@dataclass(frozen=True)
class TrainingReport:
    """Counts of used and skipped (incomplete) rows per split, and of raw test forecasts with quantile crossing."""

    example_rows: dict[str, int]
    skipped_rows: dict[str, int]
    crossed_forecasts: int


class Experiment:
    """A prepared experiment folder. Create one with ``Experiment.prepare``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        preparation = Snapshots(spark, f"{self.folder}/preparation").info()
        self.recipe: dict[str, Any] = preparation["recipe"]
        self.example_rows: dict[str, int] = preparation["example_rows"]
        self.skipped_rows: dict[str, int] = preparation["skipped_rows"]
        self.scaler = Scaler(**preparation["scaler"])
        self.frame = training_frame_table(spark, f"{self.folder}/frame").read()
        self.predictions = PredictionSets(spark, f"{self.folder}/predictions")
        self.raw_predictions = PredictionSets(spark, f"{self.folder}/raw_predictions")

    @classmethod
    def prepare(
        cls,
        source: Source,
        folder: str,
        splits: Splits,
        relation: str = "weather_generation",
        snapshot_time_zone: str = "UTC",
    ) -> Experiment:
        """Save the training frame, along with scaling statistics computed from the training examples only."""
        spark = source.spark
        config = {
            "years": splits.to_dict(),
            "relation": relation,
            "snapshot_time_zone": snapshot_time_zone,
        }
        preparation = Snapshots(spark, f"{folder}/preparation")
        if not preparation.latest():
            table = training_frame_table(spark, f"{folder}/frame")
            table.replace(
                relations.build_training_frame(
                    source, splits, relation, snapshot_time_zone
                )
            )
            preparation.save({"recipe": config, **_compute_frame_stats(table.read())})
        experiment = cls(spark, folder)
        if experiment.recipe != config:
            raise ValueError(
                f"{folder} was prepared as {experiment.recipe}; use a new folder for {config}"
            )
        return experiment

    def examples(self, split: str | None = None) -> DataFrame:
        """Return the complete rows of ``split``, or of all splits if it is None."""
        complete_rows = self.frame.filter(is_complete_example())
        return (
            complete_rows
            if split is None
            else complete_rows.filter(F.col("split") == split)
        )

    def model_path(self, name: str) -> str:
        return self._path("models", name)

    def _path(self, kind: str, name: str) -> str:
        return f"{self.folder}/{kind}/{quote(name, safe='').replace('.', '%2E')}"

    def _snapshots(self, kind: str, name: str) -> Snapshots:
        return Snapshots(self.spark, self._path(kind, name))

    def training_set(
        self, name: str, spec: ModelSpec, targets: Sequence[str] = TARGETS
    ) -> TrainingSet:
        """Build the standardized training and validation samples for a model. Test rows are excluded."""
        window_length = spec.family.window

        def build_samples(split: str) -> tuple[DataFrame, int]:
            df = with_inputs(self.examples(split), self.scaler, window=0)
            df = df.select(
                *ZONE_HOUR,
                "inputs",
                F.array(*map(self.scaler.standardized, targets)).alias("targets"),
            )
            if not window_length:
                return df, self.example_rows.get(split, 0)
            full_window_count = F.sum(
                F.greatest(F.col("count") - window_length, F.lit(0))
            )
            return df, df.groupBy(ZONE).count().agg(full_window_count).first()[0] or 0

        (train, train_rows), (valid, valid_rows) = build_samples(
            "train"
        ), build_samples("valid")
        if not train_rows:
            raise ValueError(
                f"the years {self.recipe['years']['train']} hold nothing to train {name!r} on"
            )
        shape = (len(FEATURES) * max(window_length, 1), len(targets))
        return TrainingSet(
            train,
            train_rows,
            valid,
            valid_rows,
            *shape,
            spec.levels,
            self._snapshots("epochs", name),
        )

    def fit(self, name: str, spec: ModelSpec) -> Forecaster:
        """Fit and save a model under ``name`` unless it already exists, then load and return the saved model."""
        self._claim(name, spec)
        if not self._snapshots("models", name).latest():
            parameters = spec.family.fit(self.training_set(name, spec))
            Forecaster(spec, parameters, self.scaler).save(
                self.spark, self.model_path(name)
            )
        return Forecaster.load(self.spark, self.model_path(name))

    def _claim(self, name: str, spec: ModelSpec) -> None:
        """Bind ``name`` to ``spec`` so that artifacts saved with different settings are never reused."""
        spec_snapshots = self._snapshots("settings", name)
        if not spec_snapshots.latest():
            spec_snapshots.save(spec.to_dict())
        elif (saved_spec := ModelSpec.of(**spec_snapshots.info())) != spec:
            raise ValueError(
                f"{name!r} was started as {saved_spec}; use a new name for {spec}"
            )

    def train(self, name: str, spec: ModelSpec) -> TrainingReport:
        """Fit a model, and save it and its test predictions under ``name``."""
        self._claim(name, spec)
        reports = self._snapshots("reports", name)
        if not reports.latest():
            crossed_count = self._predict(name, self.fit(name, spec))
            reports.save(
                asdict(
                    TrainingReport(self.example_rows, self.skipped_rows, crossed_count)
                )
            )
        report = TrainingReport(**reports.info())
        logger.info("trained %s: %s", name, report)
        if report.crossed_forecasts:
            logger.warning(
                "%s: %d raw forecasts had crossing quantiles, now repaired",
                name,
                report.crossed_forecasts,
            )
        return report

    def _predict(self, name: str, forecaster: Forecaster) -> int:
        predictions = forecaster.predict_raw(self.examples("test")).withColumn(
            "model", F.lit(name)
        )
        if not forecaster.spec.levels:
            self.predictions.save(predictions)
            return 0
        self.raw_predictions.save(predictions)
        raw_predictions = self.raw_predictions.read([name])
        self.predictions.save(quantiles.rearrange_quantiles(raw_predictions))
        return (
            quantiles.count_crossings(raw_predictions)
            .agg(F.sum("crossed_count"))
            .first()[0]
            or 0
        )

    def history(self, name: str) -> list[Epoch]:
        """Return a neural network's losses for each completed epoch."""
        return [
            Epoch(**epoch)
            for epoch in self._snapshots("epochs", name).info()["history"]
        ]

    def test_pairs(
        self, names: Sequence[str] | None = None, raw: bool = False
    ) -> DataFrame:
        """Join saved predictions to the test actuals, with one row per model, zone, hour, level and target."""
        predictions = (self.raw_predictions if raw else self.predictions).read(names)
        return evaluation.join_actuals(
            predictions.drop("data_id"), self.examples("test")
        )


def _compute_frame_stats(frame: DataFrame) -> dict[str, Any]:
    counts = frame.groupBy("split").agg(
        F.count_if(is_complete_example()), F.count_if(~is_complete_example())
    )
    train_examples = frame.filter(is_complete_example() & (F.col("split") == "train"))
    split_counts, scaler = run_in_parallel(
        frame.sparkSession, [counts.collect, lambda: Scaler.fit(train_examples)]
    )
    return {
        "example_rows": {split: used for split, used, _ in split_counts},
        "skipped_rows": {split: skipped for split, _, skipped in split_counts},
        "scaler": asdict(scaler),
    }


def run_forecast(
    source: Source,
    folder: str,
    model_type: str,
    *,
    train_years: YearsLike,
    test_years: YearsLike,
    valid_years: YearsLike | None = None,
    levels: Sequence[float] = (),
    name: str | None = None,
    relation: str = "weather_generation",
    snapshot_time_zone: str = "UTC",
    **settings: Any,
) -> tuple[Experiment, TrainingReport]:
    """Train a model on a source's readings, and save it along with its predictions for the test years.

    ``model_type`` is ``linear``, ``forest``, ``boosting``, ``mlp`` or ``attention``; the last two require
    ``valid_years``. ``boosting`` and ``mlp`` predict quantiles when given ``levels``. ``relation`` may also name
    any table or view of hourly weather means and generation.
    """
    spec = ModelSpec.of(model_type, levels, **settings)
    splits = Splits(train_years, valid_years, test_years)
    experiment = Experiment.prepare(
        source, folder, splits, relation, snapshot_time_zone
    )
    return experiment, experiment.train(name or model_type, spec)
