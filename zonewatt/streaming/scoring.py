"""Streaming inference with a saved model on incoming weather data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from zonewatt import schemas
from zonewatt.columns import ZONE_HOUR
from zonewatt.models.forecaster import Forecaster
from zonewatt.operators.features import with_calendar_features
from zonewatt.operators.grid import with_hour
from zonewatt.schemas import DOUBLE, optional
from zonewatt.sources.change_log import KeySet
from zonewatt.streaming.grid import create_weather_means_state
from zonewatt.streaming.job import StreamJob
from zonewatt.streaming.state import DerivedTable


class ForecastStream(StreamJob):
    """Maintains predictions for every zone-hour with complete features, updating them as more sites report."""

    streams = ("weather",)

    def __init__(
        self, spark: SparkSession, folder: str, model_path: str, grain: str = "month"
    ):
        super().__init__(spark, folder, grain)
        self._forecaster = Forecaster.load(spark, model_path)
        if self._forecaster.spec.family.window:
            raise ValueError(
                "a sequence model needs hours from outside a micro-batch; score it in batch"
            )
        self._means = create_weather_means_state(self)
        key_schema = schemas.hourly_schema("alpha")
        self._predictions = DerivedTable(
            self, "predictions", key_schema, optional(DOUBLE, *self._forecaster.targets)
        )

    def absorb(self, batch_dfs: Mapping[str, DataFrame], label: str) -> None:
        self._means.add(batch_dfs["weather"], label)
        self._predictions.revise(
            with_hour(batch_dfs["weather"]).select(*ZONE_HOUR), self._predict, label
        )

    def _predict(self, keys: KeySet | None) -> DataFrame:
        return self._forecaster.predict(with_calendar_features(self._means.read(keys)))

    def result(self) -> DataFrame:
        return self._predictions.read()
