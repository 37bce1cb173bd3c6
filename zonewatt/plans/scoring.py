"""Batch inference with a saved model. Requires only weather data and does not read the training data."""

from pyspark.sql import functions as F

from zonewatt.models.forecaster import Forecaster
from zonewatt.periods import Period
from zonewatt.plans.relations import build_weather_features
from zonewatt.sources.inputs import Source
from zonewatt.sources.prediction_sets import PredictionSets


def score_weather(
    source: Source,
    model_path: str,
    prediction_sets: PredictionSets,
    name: str,
    period: Period | None = None,
) -> None:
    """Forecast every zone-hour with complete features, optionally within a period, and save as prediction set ``name``."""
    forecaster = Forecaster.load(source.spark, model_path)
    prediction_sets.save(
        forecaster.predict(build_weather_features(source, period)).withColumn(
            "model", F.lit(name)
        )
    )
