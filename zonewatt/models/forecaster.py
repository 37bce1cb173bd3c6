"""A fitted model together with the preprocessing needed to predict capacity factors from raw features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt.columns import FEATURES, TARGETS, ZONE_HOUR
from zonewatt.models.boosting import Boosting
from zonewatt.models.family import ModelFamily
from zonewatt.models.forest import RandomForest
from zonewatt.models.linear import Linear
from zonewatt.models.networks import Attention, FeedForward
from zonewatt.models.shards import Arrays
from zonewatt.operators.features import has_features
from zonewatt.operators.quantiles import rearrange_quantiles
from zonewatt.operators.scaling import Scaler
from zonewatt.operators.sequences import build_sliding_windows
from zonewatt.sources.files import Snapshots

FAMILIES: dict[str, type[ModelFamily]] = {
    "linear": Linear,
    "forest": RandomForest,
    "boosting": Boosting,
    "mlp": FeedForward,
    "attention": Attention,
}


@dataclass(frozen=True)
class ModelSpec:
    """A configured model family and the quantile levels to predict (empty for a point forecast)."""

    family: ModelFamily
    levels: tuple[float, ...] = ()

    @classmethod
    def of(
        cls, model_type: str, levels: Sequence[float] = (), **settings: Any
    ) -> ModelSpec:
        """Build a validated spec. ``settings`` are the fields of the family's class in ``FAMILIES``."""
        if model_type not in FAMILIES:
            raise ValueError(
                f"the model type must be one of {list(FAMILIES)}, not {model_type!r}"
            )
        family_cls = FAMILIES[model_type]
        if unknown := sorted(
            set(settings) - {field.name for field in fields(family_cls)}
        ):
            raise ValueError(f"{model_type} models have no settings {unknown}")
        if levels and not family_cls.supports_levels:
            raise ValueError(f"{model_type} models cannot predict quantiles")
        if not all(0 < level < 1 for level in levels):
            raise ValueError(
                f"quantile levels must lie between 0 and 1, not at {list(levels)}"
            )
        frozen_settings = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings.items()
        }
        return cls(family_cls(**frozen_settings), tuple(sorted(set(levels))))

    @property
    def model_type(self) -> str:
        return next(
            name
            for name, family_cls in FAMILIES.items()
            if type(self.family) is family_cls
        )

    def to_dict(self) -> dict[str, Any]:
        """Return the keyword arguments that recreate this spec when passed to ``of``."""
        return {
            "model_type": self.model_type,
            "levels": self.levels,
            **asdict(self.family),
        }


def with_inputs(
    df: DataFrame, scaler: Scaler, window: int, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Drop rows with missing features and add ``inputs``, an array of standardized features.

    With a ``window``, ``inputs`` concatenates the features of that many preceding complete rows in the same zone.
    Rows at the start of a zone that lack a full window are dropped.
    """
    df = df.filter(has_features())
    scaled_features = F.array(*map(scaler.standardized, features))
    if not window:
        return df.withColumn("inputs", scaled_features)
    steps_df = df.withColumn("step", scaled_features.cast("array<float>"))
    return build_sliding_windows(steps_df, F.col("step"), window).withColumn(
        "inputs", F.flatten("feature_window")
    )


@dataclass(frozen=True, eq=False)
class Forecaster:
    """Fitted parameters, with the scaler and the feature and target order used in training."""

    spec: ModelSpec
    parameters: Arrays
    scaler: Scaler
    features: Sequence[str] = tuple(FEATURES)
    targets: Sequence[str] = tuple(TARGETS)

    def predict(self, df: DataFrame) -> DataFrame:
        """Predict unclipped capacity factors per zone, hour and ``alpha`` (null for a point forecast).

        Rows with missing features get no prediction. Quantiles never cross.
        """
        raw_df = self.predict_raw(df)
        return (
            rearrange_quantiles(raw_df, ZONE_HOUR, self.targets)
            if len(self.spec.levels) > 1
            else raw_df
        )

    def predict_raw(self, df: DataFrame) -> DataFrame:
        """Like ``predict``, but without correcting quantile crossing."""
        family = self.spec.family
        outputs = F.col("outputs")
        level_structs = (
            F.struct(
                F.lit(level).cast("double").alias("alpha"),
                *(
                    outputs[level_index * len(self.targets) + i].alias(name)
                    for i, name in enumerate(self.targets)
                ),
            )
            for level_index, level in enumerate(self.spec.levels or [None])
        )
        standardized_df = (
            with_inputs(df, self.scaler, family.window, self.features)
            .select(
                *ZONE_HOUR,
                family.outputs(df.sparkSession, self.parameters).alias("outputs"),
            )
            .select(*ZONE_HOUR, F.inline(F.array(*level_structs)))
        )
        return self.scaler.restore(standardized_df, self.targets)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new snapshot in the directory ``path``, superseding any existing model."""
        metadata = {
            "spec": self.spec.to_dict(),
            "scaler": asdict(self.scaler),
            "features": self.features,
            "targets": self.targets,
        }
        Snapshots(spark, path).save(metadata, self.parameters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forecaster:
        metadata, parameters = Snapshots(spark, path).load()
        spec = ModelSpec.of(**metadata["spec"])
        scaler = Scaler(**metadata["scaler"])
        return cls(
            spec,
            parameters,
            scaler,
            tuple(metadata["features"]),
            tuple(metadata["targets"]),
        )
