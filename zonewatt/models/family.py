"""The model family interface and its training data container."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from zonewatt.models.shards import Arrays
from zonewatt.sources.files import Snapshots


@dataclass(frozen=True)
class TrainingSet:
    """Standardized samples. Each row has a zone, an hour and the array columns ``inputs`` and ``targets``.

    For a family with a ``window``, the DataFrames hold the source rows for its sliding windows, and the counts refer
    to the windowed samples. ``levels`` are the quantile levels to predict in ascending order, or empty for a point
    forecast. A family that trains in epochs saves checkpoints to ``epochs`` and resumes from them.
    """

    train: DataFrame
    train_rows: int
    valid: DataFrame
    valid_rows: int
    input_count: int
    target_count: int
    levels: tuple[float, ...] = ()
    epochs: Snapshots | None = None


class ModelFamily(ABC):
    """Base class for model types. Each subclass is a frozen dataclass whose fields are its hyperparameters."""

    supports_levels = False
    # Number of preceding rows used as inputs; 0 uses the features of the current row.
    window = 0

    @abstractmethod
    def fit(self, data: TrainingSet) -> Arrays:
        """Fit a model to ``data`` and return its parameters."""

    @abstractmethod
    def outputs(self, spark: SparkSession, parameters: Arrays) -> Column:
        """Return an array column of predictions for the ``inputs`` column, ordered by quantile level, then target."""
