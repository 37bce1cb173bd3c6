"""Storage for saved predictions, with one prediction set per model."""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt.schemas import PREDICTIONS
from zonewatt.sources.layouts import ValuePartitionLayout
from zonewatt.sources.table import Table

_LAYOUT = ValuePartitionLayout("model")


class PredictionSets:
    """A predictions table partitioned by model. Unrelated entries in the directory are ignored."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = Table(spark, folder, PREDICTIONS, _LAYOUT)
        self._one_writer = Lock()

    def save(self, predictions_df: DataFrame) -> None:
        """Overwrite the partition of each model in ``predictions_df``, leaving other models unchanged.

        Readers resolve duplicate keys by taking the highest ``data_id``. That column is generated here if it is missing.
        """
        if "data_id" not in predictions_df.columns:
            predictions_df = predictions_df.withColumn(
                "data_id", F.monotonically_increasing_id()
            )
        with self._one_writer:
            self._table.replace_partitions(predictions_df)

    def _sets(self) -> dict[str, str]:
        model_partitions = (
            (_LAYOUT.name_of(partition), partition)
            for partition in self._table.partitions()
        )
        return {
            model: partition
            for model, partition in model_partitions
            if model is not None
        }

    def models(self) -> list[str]:
        """List the models with saved predictions, using only the partition names."""
        return sorted(self._sets())

    def read(self, models: Sequence[str] | None = None) -> DataFrame:
        """Read the predictions for ``models`` (default: all) exactly as they were saved."""
        partitions = [
            partition
            for model, partition in self._sets().items()
            if models is None or model in models
        ]
        return self._table.read_partitions(partitions)
