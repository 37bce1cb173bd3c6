"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from zonewatt.columns import HOUR
from zonewatt.session import cached, configure
from zonewatt.sources.change_log import ChangeLog
from zonewatt.sources.layouts import TimePartitionLayout, PartitionLayout

# Processing time at which a row's micro-batch was first planned. It is stable across replays.
ARRIVED_AT = "arrived_at"

_STREAM = "_stream"


class StreamJob(ABC):
    """A job that consumes one or more streams and stores its checkpoint and tables under ``folder``.

    ``grain`` is the time partition granularity, which determines the minimum data scanned for a changed key.
    """

    # Names of the input streams that ``start`` expects.
    streams: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str, grain: str = "month"):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")
        self._grain = grain
        self.logs: dict[str, ChangeLog] = {}

    @abstractmethod
    def absorb(self, batch_dfs: Mapping[str, DataFrame], label: str) -> None:
        """Process one micro-batch, given as new rows keyed by stream name. Must be idempotent per ``label``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, streams: Mapping[str, DataFrame], interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``.

        Without an interval, the query processes all available data and then stops.
        """
        tagged_dfs = (
            streams[name].withColumn(_STREAM, F.lit(name)) for name in self.streams
        )
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
        )
        writer = combined_df.withColumn(ARRIVED_AT, F.current_timestamp()).writeStream
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
            .start()
        )

    def catch_up(self, read_stream: Callable[[str], DataFrame]) -> DataFrame:
        """Process all new data from each ``read_stream(name)`` since the last run, and return the result."""
        self.start(
            {name: read_stream(name) for name in self.streams}
        ).awaitTermination()
        return self.result()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The query id is tied to the checkpoint, so labels from a new checkpoint never collide with earlier ones.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with cached(batch):
            batch_dfs = {
                name: batch.filter(F.col(_STREAM) == name).drop(_STREAM)
                for name in self.streams
            }
            self.absorb(batch_dfs, f"{query_id}-{batch_id}")

    def layout(self, time_column: str | None) -> PartitionLayout:
        return (
            TimePartitionLayout(time_column, self._grain)
            if time_column
            else PartitionLayout()
        )

    def log(
        self,
        name: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
        time_column: str | None = HOUR,
    ) -> ChangeLog:
        """Open one of the job's change logs and register it in ``logs`` so that a retention job can find it."""
        self.logs[name] = ChangeLog(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            merge_fn,
            self.layout(time_column),
        )
        return self.logs[name]
