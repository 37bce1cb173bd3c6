"""Streaming jobs that incrementally update hourly weather, net load and grid balance."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt import schemas
from zonewatt.columns import AVERAGED_MEASURES, GENERATION, HOUR, WEATHER_MEANS, ZONE
from zonewatt.operators import grid
from zonewatt.operators.keyed import join_on_zone_hour, union_by_name
from zonewatt.schemas import DOUBLE, STRING, TIMESTAMP, optional, required
from zonewatt.session import run_in_parallel
from zonewatt.sources.change_log import KeySet
from zonewatt.streaming.job import StreamJob
from zonewatt.streaming.state import DerivedTable, HourlyMeanState, LatestValueState

_BORDER_HOUR_KEY_SCHEMA = schemas.schema(
    required(STRING, "from_zone"),
    optional(STRING, "to_zone"),
    required(TIMESTAMP, HOUR),
)


def create_weather_means_state(job: StreamJob) -> HourlyMeanState:
    return HourlyMeanState(
        job, "hourly_weather", dict(zip(AVERAGED_MEASURES, WEATHER_MEANS))
    )


def create_latest_generation_state(job: StreamJob) -> LatestValueState:
    return LatestValueState(
        job, "hourly_generation", schemas.hourly_schema(), GENERATION
    )


class HourlyWeatherStream(StreamJob):
    """Maintains hourly weather means per zone, updating them as more sites report."""

    streams = ("weather",)

    def __init__(self, spark: SparkSession, folder: str, grain: str = "month"):
        super().__init__(spark, folder, grain)
        self._means = create_weather_means_state(self)

    def absorb(self, batch_dfs: Mapping[str, DataFrame], label: str) -> None:
        self._means.add(batch_dfs["weather"], label)

    def result(self) -> DataFrame:
        return self._means.read()


class NetLoadStream(StreamJob):
    """Maintains hourly net load. An hour is emitted once both streams have data for it, regardless of arrival order."""

    streams = ("load", "generation")
    _output = (
        "net_load",
        schemas.hourly_schema(),
        optional(DOUBLE, "avg_load_mw", *GENERATION, "net_load_mw"),
    )

    def __init__(self, spark: SparkSession, folder: str, grain: str = "month"):
        super().__init__(spark, folder, grain)
        self._load = HourlyMeanState(self, "hourly_load", {"total_load": "avg_load_mw"})
        self._generation = create_latest_generation_state(self)
        self._hours = DerivedTable(self, *self._output)

    def absorb(self, batch_dfs: Mapping[str, DataFrame], label: str) -> None:
        run_in_parallel(self.spark, self._updates(batch_dfs, label))
        affected_keys = (
            grid.with_hour(df).select(
                F.col(schemas.zone_column(name)).alias(ZONE), HOUR
            )
            for name, df in batch_dfs.items()
        )
        self._hours.revise(union_by_name(affected_keys), self._derive, label)

    def _updates(
        self, batch_dfs: Mapping[str, DataFrame], label: str
    ) -> list[Callable[[], None]]:
        return [
            lambda: self._load.add(batch_dfs["load"], label),
            lambda: self._generation.add(
                grid.filter_on_the_hour(batch_dfs["generation"]), label
            ),
        ]

    def _derive(self, keys: KeySet | None) -> DataFrame:
        hourly_df = join_on_zone_hour(
            self._load.read(keys), self._generation.read(keys)
        )
        return hourly_df.withColumn("net_load_mw", grid.net_load_mw())

    def result(self) -> DataFrame:
        return self._hours.read()


class GridBalanceStream(NetLoadStream):
    """Maintains the hourly grid balance: net load minus the latest revision of each border's outflow."""

    streams = ("load", "generation", "flows")
    _output = (
        "grid_balance",
        schemas.hourly_schema(),
        optional(DOUBLE, "avg_load_mw", "outflow_mw", "net_balance"),
    )

    def __init__(self, spark: SparkSession, folder: str, grain: str = "month"):
        super().__init__(spark, folder, grain)
        self._borders = LatestValueState(
            self, "border_flows", _BORDER_HOUR_KEY_SCHEMA, ["flow_mw"]
        )

    def _updates(
        self, batch_dfs: Mapping[str, DataFrame], label: str
    ) -> list[Callable[[], None]]:
        flows = grid.filter_on_the_hour(batch_dfs["flows"])
        return [
            *super()._updates(batch_dfs, label),
            lambda: self._borders.add(flows, label),
        ]

    def _derive(self, keys: KeySet | None) -> DataFrame:
        from_zone_keys = keys and KeySet(
            keys.rows.withColumnRenamed(ZONE, "from_zone"), keys.partitions
        )
        hourly_df = grid.join_outflow(
            super()._derive(keys),
            grid.sum_border_flows(self._borders.read(from_zone_keys)),
        )
        return hourly_df.withColumn("net_balance", grid.net_balance())
