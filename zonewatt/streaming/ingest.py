"""Streaming ingestion of weather responses and market records, keeping the latest record for each key."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt import schemas
from zonewatt.columns import TIME, WEATHER_MEASURES, ZONE
from zonewatt.operators import market, weather
from zonewatt.operators.keyed import union_by_name
from zonewatt.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, optional, required
from zonewatt.session import cached, run_in_parallel
from zonewatt.sources.change_log import keep_all
from zonewatt.streaming.job import StreamJob
from zonewatt.streaming.state import LatestValueState

_SITE_HOURS_SCHEMA = schemas.schema(
    required(STRING, "loc"),
    required(TIMESTAMP, TIME),
    required(STRING, ZONE),
    required(LONG, "payload_id"),
    required(INT, "hour_index"),
    optional(DOUBLE, *WEATHER_MEASURES),
)
_SERIES_KEY_SCHEMA = schemas.schema(
    required(STRING, ZONE, "series"), required(TIMESTAMP, TIME)
)


class WeatherIngestStream(StreamJob):
    """Upserts one row per site and timestamp, taking all columns from the latest valid payload for that key.

    Invalid payloads are routed to ``rejected``.
    """

    streams = ("payloads",)

    def __init__(
        self, spark: SparkSession, folder: str, sites: DataFrame, grain: str = "month"
    ):
        super().__init__(spark, folder, grain)
        self._sites = sites
        self._weather = self.log(
            "weather", _SITE_HOURS_SCHEMA, _deduplicate_site_hours, TIME
        )
        self.rejected = self.log(
            "rejected",
            schemas.quarantine_schema(schemas.WEATHER_PAYLOADS),
            keep_all,
            None,
        )

    def absorb(self, batch_dfs: Mapping[str, DataFrame], label: str) -> None:
        with cached(
            weather.parse_payloads(batch_dfs["payloads"], self._sites)
        ) as parsed_df:
            self.rejected.add(weather.get_rejected_payloads(parsed_df), label)
            self._weather.add(weather.explode_site_hours(parsed_df), label)

    def result(self) -> DataFrame:
        return self._weather.read().drop("hour_index")


def _deduplicate_site_hours(rows: DataFrame) -> DataFrame:
    latest_record = F.max(F.struct("payload_id", "hour_index", ZONE, *WEATHER_MEASURES))
    return (
        rows.groupBy("loc", TIME)
        .agg(latest_record.alias("last"))
        .select("loc", TIME, "last.*")
    )


class MarketIngestStream(StreamJob):
    """Maintains one table per dataset with the latest value for each zone, series and timestamp.

    A series is ``total_load``, a technology or a destination zone. Invalid records are routed to ``rejected``.
    """

    streams = ("feed",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        neighbors: DataFrame,
        grain: str = "month",
    ):
        super().__init__(spark, folder, grain)
        self._routes = {
            "load": (market.load_records, F.lit("total_load")),
            "generation": (market.generation_records, F.col("technology")),
            "capacity": (market.capacity_records, F.col("technology")),
            "flow": (
                partial(market.flow_records, neighbors=neighbors),
                F.col("to_zone"),
            ),
        }
        self._tables = {
            name: LatestValueState(self, name, _SERIES_KEY_SCHEMA, ["mw"], "record_id")
            for name in self._routes
        }
        self.rejected = self.log(
            "rejected", schemas.quarantine_schema(schemas.MARKET_FEED), keep_all, None
        )

    def absorb(self, batch_dfs: Mapping[str, DataFrame], label: str) -> None:
        valid_df = market.filter_valid_records(batch_dfs["feed"])
        upserts = [
            partial(
                self._tables[dataset].add,
                select_records(valid_df).withColumn("series", series_col),
                label,
            )
            for dataset, (select_records, series_col) in self._routes.items()
        ]
        write_rejected = partial(
            self.rejected.add, market.get_rejected_records(batch_dfs["feed"]), label
        )
        run_in_parallel(self.spark, [*upserts, write_rejected])

    def result(self) -> DataFrame:
        return union_by_name(
            table.read().select(F.lit(name).alias("dataset"), "*")
            for name, table in self._tables.items()
        )
