"""Finalized hourly load for consumers that cannot handle revisions, such as billing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt import schemas
from zonewatt.columns import HOUR, TIME, ZONE, ZONE_HOUR
from zonewatt.functions.time import add_hours
from zonewatt.functions.values import stack_rows
from zonewatt.operators.grid import with_hour
from zonewatt.operators.keyed import salted_left_join
from zonewatt.operators.ordered import with_preceding_min, time_block
from zonewatt.schemas import LONG, required
from zonewatt.session import run_in_parallel, materialize
from zonewatt.sources.change_log import keep_all
from zonewatt.sources.table import Table
from zonewatt.streaming.job import ARRIVED_AT, StreamJob

_CLOSED_HOURS_SCHEMA = schemas.schema(
    schemas.hourly_schema("avg_load_mw"), required(LONG, "reading_count")
)
_OPEN_HOURS_SCHEMA = schemas.schema(
    schemas.hourly_schema("load_sum"), required(LONG, "reading_count")
)
# Sentinel id for readings from earlier micro-batches.
_MIN_LONG = -(2**63)
# How far event time may lead arrival time. Clock skew and time zone offsets cannot explain a larger gap.
_MAX_LEAD_HOURS = 24
_FINISHED = "finished"


class ClosedHourStream(StreamJob):
    """Emits the mean load for each zone-hour exactly once, and routes readings that arrive afterwards to ``late``.

    An hour closes when its zone delivers a reading with an event time at least ``wait_hours`` after the hour ends.
    Watermarks are tracked per zone, because Spark's global watermark would let the fastest zone close every other
    zone's hours, and it drops late rows silently. Within a micro-batch, readings are treated as arriving in
    ``data_id`` order, so for a stream in that order the result does not depend on batch boundaries. The only
    state is the few open hours per zone.

    A reading whose event time is more than a day after its arrival time is routed to ``implausible``, because it
    would advance the zone's watermark and close hours prematurely.
    """

    streams = ("load",)

    def __init__(self, spark: SparkSession, folder: str, wait_hours: int = 2):
        if wait_hours < 0:
            raise ValueError("the wait cannot be negative")
        super().__init__(spark, folder, grain="year")
        self._wait_hours = wait_hours
        self._open = Table(spark, f"{self.folder}/open_hours", _OPEN_HOURS_SCHEMA)
        self._closed = self.log("closed_hours", _CLOSED_HOURS_SCHEMA, keep_all)
        self.late = self.log("late_readings", schemas.LOAD, keep_all, TIME)
        self.implausible = self.log(
            "implausible_readings", schemas.LOAD, keep_all, None
        )

    def finish(self) -> None:
        """Close all open hours once the feed has ended. Any subsequent readings are treated as late."""
        if _FINISHED not in self._open.labels():
            open_hours = self._open.read()
            self._closed.add(
                open_hours.withColumn(
                    "avg_load_mw", F.try_divide("load_sum", "reading_count")
                ),
                _FINISHED,
            )
            self._open.replace(open_hours.limit(0), _FINISHED)

    def absorb(self, batch_dfs: Mapping[str, DataFrame], label: str) -> None:
        if _FINISHED in self._open.labels():
            self.late.add(batch_dfs["load"], label)
            return
        is_future_dated = F.col(TIME) > add_hours(ARRIVED_AT, _MAX_LEAD_HOURS)
        readings = with_hour(batch_dfs["load"].filter(~is_future_dated))
        open_hours = self._open.read()
        reading_ids = readings.select(*ZONE_HOUR, "data_id").union(
            open_hours.select(*ZONE_HOUR, F.lit(_MIN_LONG))
        )
        cutoffs = materialize(self._closings(reading_ids))

        hours_with_late_data = cutoffs.filter(
            F.col("last_id") > F.col("closed_at")
        ).select(*ZONE_HOUR, "closed_at")
        joined_df = salted_left_join(
            readings, hours_with_late_data, ZONE_HOUR, ["data_id"]
        )
        is_late = F.coalesce(F.col("data_id") > F.col("closed_at"), F.lit(False))
        on_time_df = joined_df.filter(~is_late).select(
            *ZONE_HOUR, "total_load", F.isnotnull("total_load").cast("long")
        )
        hourly_load = materialize(
            open_hours.union(on_time_df)
            .groupBy(*ZONE_HOUR)
            .agg(
                F.sum("load_sum").alias("load_sum"),
                F.sum("reading_count").alias("reading_count"),
            )
            .join(cutoffs, ZONE_HOUR)
            .withColumn("avg_load_mw", F.try_divide("load_sum", "reading_count"))
        )
        writes = [
            lambda: self.implausible.add(
                batch_dfs["load"].filter(is_future_dated), label
            ),
            lambda: self.late.add(joined_df.filter(is_late), label),
            lambda: self._closed.add(
                hourly_load.filter(F.col("closed_at").isNotNull()), label
            ),
        ]
        run_in_parallel(self.spark, writes)
        # Commit the open hours last, so that a batch replayed after a partial failure sees the same state.
        self._open.replace(hourly_load.filter(F.col("closed_at").isNull()), label)

    def _closings(self, reading_ids: DataFrame) -> DataFrame:
        """Return each zone-hour's highest id (``last_id``) and the id that closes it (``closed_at``, null if open)."""
        # A reading closes every hour before its watermark, which is its own hour minus wait_hours.
        data_id, null = F.col("data_id"), F.lit(None)
        roles = {
            "own hour": {HOUR: F.col(HOUR), "member": data_id, "closer": null},
            "horizon": {
                HOUR: add_hours(HOUR, -self._wait_hours),
                "member": null,
                "closer": data_id,
            },
        }
        id_bounds = (
            reading_ids.select(ZONE, stack_rows("role", roles))
            .groupBy(*ZONE_HOUR)
            .agg(F.max("member").alias("last_id"), F.min("closer").alias("closer"))
        )
        cutoffs = with_preceding_min(
            id_bounds,
            [ZONE],
            [F.col(HOUR).desc()],
            -time_block(HOUR),
            {"closed_at": "closer"},
        )
        return cutoffs.filter(F.col("last_id").isNotNull()).drop("closer")

    def result(self) -> DataFrame:
        """Return the closed hours, with each hour's count of late readings in ``late_readings``."""
        late_counts = with_hour(self.late.read()).groupBy(*ZONE_HOUR).count()
        closed_hours = self._closed.read().join(late_counts, ZONE_HOUR, "left")
        return closed_hours.select(
            *_CLOSED_HOURS_SCHEMA.names, F.zeroifnull("count").alias("late_readings")
        )
