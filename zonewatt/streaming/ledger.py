"""Streaming jobs that ingest submitted forecasts into the ledger and score them as actuals arrive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt import schemas
from zonewatt.columns import FORECASTS, HOUR, QUANTILES, TIME, ZONE, ZONE_HOUR
from zonewatt.functions.time import DAY_MICROS, add_hours, floor_time
from zonewatt.operators.grid import filter_on_the_hour
from zonewatt.operators.ledger import technology_errors
from zonewatt.operators.ledger_rules import validate_rows
from zonewatt.plans.publishing import refused_submissions
from zonewatt.schemas import DOUBLE, LONG, STRING, TIMESTAMP, optional, required
from zonewatt.session import run_in_parallel, materialize
from zonewatt.sources.change_log import KeySet
from zonewatt.sources.store import Store
from zonewatt.streaming.grid import create_latest_generation_state
from zonewatt.streaming.job import StreamJob
from zonewatt.streaming.state import DerivedTable, LatestValueState

_SCORE_KEY = [ZONE, "model", "technology"]
_DAILY_KEY_SCHEMA = schemas.schema(
    required(STRING, *_SCORE_KEY), required(TIMESTAMP, HOUR)
)
_ERROR_SUMS_SCHEMA = schemas.schema(
    required(LONG, "hour_count"), optional(DOUBLE, "signed", "absolute", "squared")
)
_SCORES_SCHEMA = schemas.schema(
    required(LONG, "hour_count"), optional(DOUBLE, "bias_mw", "mae_mw", "rmse_mw")
)
_FORECAST_KEY_SCHEMA = schemas.schema(
    required(STRING, ZONE, "model"), required(TIMESTAMP, HOUR)
)


class LedgerIngestStream(StreamJob):
    """Validates each submission individually and appends the first valid one per key to the store's ledger.

    Published forecasts are immutable, so files must arrive in ``submission_id`` order; order within a micro-batch
    does not matter. Rejected rows are written to the store's quarantine table.
    """

    streams = ("inbox",)

    def __init__(self, store: Store, folder: str):
        super().__init__(store.spark, folder)
        self._store = store

    def absorb(self, batch_dfs: Mapping[str, DataFrame], label: str) -> None:
        submissions = batch_dfs["inbox"]
        validated_df = materialize(
            validate_rows(submissions, self._store.read_around("ledger", submissions))
        )
        is_rejected = F.col("reason").isNotNull()
        # Write the ledger last: a replay after that commit would classify the batch's accepted rows as rejected.
        refused_submissions(self._store).append(validated_df.filter(is_rejected), label)
        self._store.append("ledger", validated_df.filter(~is_rejected), label)

    def result(self) -> DataFrame:
        """Return the ledger rows that originated from submissions."""
        submissions = (
            self._store.table("ledger")
            .read()
            .filter(F.col("submission_id").isNotNull())
        )
        return submissions.select(
            ZONE, "model", TIME, "submission_id", *FORECASTS, *QUANTILES
        )


class LedgerErrorStream(StreamJob):
    """Maintains running error metrics in MW per zone, model and technology.

    Forecasts and actuals may arrive in either order. Errors are pre-aggregated per UTC day. When a reading is
    revised, the sums for its zone and day are recomputed, replacing the previous reading's contribution. The zone's
    scores are then aggregated from the daily sums alone.
    """

    streams = ("ledger", "generation")

    def __init__(self, spark: SparkSession, folder: str, grain: str = "month"):
        super().__init__(spark, folder, grain)
        self._forecasts = LatestValueState(
            self, "forecasts", _FORECAST_KEY_SCHEMA, FORECASTS
        )
        self._generation = create_latest_generation_state(self)
        self._sums = DerivedTable(
            self, "error_sums", _DAILY_KEY_SCHEMA, _ERROR_SUMS_SCHEMA
        )
        self._scores = DerivedTable(
            self, "scores", required(STRING, *_SCORE_KEY), _SCORES_SCHEMA
        )

    def absorb(self, batch_dfs: Mapping[str, DataFrame], label: str) -> None:
        forecasts, actuals = (
            filter_on_the_hour(batch_dfs[name]) for name in self.streams
        )
        updates = [
            lambda: self._forecasts.add(forecasts, label),
            lambda: self._generation.add(actuals, label),
        ]
        run_in_parallel(self.spark, updates)
        affected_days = _truncate_to_day(
            forecasts.select(*ZONE_HOUR).union(actuals.select(*ZONE_HOUR))
        )
        self._sums.revise(affected_days, self._daily_sums, label)
        self._scores.revise(affected_days.select(ZONE), self._zone_scores, label)

    def _daily_sums(self, day_keys: KeySet | None) -> DataFrame:
        exploded_hours = F.explode(
            F.array(*(add_hours(HOUR, hour) for hour in range(24)))
        ).alias(HOUR)
        hour_keys = day_keys and KeySet(
            day_keys.rows.select(ZONE, exploded_hours), day_keys.partitions
        )
        error = F.col("error_mw")
        forecasts = self._forecasts.read(hour_keys).withColumnRenamed(HOUR, TIME)
        errors = technology_errors(forecasts, self._generation.read(hour_keys))
        # Include existing keys so that a day whose errors were all revised to null still overwrites its stale sums.
        existing_keys = self._sums.read(day_keys).select(*_DAILY_KEY_SCHEMA.names)
        return (
            _truncate_to_day(errors)
            .unionByName(existing_keys, allowMissingColumns=True)
            .groupBy(*_DAILY_KEY_SCHEMA.names)
            .agg(
                F.count(error).alias("hour_count"),
                F.sum(error).alias("signed"),
                F.sum(F.abs(error)).alias("absolute"),
                F.sum(error * error).alias("squared"),
            )
        )

    def _zone_scores(self, zone_keys: KeySet | None) -> DataFrame:
        bias, mae, mse = (
            F.try_divide(F.sum(name), F.sum("hour_count"))
            for name in _ERROR_SUMS_SCHEMA.names[1:]
        )
        metrics = [
            bias.alias("bias_mw"),
            mae.alias("mae_mw"),
            F.sqrt(mse).alias("rmse_mw"),
        ]
        return (
            self._sums.read(zone_keys)
            .groupBy(*_SCORE_KEY)
            .agg(F.sum("hour_count").alias("hour_count"), *metrics)
        )

    def result(self) -> DataFrame:
        return self._scores.read().filter(F.col("hour_count") > 0)


def _truncate_to_day(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.withColumn(HOUR, floor_time(HOUR, DAY_MICROS))
