"""Keep stored tables up to date with redelivered, revised and late-arriving data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt import schemas
from zonewatt.columns import GENERATION, HOUR, TIME, WEATHER_MEASURES, ZONE, ZONE_HOUR
from zonewatt.functions.values import first_matching_label, row_hash
from zonewatt.operators import grid, market
from zonewatt.operators.keyed import aggregate_in_blocks, latest
from zonewatt.operators.ordered import time_block
from zonewatt.schemas import DOUBLE, LONG, STRING, TIMESTAMP, optional, required
from zonewatt.session import cached
from zonewatt.sources.change_log import ChangeLog, KeySet
from zonewatt.sources.layouts import TimePartitionLayout
from zonewatt.sources.store import Store
from zonewatt.sources.table import Table

_ZONE_TIME = [ZONE, TIME]
_NET_LOAD_COLUMNS = ["avg_load_mw", "net_load_mw"]
# Audit columns recording the action and delivery of the last merge that changed each row.
_MERGE_AUDIT_FIELDS = optional(STRING, "merge_action", "delivery")


def append_missing_load(feed: DataFrame, store: Store) -> DataFrame:
    """Append the feed's latest load reading for each zone and timestamp not yet stored; return the appended rows."""
    readings = market.load_series(market.filter_valid_records(feed))
    with cached(latest(readings, _ZONE_TIME, ["total_load"], "record_id")) as incoming:
        existing_keys = (
            store.read_around("load", incoming).select(*_ZONE_TIME).distinct()
        )
        store.append("load", incoming.join(existing_keys, _ZONE_TIME, "left_anti"))
    return store.table("load").read_last_batch()


def compacted_weather_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        schemas.schema(schemas.WEATHER, optional(LONG, "version_count")),
        TimePartitionLayout(TIME),
    )


def compact_weather(weather: DataFrame, target: Table) -> None:
    """Overwrite ``target`` with the latest row and the version count for each zone, site and timestamp.

    The target may be the table that ``weather`` is read from. Its previous version stays readable throughout.
    """
    block_keys = [ZONE, "loc", "block"]

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest(
            df,
            [*block_keys, TIME],
            WEATHER_MEASURES,
            extra=[F.sum("version_count").alias("version_count")],
        )

    versions = weather.withColumns(
        {"block": time_block(TIME), "version_count": F.lit(1)}
    )
    versions = versions.select(
        *block_keys, "version_count", TIME, "data_id", *WEATHER_MEASURES
    )
    target.replace(
        aggregate_in_blocks(versions, block_keys, deduplicate), keep_labels=True
    )


def merged_generation_table(
    spark: SparkSession, path: str, grain: str = "month"
) -> Table:
    """Return the target table for ``upsert_generation``, with one row per zone and timestamp."""
    key_fields = schemas.schema(required(STRING, ZONE), required(TIMESTAMP, TIME))
    return Table(
        spark,
        path,
        schemas.schema(key_fields, optional(DOUBLE, *GENERATION), _MERGE_AUDIT_FIELDS),
        TimePartitionLayout(TIME, grain),
    )


def seed_generation(readings: DataFrame, target: Table) -> None:
    """Initialize a merged generation table with the latest revision of each reading, unless it already exists."""
    if not target.exists():
        target.replace(latest(readings, _ZONE_TIME, GENERATION))


def upsert_generation(feed: DataFrame, target: Table, delivery: str) -> DataFrame:
    """Upsert the feed's generation values into ``target`` and return the resulting table.

    Records with a null value are ignored, and technologies without an update keep their stored value.
    ``merge_action`` shows whether this ``delivery`` ``inserted``, ``updated`` or ``kept`` a row. Only affected
    partitions are rewritten. The merge always runs but is idempotent: a rerun gives the same table and result.
    """
    incoming = market.generation_series(
        market.filter_valid_records(feed.filter(F.col("mw").isNotNull()))
    )
    changes = incoming.select(*_ZONE_TIME, F.struct(*GENERATION).alias("change"))

    def apply_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
        merged_values = {
            name: F.coalesce(F.col("change")[name], name) for name in GENERATION
        }
        return _join_changes(existing, changes, _ZONE_TIME, delivery).withColumns(
            merged_values
        )

    target.merge(changes, apply_changes)
    action = F.when(F.col("delivery") == delivery, F.col("merge_action")).otherwise(
        "kept"
    )
    return target.read().select(*_ZONE_TIME, *GENERATION, action.alias("merge_action"))


def net_load_table(spark: SparkSession, path: str, grain: str = "year") -> ChangeLog:
    """Return the hourly net load table maintained by ``refresh_net_load``."""
    schema = schemas.schema(
        schemas.hourly_schema(*_NET_LOAD_COLUMNS),
        _MERGE_AUDIT_FIELDS,
        required(LONG, "revision"),
    )
    deduplicate = partial(
        latest,
        keys=ZONE_HOUR,
        values=[*_NET_LOAD_COLUMNS, *_MERGE_AUDIT_FIELDS.names],
        order="revision",
    )
    return ChangeLog(spark, path, schema, deduplicate, TimePartitionLayout(HOUR, grain))


def refresh_net_load(
    feed: DataFrame, store: Store, target: ChangeLog, delivery: str
) -> DataFrame:
    """Append the feed's load records to the store, then recompute and write only the affected zone-hours.

    The target is built first if it does not exist, and the result matches a full rebuild. Records already stored
    with the same id and content are skipped. Returns the rows that were ``inserted`` or ``updated``.
    """

    def write_revision(df: DataFrame) -> None:
        target.add(df.withColumn("revision", F.lit(target.next_run())))

    if not target.runs():
        write_revision(grid.net_load(store.read("load"), store.read("generation")))
    with cached(market.load_series(market.filter_valid_records(feed))) as incoming:
        affected_hours = grid.with_hour(incoming).select(*ZONE_HOUR).distinct()
        keys = KeySet(affected_hours, target.layout.partitions_of(affected_hours))
        years = store.table("load").partitions_of(incoming)

        def read_affected_rows(name: str) -> DataFrame:
            df = grid.with_hour(store.table(name).read_partitions(years))
            return df.join(affected_hours, ZONE_HOUR, "left_semi").drop(HOUR)

        content_hash = row_hash(incoming.columns).alias("content")
        existing = (
            read_affected_rows("load")
            .dropna(subset="record_id")
            .select("record_id", content_hash)
        )
        store.append(
            "load",
            incoming.select("*", content_hash).join(
                existing, existing.columns, "left_anti"
            ),
        )
        recomputed = grid.net_load(
            read_affected_rows("load"), read_affected_rows("generation")
        )
        changes = recomputed.select(
            *ZONE_HOUR, F.struct(*_NET_LOAD_COLUMNS).alias("change")
        )
        merged = _join_changes(target.read(keys), changes, ZONE_HOUR, delivery)
        write_revision(
            merged.select(*ZONE_HOUR, "change.*", *_MERGE_AUDIT_FIELDS.names)
        )
    return target.read(keys).select(*ZONE_HOUR, *_NET_LOAD_COLUMNS, "merge_action")


def _join_changes(
    existing: DataFrame, changes: DataFrame, keys: list[str], delivery: str
) -> DataFrame:
    """Full outer join existing rows to their ``change`` structs on ``keys`` and update the audit columns."""
    # Rows last changed by this delivery keep their audit values, so a rerun reports the same actions as the first run.
    is_changed = F.col("change").isNotNull() & ~F.col("delivery").eqNullSafe(delivery)
    action = first_matching_label(
        {"updated": is_changed & F.col("existed"), "inserted": is_changed}
    )
    audit_columns = {
        "merge_action": F.coalesce(action, "merge_action"),
        "delivery": F.when(is_changed, delivery).otherwise(F.col("delivery")),
    }
    return (
        existing.withColumn("existed", F.lit(True))
        .join(changes, keys, "full")
        .withColumns(audit_columns)
    )
