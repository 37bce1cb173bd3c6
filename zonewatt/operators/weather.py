"""Parse raw weather responses into one row per site and hour.

A response is a JSON document whose ``hourly`` field holds a ``time`` array and a parallel array per variable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.columns import INLAND_MEASURES, OFFSHORE_WIND, TIME, ZONE
from zonewatt.functions.documents import is_json
from zonewatt.functions.time import parse_utc_minute
from zonewatt.functions.values import with_pushdown_barrier, first_matching_label
from zonewatt.operators.keyed import join_dimension
from zonewatt.schemas import WEATHER_PAYLOADS
from zonewatt.session import ensure_min_partitions

# Use a map rather than a struct so that the length check also covers variables that are not ingested.
_HOURLY_ARRAYS_TYPE = "map<string, array<string>>"
RESPONSE_SCHEMA = f"hourly {_HOURLY_ARRAYS_TYPE}, mismatch string"


def _parse_hourly_arrays(body: Column) -> Column:
    parsed = F.from_json(
        body, RESPONSE_SCHEMA, {"columnNameOfCorruptRecord": "mismatch"}
    )
    # On a rare schema mismatch, fall back to the slower variant parser, which returns null for non-array fields.
    fallback = F.try_variant_get(
        F.try_parse_json(body), "$.hourly", _HOURLY_ARRAYS_TYPE
    )
    return F.when(parsed["mismatch"].isNull(), parsed["hourly"]).otherwise(fallback)


def parse_payloads(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Parse and validate each payload once, for use by both ``explode_site_hours`` and ``get_rejected_payloads``.

    ``reason`` is null for a valid payload. Otherwise it is the first of ``unknown_site``, ``malformed_json``,
    ``no_hourly``, ``bad_time`` and ``uneven_arrays`` that applies.
    """
    body = F.col("response_json")
    lengths = F.transform(F.map_values("arrays"), lambda array: F.array_size(array))
    reason = first_matching_label(
        {
            "unknown_site": F.col(ZONE).isNull(),
            "malformed_json": ~is_json(body),
            "no_hourly": F.col("times").isNull(),
            "bad_time": F.exists("times", lambda time: time.isNull()),
            "uneven_arrays": F.array_min(lengths) < F.array_max(lengths),
        }
    )
    return (
        join_dimension(
            ensure_min_partitions(payloads),
            sites.select("loc", ZONE, "offshore"),
            ["loc"],
            ["payload_id"],
        )
        .withColumn("arrays", with_pushdown_barrier(_parse_hourly_arrays(body)))
        .withColumn("times", F.transform(F.col("arrays")["time"], parse_utc_minute))
        .withColumn("reason", with_pushdown_barrier(reason))
    )


def get_rejected_payloads(parsed: DataFrame) -> DataFrame:
    """Return the payloads that failed validation, with their original columns and the rejection ``reason``."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        *WEATHER_PAYLOADS.names, "reason"
    )


def explode_site_hours(parsed: DataFrame) -> DataFrame:
    """Explode valid payloads into one row per array index (``hour_index``), with the weather table's columns.

    Inland sites populate six measures. Offshore sites populate only offshore wind, from their ``wind_speed_10m``.
    Missing variables become null. Repeated deliveries of a site and hour are not deduplicated.
    """
    is_offshore = F.col("offshore")

    def parse_measure(name: str) -> Column:
        return F.nanvl(F.col("hour")[name].try_cast("double"), F.lit(None))

    # arrays_zip pads an empty array with nulls, whereas a null array would drop the whole payload.
    arrays = (
        F.coalesce(F.col("arrays")[name], F.array()).alias(name)
        for name in INLAND_MEASURES
    )
    hours = F.posexplode(F.arrays_zip("times", *INLAND_MEASURES)).alias(
        "hour_index", "hour"
    )
    return (
        parsed.filter(F.col("reason").isNull())
        .select("payload_id", ZONE, "loc", is_offshore, "times", *arrays)
        .select("payload_id", ZONE, "loc", is_offshore, hours)
        .select(
            "payload_id",
            "hour_index",
            ZONE,
            "loc",
            F.col("hour.times").alias(TIME),
            *(
                F.when(~is_offshore, parse_measure(name)).alias(name)
                for name in INLAND_MEASURES
            ),
            F.when(is_offshore, parse_measure("wind_speed_10m")).alias(OFFSHORE_WIND),
        )
    )
