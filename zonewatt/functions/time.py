"""Timestamp and date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKET_TIME_ZONE = "CET"

SECOND_MICROS = 1_000_000
HOUR_MICROS = 3600 * SECOND_MICROS
DAY_MICROS = 24 * HOUR_MICROS

_DATE = r"\A\d{4}-\d\d-\d\d"


def floor_time(instant: Column | str, step_micros: int) -> Column:
    """Round ``instant`` down to a multiple of ``step_micros`` since the Unix epoch."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step_micros)))


def hour_start(instant: Column | str) -> Column:
    return floor_time(instant, HOUR_MICROS)


def is_step_aligned(instant: Column | str, step_micros: int) -> Column:
    """Check whether ``instant`` falls on a step boundary, to the microsecond."""
    return F.unix_micros(instant) % step_micros == 0


def is_hour_aligned(instant: Column | str) -> Column:
    return is_step_aligned(instant, HOUR_MICROS)


def add_hours(instant: Column | str, hours: int) -> Column:
    return F.timestamp_micros(F.unix_micros(instant) + hours * HOUR_MICROS)


def steps_between(start: Column | str, end: Column | str, step_micros: int) -> Column:
    """Return the number of whole steps from ``start`` to ``end``."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(step_micros)
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    return steps_between(start, end, HOUR_MICROS)


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def utc_year(instant: Column | str) -> Column:
    return F.year(utc_date(instant))


def utc_hour(instant: Column | str) -> Column:
    return (F.pmod(F.unix_seconds(instant), F.lit(86_400)) / 3600).cast("int")


def local_date(instant: Column | str, time_zone: str = MARKET_TIME_ZONE) -> Column:
    return utc_date(F.from_utc_timestamp(instant, time_zone))


def local_midnight(day: Column | str, time_zone: str = MARKET_TIME_ZONE) -> Column:
    """Return the timestamp at which ``day`` starts in ``time_zone``, accounting for daylight saving time."""
    return F.to_utc_timestamp(
        F.timestamp_micros(F.unix_date(day).cast("long") * DAY_MICROS), time_zone
    )


def parse_date(text: Column) -> Column:
    """Parse a date like ``2024-03-31``. Return null for other formats and invalid dates."""
    return F.when(text.rlike(_DATE + r"\z"), text.try_cast("date"))


def parse_offset_time(text: Column) -> Column:
    """Parse a timestamp like ``2024-03-31 03:00:00+02:00``. Return null for other formats and invalid times."""
    return F.when(
        text.rlike(_DATE + r" \d\d:\d\d:\d\d[+-]\d\d:\d\d\z"),
        text.try_cast("timestamp"),
    )


def parse_utc_minute(text: Column) -> Column:
    """Parse a UTC timestamp like ``2024-03-31T02:00``. Return null for other formats and invalid times."""
    return F.when(
        text.rlike(_DATE + r"T\d\d:\d\d\z"),
        F.concat(text, F.lit(":00Z")).try_cast("timestamp"),
    )
