"""Cyclical encoding of calendar features, so that 23:00 is adjacent to 00:00 and December to January."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonewatt.functions.time import utc_date, utc_hour

_FLOAT_EPSILON = 1e-12


def encode_cyclical(
    name: str, position: Column, period: Column | int
) -> dict[str, Column]:
    """Encode a position within a period as ``<name>_sin`` and ``<name>_cos``. The period may vary by row.

    Near-zero values at multiples of a quarter period are set to exactly zero. Otherwise standardization could
    amplify their floating-point noise into a spurious feature.
    """
    angle = math.tau * position / period
    components = {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}
    return {
        column: F.when(F.abs(value) < _FLOAT_EPSILON, 0.0).otherwise(value)
        for column, value in components.items()
    }


def encode_calendar_features(instant: Column | str) -> dict[str, Column]:
    """Return sine and cosine features for the UTC month, day of year and hour. Leap years use a 366-day period."""
    day = utc_date(instant)
    days_in_year = F.dayofyear(F.make_date(F.year(day), F.lit(12), F.lit(31)))
    return {
        **encode_cyclical("months", F.month(day), 12),
        **encode_cyclical("day_of_year", F.dayofyear(day), days_in_year),
        **encode_cyclical("hour", utc_hour(instant), 24),
    }
