"""Relations derived from a source. Period filters are applied to the raw readings for predicate pushdown."""

from pyspark.sql import DataFrame

from zonewatt.columns import (
    FEATURES,
    GENERATION,
    HOUR,
    TARGETS,
    WEATHER_MEANS,
    ZONE_HOUR,
)
from zonewatt.operators import grid
from zonewatt.operators.capacity import to_capacity_factors
from zonewatt.operators.features import (
    build_features_and_targets,
    with_calendar_features,
    with_split,
)
from zonewatt.operators.keyed import join_on_zone_hour
from zonewatt.periods import Period, Splits, as_window
from zonewatt.sources.inputs import Source, replace_nan_with_null

# Maps each relation name to its operator and input tables.
HOURLY_RELATIONS = {
    "generation": (grid.hourly_generation, ["generation"]),
    "weather_generation": (grid.weather_generation, ["weather", "generation"]),
    "forecast_features": (
        grid.forecast_features,
        ["weather", "load", "generation", "flows"],
    ),
}


def get_hourly_relation(
    source: Source, name: str, period: Period | None = None
) -> DataFrame:
    """Return the named relation from ``HOURLY_RELATIONS``, falling back to a table or view in the session catalog.

    All relations contain generation in MW per zone and hour; they differ in which other inputs each hour requires.
    """
    if name not in HOURLY_RELATIONS:
        if not source.spark.catalog.tableExists(name):
            raise ValueError(
                f"the relation must be a table, a view or one of {list(HOURLY_RELATIONS)}, not {name!r}"
            )
        hourly_df = replace_nan_with_null(source.spark.table(name))
        return (
            hourly_df
            if period is None
            else hourly_df.filter(as_window(period).contains(HOUR))
        )
    operator, tables = HOURLY_RELATIONS[name]
    return operator(*(source.read(table, period) for table in tables))


def build_actuals(
    source: Source,
    period: Period | None = None,
    relation: str = "generation",
    snapshot_time_zone: str = "UTC",
) -> DataFrame:
    """Compute the four actual capacity factors for each zone-hour of a relation."""
    hourly_df = get_hourly_relation(source, relation, period)
    return to_capacity_factors(
        hourly_df, source.read("capacity"), snapshot_time_zone
    ).select(*ZONE_HOUR, *TARGETS)


def build_weather_features(source: Source, period: Period | None = None) -> DataFrame:
    """Build the twelve features for every zone-hour with weather data. Generation data is not required."""
    return with_calendar_features(
        grid.hourly_weather(source.read("weather", period))
    ).select(*ZONE_HOUR, *FEATURES)


def build_training_frame(
    source: Source,
    splits: Splits,
    relation: str = "weather_generation",
    snapshot_time_zone: str = "UTC",
) -> DataFrame:
    """Return the ``split``, features and targets for each zone-hour of a relation. Rows with nulls are kept."""
    hourly_df = get_hourly_relation(source, relation, splits.span)
    required_columns = [*ZONE_HOUR, *WEATHER_MEANS, *GENERATION]
    if missing_columns := [
        column for column in required_columns if column not in hourly_df.columns
    ]:
        raise ValueError(
            f"features cannot come from {relation!r}, which lacks {missing_columns}"
        )
    snapshots_df = source.read("capacity", splits.span.window(snapshot_time_zone))
    df = build_features_and_targets(
        hourly_df.select(*required_columns), snapshots_df, snapshot_time_zone
    )
    return with_split(df, splits).select(*ZONE_HOUR, "split", *FEATURES, *TARGETS)


def build_net_load_frame(source: Source, splits: Splits) -> DataFrame:
    """Return the ``split``, features, load, generation and net load for zone-hours present in all three inputs.

    Rows with nulls are kept.
    """
    weather_df, load_df, generation_df = (
        source.read(name, splits.span) for name in ("weather", "load", "generation")
    )
    return with_split(
        with_calendar_features(
            join_on_zone_hour(
                grid.net_load(load_df, generation_df), grid.hourly_weather(weather_df)
            )
        ),
        splits,
    )
