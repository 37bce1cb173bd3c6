"""The grid relations as named views for SQL users.

The views mirror the relations in ``zonewatt.operators.grid``, and tests verify that the results match. When the
source is a store, range filters on ``hourly`` are pushed down to the scans of all four series.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatt.columns import (
    AVERAGED_MEASURES,
    FORECASTS,
    GENERATION,
    HOUR,
    QUANTILES,
    WEATHER_MEANS,
    ZONE,
)
from zonewatt.functions.time import utc_year
from zonewatt.functions.values import quote_identifier
from zonewatt.operators.keyed import union_by_name
from zonewatt.session import run_in_parallel
from zonewatt.sources.catalog import MICROS_PAST_HOUR
from zonewatt.sources.inputs import Inputs
from zonewatt.sources.store import Store


def _format_sql_list(template: str, names: list[str]) -> str:
    return ", ".join(template.format(name) for name in names)


_TABLES = ("weather", "load", "generation", "flows", "ledger")
_RENEWABLES_SQL = f"({' + '.join(GENERATION)})"

# Table names in braces are placeholders that publish_views replaces with the source relations.
_LOAD_SQL = f"""(
    SELECT country_code, hourly, avg(total_load) AS avg_load_mw FROM {{load}} GROUP BY ALL)"""
_WEATHER_SQL = f"""(
    SELECT country_code, hourly, {_format_sql_list("avg({0}) AS avg_{0}", AVERAGED_MEASURES)}
    FROM {{weather}} GROUP BY ALL)"""
_GENERATION_SQL = f"""(
    SELECT country_code, time_stamp AS hourly, {_format_sql_list("max_by({0}, data_id) AS {0}", GENERATION)}
    FROM {{generation}} WHERE {MICROS_PAST_HOUR} = 0 GROUP BY ALL)"""
_OUTFLOW_SQL = f"""(
    SELECT from_zone AS country_code, time_stamp AS hourly, sum(flow_mw) AS outflow_mw
    FROM (SELECT from_zone, to_zone, time_stamp, max_by(flow_mw, data_id) AS flow_mw
          FROM {{flows}} WHERE {MICROS_PAST_HOUR} = 0 GROUP BY ALL)
    GROUP BY ALL)"""
_DEMAND_SQL = f"""(
    SELECT *, {_RENEWABLES_SQL} AS renewable_total_mw, avg_load_mw - {_RENEWABLES_SQL} AS net_load_mw,
           try_divide({_RENEWABLES_SQL}, avg_load_mw) AS renewable_share_percent
    FROM {_LOAD_SQL} JOIN {_GENERATION_SQL} USING (country_code, hourly))"""
_BALANCE_SQL = f"""(
    SELECT *, net_load_mw - outflow_mw AS net_balance FROM {_DEMAND_SQL} JOIN {_OUTFLOW_SQL} USING (country_code, hourly))"""
_FEATURES_SQL = f"""(
    SELECT country_code, hourly, net_balance, {", ".join(WEATHER_MEANS + GENERATION)}, renewable_share_percent
    FROM {_BALANCE_SQL} JOIN {_WEATHER_SQL} USING (country_code, hourly))"""

VIEWS = {
    "net_load": f"SELECT country_code, hourly, avg_load_mw, {', '.join(GENERATION)}, net_load_mw FROM {_DEMAND_SQL}",
    "v_renewable_share": f"""
        SELECT country_code, hourly, avg_load_mw, solar_generation, renewable_total_mw, renewable_share_percent
        FROM {_DEMAND_SQL}""",
    "v_grid_balance": f"SELECT country_code, hourly, avg_load_mw, net_balance FROM {_BALANCE_SQL}",
    "v_weather_generation": f"SELECT * FROM {_WEATHER_SQL} JOIN {_GENERATION_SQL} USING (country_code, hourly)",
    "v_forecast_features": f"SELECT * FROM {_FEATURES_SQL}",
    "v_ledger_with_actuals": f"""
        SELECT country_code, hourly, model, net_balance, {_format_sql_list("{0} AS {0}_actual", GENERATION)},
               {", ".join(FORECASTS)}, {_format_sql_list("{0} - {0}_pred AS {0}_error", GENERATION)}, {", ".join(QUANTILES)}
        FROM (SELECT * EXCEPT (hourly), time_stamp AS hourly FROM {{ledger}})
        JOIN {_FEATURES_SQL} USING (country_code, hourly)""",
}


def publish_views(source: Inputs | Store, database: str | None = None) -> None:
    """Create or replace the six views in ``database``, which defaults to the session's current database.

    The views are visible to every session that shares the catalog. Tables not yet in the store are treated as empty.
    """
    spark, database = source.spark, quote_identifier(
        database or source.spark.catalog.currentDatabase()
    )
    tables = dict(
        zip(
            _TABLES,
            run_in_parallel(spark, [partial(source.view, name) for name in _TABLES]),
        )
    )
    statements = (
        f"CREATE OR REPLACE VIEW {database}.{name} AS {sql.format(**tables)}"
        for name, sql in VIEWS.items()
    )
    run_in_parallel(spark, [partial(spark.sql, statement) for statement in statements])


def summarize_views(spark: SparkSession) -> DataFrame:
    """Return the row count and the first and last hour for each published view and zone."""
    view_dfs = run_in_parallel(spark, [partial(spark.table, name) for name in VIEWS])
    union_df = union_by_name(
        df.select(F.lit(name).alias("view_name"), ZONE, HOUR)
        for name, df in zip(VIEWS, view_dfs)
    )
    return union_df.groupBy("view_name", ZONE).agg(
        F.count("*").alias("row_count"),
        F.min(HOUR).alias("first_hour"),
        F.max(HOUR).alias("last_hour"),
    )


def summarize_yearly_conditions(spark: SparkSession) -> DataFrame:
    """Aggregate ``v_forecast_features`` to hour count, mean wind speed and mean renewable share per zone and UTC year.

    The view is read by name, so any session that shares the catalog can run this without knowing the storage location.
    """
    by_zone_year = spark.table("v_forecast_features").groupBy(
        ZONE, utc_year(HOUR).alias("utc_year")
    )
    return by_zone_year.agg(
        F.count("*").alias("hour_count"),
        F.avg("avg_wind_speed_10m").alias("mean_wind_speed"),
        F.avg("renewable_share_percent").alias("mean_renewable_share"),
    )
