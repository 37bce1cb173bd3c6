"""CTEs and SQL helpers shared by the DuckDB query modules.

Queries reference input tables by file name and return timezone-naive UTC timestamps.
"""

from collections.abc import Iterable

from zonewatt.columns import (
    AVERAGED_MEASURES,
    CAPACITIES,
    FEATURES,
    FORECASTS,
    GENERATION,
    QUANTILES,
    TARGETS,
    TECHNOLOGY_FACTORS,
    WEATHER_MEASURES,
)


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format ``template`` with each name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def _clean_table_sql(
    table: str, measures: list[str], time_col: str = "time_stamp"
) -> str:
    # Avoid nullif: Parquet statistics exclude NaN, and DuckDB uses them to constant-fold NaN comparisons to false.
    nan_to_null = format_each("if(isnan({0}), NULL, {0}) AS {0}", measures)
    return f"SELECT * REPLACE (make_timestamp(epoch_us({time_col})) AS {time_col}, {nan_to_null}) FROM {table}"


def utc_to_cet(utc_expr: str) -> str:
    return f"timezone('CET', timezone('UTC', {utc_expr}))"


def cet_midnight_to_utc(date_expr: str) -> str:
    return f"timezone('UTC', timezone('CET', ({date_expr})::TIMESTAMP))"


RENEWABLES = f"({' + '.join(GENERATION)})"
ON_THE_HOUR = "time_stamp = date_trunc('hour', time_stamp)"
DATASET_SPLIT = """CASE WHEN year(hourly) BETWEEN 2020 AND 2022 THEN 'train'
                WHEN year(hourly) = 2023 THEN 'valid' WHEN year(hourly) = 2024 THEN 'test' END"""

_CYCLICAL_ANGLES = {
    "months": "2 * pi() * month(hourly) / 12",
    "day_of_year": "2 * pi() * dayofyear(hourly) / dayofyear(make_date(year(hourly), 12, 31))",
    "hour": "2 * pi() * hour(hourly) / 24",
}
CALENDAR = ", ".join(
    f"if(abs({trig_fn}({angle})) < 1e-12, 0, {trig_fn}({angle})) AS {name}_{trig_fn}"
    for name, angle in _CYCLICAL_ANGLES.items()
    for trig_fn in ("sin", "cos")
)

WITH_SERIES = f"""
WITH weather AS ({_clean_table_sql("weather_readings", WEATHER_MEASURES)}),
demand AS ({_clean_table_sql("load_readings", ["total_load"])}),
generation AS ({_clean_table_sql("generation_readings", GENERATION)}),
capacity AS ({_clean_table_sql("capacity_snapshots", CAPACITIES)}),
flows AS ({_clean_table_sql("flow_readings", ["flow_mw"])}),
ledger AS ({_clean_table_sql("forecast_ledger", FORECASTS + QUANTILES)}),
inbox AS ({_clean_table_sql("ledger_inbox", FORECASTS + QUANTILES)}),
saved AS ({_clean_table_sql("saved_predictions", ["alpha", *TARGETS], "hourly")}),
load_hours AS (
    SELECT country_code, date_trunc('hour', time_stamp) AS hourly,
           avg(total_load) AS avg_load_mw, count(total_load) AS reading_count
    FROM demand GROUP BY ALL),
weather_hours AS (
    SELECT country_code, date_trunc('hour', time_stamp) AS hourly, {format_each("avg({0}) AS avg_{0}", AVERAGED_MEASURES)}
    FROM weather GROUP BY ALL),
generation_hours AS (
    SELECT country_code, time_stamp AS hourly, {", ".join(GENERATION)} FROM generation WHERE {ON_THE_HOUR}
    QUALIFY row_number() OVER (PARTITION BY country_code, time_stamp ORDER BY data_id DESC) = 1),
flow_hours AS (
    SELECT from_zone AS country_code, time_stamp AS hourly,
           sum(flow_mw) AS outflow_mw, count(flow_mw) AS border_count
    FROM (SELECT * FROM flows WHERE {ON_THE_HOUR}
          QUALIFY row_number() OVER (PARTITION BY from_zone, to_zone, time_stamp ORDER BY data_id DESC) = 1)
    GROUP BY ALL),
net_hours AS (
    SELECT *, avg_load_mw - {RENEWABLES} AS net_load_mw,
           {RENEWABLES} / nullif(avg_load_mw, 0) AS renewable_share_percent
    FROM load_hours JOIN generation_hours USING (country_code, hourly)),
balance_hours AS (
    SELECT *, net_load_mw - outflow_mw AS net_balance FROM net_hours JOIN flow_hours USING (country_code, hourly)),
full_hours AS (SELECT * FROM balance_hours JOIN weather_hours USING (country_code, hourly)),
capacity_years AS (
    SELECT country_code, year(time_stamp) AS utc_year, {", ".join(CAPACITIES)} FROM capacity
    QUALIFY row_number() OVER (PARTITION BY country_code, year(time_stamp) ORDER BY data_id DESC) = 1),
factors AS (
    SELECT g.country_code, hourly, {", ".join(CAPACITIES)},
           {format_each("g.{0} / nullif({0}_capacity, 0) AS {0}", TECHNOLOGY_FACTORS)},
           ({format_each("if({0}_capacity <> 0, g.{0}, 0)", TECHNOLOGY_FACTORS, " + ")})
               / nullif({format_each("coalesce({0}_capacity, 0)", TECHNOLOGY_FACTORS, " + ")}, 0)
               AS renewable_total_capacity_factor
    FROM generation_hours g
    LEFT JOIN capacity_years c ON c.country_code = g.country_code AND c.utc_year = year(hourly)),
frame AS (
    SELECT country_code, hourly, {DATASET_SPLIT} AS split, {CALENDAR}, {", ".join(FEATURES[6:] + TARGETS)}
    FROM weather_hours JOIN factors USING (country_code, hourly) WHERE year(hourly) BETWEEN 2020 AND 2024),
examples AS (SELECT * FROM frame WHERE {format_each("{0} IS NOT NULL", FEATURES + TARGETS, " AND ")}),
last_saved AS (
    SELECT * FROM saved
    QUALIFY row_number() OVER (PARTITION BY model, country_code, hourly, alpha ORDER BY data_id DESC) = 1)
"""

TECHNOLOGY_COLUMNS = dict(zip(["Solar", "Wind Offshore", "Wind Onshore"], GENERATION))
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_OFFSET_TIMESTAMP_PATTERN = rf"\d\d\d\d-\d\d-\d\d {_HOUR_MINUTE_PATTERN}:[0-5]\d[+-]((0\d|1[0-7]):[0-5]\d|18:00)"
_UTC_MINUTE_PATTERN = rf"\d\d\d\d-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}"
_TECHNOLOGY_PIVOT = ", ".join(
    f"max(mw) FILTER (technology = '{t}') AS {c}" for t, c in TECHNOLOGY_COLUMNS.items()
)
_INLAND_ARRAY = "if(offshore, NULL, try_cast(document -> '$.hourly.{0}' AS DOUBLE[]))"

WITH_LANDED = f"""{WITH_SERIES},
feed AS (
    SELECT * REPLACE (if(isnan(mw), NULL, mw) AS mw),
           if(regexp_full_match(time_text, '{_OFFSET_TIMESTAMP_PATTERN}'),
              make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ))), NULL) AS time_stamp
    FROM market_feed),
records AS (
    SELECT *, CASE dataset WHEN 'load' THEN 'total_load' WHEN 'flow' THEN to_zone ELSE technology END AS series
    FROM feed
    WHERE country_code IS NOT NULL AND time_stamp IS NOT NULL AND (
        dataset = 'load'
        OR dataset = 'flow' AND EXISTS (
            FROM zone_neighbors n WHERE n.from_zone = feed.country_code AND n.to_zone = feed.to_zone)
        OR technology IN ({format_each("'{0}'", TECHNOLOGY_COLUMNS)})
            AND (dataset = 'capacity' OR dataset = 'generation' AND measure_type = 'Actual Aggregated'))),
last_records AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY dataset, country_code, series, time_stamp ORDER BY record_id DESC) = 1),
mixes AS (
    SELECT dataset, country_code, time_stamp, {_TECHNOLOGY_PIVOT}
    FROM last_records WHERE dataset IN ('generation', 'capacity') GROUP BY ALL),
documents AS (
    SELECT p.*, country_code, offshore, if(json_valid(response_json), response_json, NULL)::JSON AS document
    FROM weather_payloads p LEFT JOIN weather_sites USING (loc)),
timed_documents AS (
    SELECT *, [if(regexp_full_match(t, '{_UTC_MINUTE_PATTERN}'), try_strptime(t, '%Y-%m-%dT%H:%M'), NULL)
               FOR t IN json_extract_string(document, '$.hourly.time[*]')] AS times,
           [json_array_length(a) FOR a IN json_extract(document, '$.hourly.*') IF json_type(a) = 'ARRAY'] AS lengths
    FROM documents),
payloads AS (
    SELECT *, CASE WHEN country_code IS NULL THEN 'unknown_site'
                   WHEN document IS NULL THEN 'malformed_json'
                   WHEN json_type(document, '$.hourly.time') IS DISTINCT FROM 'ARRAY' THEN 'no_hourly'
                   WHEN list_count(times) < len(times) THEN 'bad_time'
                   WHEN list_min(lengths) < list_max(lengths) THEN 'uneven_arrays' END AS reason
    FROM timed_documents),
site_hours AS (
    SELECT payload_id, unnest(range(len(times)))::INT AS hour_index, country_code, loc, unnest(times) AS time_stamp,
           {format_each(f"unnest({_INLAND_ARRAY}) AS {{0}}", WEATHER_MEASURES[:6])},
           unnest(if(offshore, try_cast(document -> '$.hourly.wind_speed_10m' AS DOUBLE[]), NULL))
               AS wind_speed_10m_off
    FROM payloads WHERE reason IS NULL)
"""
