"""DuckDB SQL equivalents of the queries in ``zonewatt.queries.audits``."""

from zonewatt.columns import GENERATION, WEATHER_MEASURES
from zonewatt.queries.shared_sql import CALENDAR, ON_THE_HOUR, WITH_SERIES, format_each

_WITH_READINGS = f"""{WITH_SERIES},
readings AS (
    SELECT 'weather' AS table_name, country_code, loc AS member, data_id, time_stamp,
           coalesce({", ".join(WEATHER_MEASURES)}) AS some_value FROM weather
    UNION ALL SELECT 'load', country_code, NULL, data_id, time_stamp, total_load FROM demand
    UNION ALL SELECT 'generation', country_code, NULL, data_id, time_stamp, coalesce({", ".join(GENERATION)})
              FROM generation
    UNION ALL SELECT 'flows', from_zone, to_zone, data_id, time_stamp, flow_mw FROM flows)"""

CAPACITY_YEAR_CONFLICTS = f"""{WITH_SERIES},
years AS (
    SELECT country_code, year(time_stamp)::INT AS utc_year, count(*) FILTER (is_snapshot) AS snapshot_count,
           count(*) FILTER (NOT is_snapshot) AS generation_rows
    FROM (SELECT country_code, time_stamp, true AS is_snapshot FROM capacity
          UNION ALL SELECT country_code, time_stamp, false FROM generation)
    GROUP BY ALL)
SELECT country_code, utc_year, if(snapshot_count = 0, 'missing', 'repeated') AS problem,
       snapshot_count, generation_rows
FROM years WHERE snapshot_count <> 1"""

SERIES_CADENCE = f"""{_WITH_READINGS},
marked AS (
    SELECT *, time_stamp < max(time_stamp) OVER (series ORDER BY data_id) AS late,
           epoch_us(time_stamp) - lag(epoch_us(time_stamp)) OVER (series ORDER BY time_stamp) AS distance
    FROM readings WINDOW series AS (PARTITION BY table_name, country_code, member)),
steps AS (
    SELECT table_name, country_code, distance // 1000000 AS usual_step_seconds, count(*) AS seen
    FROM marked WHERE distance > 0 GROUP BY ALL),
usual AS (
    SELECT * EXCLUDE (seen) FROM steps
    QUALIFY row_number() OVER (PARTITION BY table_name, country_code ORDER BY seen DESC, usual_step_seconds) = 1),
counted AS (
    SELECT table_name, country_code, count(*) FILTER (distance IS NULL) AS series_count, count(*) AS row_count,
           count(*) FILTER (distance = 0) AS repeated_rows, count(*) FILTER (late) AS late_rows,
           count(*) FILTER (epoch_us(time_stamp) % 900000000 <> 0) AS off_grid_rows
    FROM marked GROUP BY ALL)
SELECT * FROM counted LEFT JOIN usual USING (table_name, country_code)"""

SERIES_GAPS = f"""{_WITH_READINGS},
covered AS (
    SELECT DISTINCT table_name, country_code, date_trunc('hour', time_stamp) AS hourly
    FROM readings WHERE some_value IS NOT NULL)
SELECT table_name, country_code, hourly + INTERVAL 1 HOUR AS gap_start,
       lead(hourly) OVER (PARTITION BY table_name, country_code ORDER BY hourly) AS gap_end,
       date_diff('hour', gap_start, gap_end) AS missing_hours
FROM covered QUALIFY missing_hours > 0"""

FEATURE_JOIN_LOSSES = f"""{_WITH_READINGS},
flagged AS (
    SELECT country_code, date_trunc('hour', time_stamp) AS hourly,
           bool_or(table_name = 'weather') AS has_weather, bool_or(table_name = 'load') AS has_load,
           bool_or(table_name = 'generation' AND {ON_THE_HOUR}) AS has_generation,
           bool_or(table_name = 'flows' AND {ON_THE_HOUR}) AS has_flows
    FROM readings GROUP BY ALL)
SELECT country_code, year(hourly)::INT AS utc_year, has_weather, has_load, has_generation, has_flows,
       count(*) AS hour_count
FROM flagged GROUP BY ALL"""

CAPACITY_OVERRUNS = f"""{WITH_SERIES},
outputs AS (
    SELECT g.country_code, utc_year, hourly, unnest([{format_each("'{0}'", GENERATION)}]) AS technology,
           unnest([{", ".join(GENERATION)}]) AS mw, unnest([{format_each("{0}_capacity", GENERATION)}]) AS capacity_mw
    FROM generation_hours g JOIN capacity_years c ON c.country_code = g.country_code AND utc_year = year(hourly))
SELECT country_code, utc_year::INT AS utc_year, technology, capacity_mw, max(mw) AS peak_mw,
       count(mw) AS hour_count, count(*) FILTER (mw > capacity_mw) AS overrun_hours,
       min(hourly) FILTER (mw > capacity_mw) AS first_overrun
FROM outputs GROUP BY ALL HAVING overrun_hours > 0"""

_CIRCULAR_MEAN_HOUR_SQL = (
    "(degrees(atan2(sum({0} * hour_sin), sum({0} * hour_cos))) / 15 + 24) % 24"
)

SOLAR_CLOCK_OFFSETS = f"""{WITH_SERIES},
centers AS (
    SELECT country_code, year(hourly)::INT AS utc_year, count(*) AS hour_count,
           {_CIRCULAR_MEAN_HOUR_SQL.format("avg_shortwave_radiation")} AS radiation_center,
           {_CIRCULAR_MEAN_HOUR_SQL.format("solar_generation")} AS solar_center
    FROM (SELECT *, {CALENDAR} FROM weather_hours JOIN generation_hours USING (country_code, hourly))
    WHERE avg_shortwave_radiation + solar_generation IS NOT NULL
    GROUP BY ALL HAVING sum(avg_shortwave_radiation) > 0 AND sum(solar_generation) > 0)
SELECT *, (solar_center - radiation_center + 36) % 24 - 12 AS offset_hours FROM centers"""
