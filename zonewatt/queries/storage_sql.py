"""DuckDB SQL equivalents of the queries in ``zonewatt.queries.storage``."""

from zonewatt.columns import GENERATION, WEATHER_MEASURES
from zonewatt.queries.shared_sql import (
    RENEWABLES,
    TECHNOLOGY_COLUMNS,
    WITH_LANDED,
    WITH_SERIES,
    format_each,
)

_LATEST_TECHNOLOGY_PIVOT = ", ".join(
    f"arg_max(mw, record_id) FILTER (technology = '{name}') AS {column}"
    for name, column in TECHNOLOGY_COLUMNS.items()
)

STORE_EXTENT = f"""{WITH_SERIES},
stored_rows AS (
    SELECT 'load' AS table_name, country_code, time_stamp FROM demand
    UNION ALL SELECT 'flows', from_zone, time_stamp FROM flows
    UNION ALL SELECT 'weather', country_code, time_stamp FROM weather
    UNION ALL SELECT 'generation', country_code, time_stamp FROM generation
    UNION ALL SELECT 'capacity', country_code, time_stamp FROM capacity
    UNION ALL SELECT 'ledger', country_code, time_stamp FROM ledger)
SELECT table_name, year(time_stamp)::INT AS utc_year, count(*) AS row_count,
       count(DISTINCT country_code) AS zone_count, min(time_stamp) AS first_time, max(time_stamp) AS last_time
FROM stored_rows GROUP BY ALL"""

MISSING_LOAD = f"""{WITH_LANDED}
SELECT country_code, time_stamp, mw AS total_load
FROM last_records ANTI JOIN demand USING (country_code, time_stamp) WHERE dataset = 'load'"""

MERGED_GENERATION = f"""{WITH_LANDED},
kept AS (
    SELECT * FROM generation
    QUALIFY row_number() OVER (PARTITION BY country_code, time_stamp ORDER BY data_id DESC) = 1),
changes AS (
    SELECT country_code, time_stamp, true AS changed, {_LATEST_TECHNOLOGY_PIVOT}
    FROM records WHERE dataset = 'generation' AND mw IS NOT NULL GROUP BY ALL)
SELECT country_code, time_stamp, {format_each("coalesce(changes.{0}, kept.{0}) AS {0}", GENERATION)},
       CASE WHEN changed IS NULL THEN 'kept' WHEN data_id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
FROM kept FULL JOIN changes USING (country_code, time_stamp)"""

REFRESHED_NET_LOAD = f"""{WITH_LANDED},
all_load AS (
    SELECT country_code, time_stamp, total_load, false AS late FROM demand
    UNION ALL SELECT country_code, time_stamp, mw, true FROM records WHERE dataset = 'load'),
affected AS (
    SELECT country_code, date_trunc('hour', time_stamp) AS hourly, avg(total_load) AS avg_load_mw,
           if(bool_and(late), 'inserted', 'updated') AS merge_action
    FROM all_load GROUP BY ALL HAVING bool_or(late))
SELECT country_code, hourly, avg_load_mw, avg_load_mw - {RENEWABLES} AS net_load_mw, merge_action
FROM affected JOIN generation_hours USING (country_code, hourly)"""

COMPACTED_WEATHER = f"""{WITH_SERIES}
SELECT country_code, loc, time_stamp, data_id, {", ".join(WEATHER_MEASURES)}, count(*) OVER copies AS version_count
FROM weather WINDOW copies AS (PARTITION BY country_code, loc, time_stamp)
QUALIFY data_id = max(data_id) OVER copies"""

LOAD_CONTROL_TOTALS = f"""{WITH_SERIES}
SELECT country_code, year(time_stamp)::INT AS utc_year, count(*) AS row_count, count(total_load) AS value_count,
       sum(total_load) AS load_sum, min(time_stamp) AS first_time, max(time_stamp) AS last_time
FROM demand WHERE year(time_stamp) BETWEEN 2021 AND 2023 GROUP BY ALL"""

RESAVED_PREDICTIONS = """
SELECT * REPLACE (make_timestamp(epoch_us(hourly)) AS hourly) FROM saved_predictions
WHERE model <> 'cedar' OR alpha IS NULL
   OR NOT EXISTS (FROM saved_predictions WHERE model = 'cedar' AND alpha IS NULL)"""

PREDICTION_COVERAGE = f"""{WITH_SERIES}
SELECT model, count(*) AS row_count, count(*) FILTER (alpha IS NULL) AS point_rows,
       count(DISTINCT country_code) AS zone_count, count(DISTINCT (country_code, hourly)) AS zone_hours,
       coalesce(list(DISTINCT alpha ORDER BY alpha) FILTER (alpha IS NOT NULL), []) AS levels,
       min(hourly) AS first_hour, max(hourly) AS last_hour
FROM saved GROUP BY ALL"""
