"""DuckDB SQL equivalents of the queries in ``zonewatt.queries.grid``."""

from zonewatt.columns import GENERATION, WEATHER_MEANS
from zonewatt.queries.shared_sql import (
    ON_THE_HOUR,
    RENEWABLES,
    WITH_SERIES,
    utc_to_cet,
    cet_midnight_to_utc,
    format_each,
)

_MEAN_GENERATION = f"""mean_generation AS (
    SELECT country_code, date_trunc('hour', time_stamp) AS hourly, {format_each("avg({0}) AS {0}", GENERATION)}
    FROM generation GROUP BY ALL)"""

HOURLY_LOAD = f"{WITH_SERIES} SELECT * FROM load_hours"

HOURLY_WEATHER = f"{WITH_SERIES} SELECT * FROM weather_hours"

HOURLY_FLOWS = f"{WITH_SERIES} SELECT country_code AS from_zone, hourly, outflow_mw, border_count FROM flow_hours"

NET_LOAD = f"""{WITH_SERIES}
SELECT country_code, hourly, avg_load_mw, {", ".join(GENERATION)}, net_load_mw FROM net_hours"""

RENEWABLE_SHARE = f"""{WITH_SERIES}
SELECT country_code, hourly, avg_load_mw, solar_generation, {RENEWABLES} AS renewable_total_mw,
       renewable_share_percent
FROM net_hours"""

GRID_BALANCE = f"{WITH_SERIES} SELECT country_code, hourly, avg_load_mw, net_balance FROM balance_hours"

BALANCE_WITH_IMPORTS = f"""{WITH_SERIES},
borders AS (
    SELECT * FROM flows WHERE {ON_THE_HOUR}
    QUALIFY row_number() OVER (PARTITION BY from_zone, to_zone, time_stamp ORDER BY data_id DESC) = 1),
sent AS (SELECT from_zone AS country_code, time_stamp AS hourly, sum(flow_mw) AS mw FROM borders GROUP BY ALL),
received AS (SELECT to_zone AS country_code, time_stamp AS hourly, sum(flow_mw) AS mw FROM borders GROUP BY ALL)
SELECT n.country_code, n.hourly, avg_load_mw,
       if(s.hourly IS NULL, 0, s.mw) AS outflow_mw, if(r.hourly IS NULL, 0, r.mw) AS inflow_mw,
       net_load_mw - outflow_mw + inflow_mw AS net_balance
FROM net_hours n LEFT JOIN sent s USING (country_code, hourly) LEFT JOIN received r USING (country_code, hourly)
WHERE s.hourly IS NOT NULL OR r.hourly IS NOT NULL"""

GRID_BALANCE_HOUR_MEAN = f"""{WITH_SERIES}, {_MEAN_GENERATION},
borders AS (
    SELECT from_zone, to_zone, date_trunc('hour', time_stamp) AS hourly, avg(flow_mw) AS flow_mw
    FROM flows GROUP BY ALL),
outflows AS (SELECT from_zone AS country_code, hourly, sum(flow_mw) AS outflow_mw FROM borders GROUP BY ALL)
SELECT country_code, hourly, avg_load_mw, {RENEWABLES} AS renewable_total_mw, outflow_mw,
       avg_load_mw - {RENEWABLES} - outflow_mw AS net_balance
FROM load_hours JOIN mean_generation USING (country_code, hourly) JOIN outflows USING (country_code, hourly)"""

WEATHER_GENERATION = f"{WITH_SERIES} SELECT * FROM weather_hours JOIN generation_hours USING (country_code, hourly)"

FORECAST_FEATURES = f"""{WITH_SERIES}
SELECT country_code, hourly, net_balance, {", ".join(WEATHER_MEANS + GENERATION)}, renewable_share_percent
FROM full_hours"""

DAILY_ENERGY = f"""{WITH_SERIES}, {_MEAN_GENERATION},
days AS (
    SELECT country_code, {utc_to_cet("hourly")}::DATE AS local_day, count(*) AS complete_hours,
           sum(avg_load_mw) AS load_mwh, sum(solar_generation) AS solar_mwh,
           sum(wind_generation_off) AS wind_off_mwh, sum(wind_generation_on) AS wind_on_mwh
    FROM load_hours JOIN mean_generation USING (country_code, hourly)
    WHERE avg_load_mw + {RENEWABLES} IS NOT NULL GROUP BY ALL)
SELECT country_code, local_day,
       date_diff('hour', {cet_midnight_to_utc("local_day")},
                 {cet_midnight_to_utc("local_day + 1")})::INT AS day_hours,
       complete_hours, load_mwh, solar_mwh, wind_off_mwh, wind_on_mwh,
       (solar_mwh + wind_off_mwh + wind_on_mwh) / nullif(load_mwh, 0) AS renewable_share
FROM days"""

VIEW_EXTENTS = f"""{WITH_SERIES},
view_rows AS (
    SELECT unnest(['net_load', 'v_renewable_share']) AS view_name, country_code, hourly FROM net_hours
    UNION ALL SELECT 'v_grid_balance', country_code, hourly FROM balance_hours
    UNION ALL SELECT 'v_weather_generation', country_code, hourly
              FROM weather_hours JOIN generation_hours USING (country_code, hourly)
    UNION ALL SELECT 'v_forecast_features', country_code, hourly FROM full_hours
    UNION ALL SELECT 'v_ledger_with_actuals', f.country_code, hourly
              FROM full_hours f JOIN ledger l ON l.country_code = f.country_code AND time_stamp = hourly)
SELECT view_name, country_code, count(*) AS row_count, min(hourly) AS first_hour, max(hourly) AS last_hour
FROM view_rows GROUP BY ALL"""
