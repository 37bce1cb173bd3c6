"""DuckDB SQL for the expected results of ``zonewatt.queries.streams`` after all input is processed."""

from zonewatt.columns import AVERAGED_MEASURES, FORECASTS, QUANTILES, WEATHER_MEASURES
from zonewatt.queries.ledger_sql import WITH_ERRORS, WITH_SUBMISSIONS
from zonewatt.queries.shared_sql import WITH_LANDED, WITH_SERIES, format_each

LATEST_SITE_HOURS = f"""{WITH_LANDED}
SELECT loc, time_stamp, country_code, payload_id, {", ".join(WEATHER_MEASURES)} FROM site_hours
QUALIFY row_number() OVER (PARTITION BY loc, time_stamp ORDER BY payload_id DESC, hour_index DESC) = 1"""

LATEST_MARKET_VALUES = f"""{WITH_LANDED}
SELECT dataset, country_code, series, time_stamp, record_id, mw FROM last_records"""

HOURLY_WEATHER_WITH_COUNTS = f"""{WITH_SERIES}
SELECT country_code, date_trunc('hour', time_stamp) AS hourly, {format_each("avg({0}) AS avg_{0}", AVERAGED_MEASURES)},
       count(*) AS row_count
FROM weather GROUP BY ALL"""

BALANCE_WITH_OUTFLOW = f"""{WITH_SERIES}
SELECT country_code, hourly, avg_load_mw, outflow_mw, net_balance FROM balance_hours"""

CLOSED_HOURS = f"""{WITH_SERIES},
clocked AS (
    SELECT *, date_trunc('hour', time_stamp) AS hourly, hourly + INTERVAL 3 HOUR AS deadline,
           max(time_stamp) OVER (PARTITION BY country_code ORDER BY data_id) >= deadline AS late,
           max(time_stamp) OVER (PARTITION BY country_code) >= deadline AS closed
    FROM demand)
SELECT country_code, hourly, avg(total_load) FILTER (NOT late) AS avg_load_mw,
       count(total_load) FILTER (NOT late) AS reading_count, count(*) FILTER (late) AS late_readings
FROM clocked WHERE closed GROUP BY ALL HAVING NOT bool_and(late)"""

ACCEPTED_FORECASTS = f"""{WITH_SUBMISSIONS}
SELECT country_code, model, time_stamp, submission_id, {", ".join(FORECASTS + QUANTILES)}
FROM offers WHERE len(faults) = 0 AND NOT is_stored
QUALIFY row_number() OVER (PARTITION BY country_code, model, time_stamp ORDER BY submission_id) = 1"""

TECHNOLOGY_SCORES = f"""{WITH_ERRORS}
SELECT country_code, model, technology, count(*) AS hour_count, avg(error_mw) AS bias_mw,
       avg(abs(error_mw)) AS mae_mw, sqrt(avg(error_mw * error_mw)) AS rmse_mw
FROM technology_errors WHERE error_mw IS NOT NULL GROUP BY ALL"""
