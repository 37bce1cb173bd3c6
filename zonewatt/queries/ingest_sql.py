"""DuckDB SQL equivalents of the queries in ``zonewatt.queries.ingest``."""

from zonewatt.columns import GENERATION
from zonewatt.queries.shared_sql import (
    WITH_LANDED,
    utc_to_cet,
    cet_midnight_to_utc,
    format_each,
)


def _request_bound_sql(column: str) -> str:
    date_expr = rf"if(regexp_full_match({column}, '\d\d\d\d-\d\d-\d\d'), try_cast({column} AS DATE), NULL)"
    return cet_midnight_to_utc(date_expr)


LOAD_RECORDS = f"""{WITH_LANDED}
SELECT record_id, country_code, time_stamp, mw AS total_load FROM records WHERE dataset = 'load'"""

GENERATION_MIX = (
    f"{WITH_LANDED} SELECT * EXCLUDE (dataset) FROM mixes WHERE dataset = 'generation'"
)

CAPACITY_MIX = f"""{WITH_LANDED}
SELECT country_code, time_stamp, {format_each("{0} AS {0}_capacity", GENERATION)} FROM mixes WHERE dataset = 'capacity'"""

FLOW_RECORDS = f"""{WITH_LANDED}
SELECT record_id, time_stamp, country_code AS from_zone, to_zone, mw AS flow_mw
FROM records WHERE dataset = 'flow'"""

REQUEST_WINDOWS = f"""{WITH_LANDED},
bounded AS (
    SELECT *, {_request_bound_sql("start_date")} AS start_utc, {_request_bound_sql("end_date")} AS end_utc,
           coalesce(start_utc <= time_stamp AND time_stamp < end_utc, false) AS inside
    FROM feed WHERE country_code IS NOT NULL)
SELECT dataset, country_code, start_date, end_date, start_utc, end_utc,
       date_diff('hour', start_utc, end_utc) AS window_hours, count(*) AS record_count,
       count(*) FILTER (time_stamp IS NULL) AS unreadable_count, count(*) FILTER (inside) AS inside_count,
       count(time_stamp) FILTER (NOT inside) AS outside_count
FROM bounded GROUP BY ALL"""

MARKET_CONTROL_TOTALS = f"""{WITH_LANDED},
stored_values AS (
    SELECT if(dataset = 'flow', 'flows', dataset) AS table_name, country_code, time_stamp, record_id AS row_key, mw
    FROM records WHERE dataset IN ('load', 'flow')
    UNION ALL
    SELECT dataset, country_code, time_stamp, epoch_us(time_stamp), mw
    FROM last_records WHERE dataset IN ('generation', 'capacity'))
SELECT table_name, country_code, count(DISTINCT row_key) AS row_count, count(mw) AS value_count, sum(mw) AS mw_sum,
       min(time_stamp) AS first_time, max(time_stamp) AS last_time
FROM stored_values WHERE year({utc_to_cet("time_stamp")}) BETWEEN 2020 AND 2024 GROUP BY ALL"""

SITE_HOURS = f"{WITH_LANDED} SELECT * FROM site_hours"

REJECTED_PAYLOADS = f"""{WITH_LANDED}
SELECT payload_id, loc, make_timestamp(epoch_us(fetched_at)) AS fetched_at, reason
FROM payloads WHERE reason IS NOT NULL"""

BACKFILLED_ROWS = f"""{WITH_LANDED},
stored_rows AS (
    SELECT year(time_stamp) AS data_year, 'weather' AS table_name FROM site_hours
    UNION ALL SELECT year({utc_to_cet("time_stamp")}), dataset FROM mixes
    UNION ALL SELECT year({utc_to_cet("time_stamp")}), if(dataset = 'flow', 'flows', dataset)
              FROM records WHERE dataset IN ('load', 'flow'))
SELECT data_year::INT AS data_year, table_name, count(*) AS row_count
FROM stored_rows WHERE data_year BETWEEN 2020 AND 2024 GROUP BY ALL"""
