"""DuckDB SQL equivalents of the queries in ``zonewatt.queries.features``."""

from zonewatt.columns import CAPACITIES, FEATURES, TARGETS
from zonewatt.queries.shared_sql import CALENDAR, WITH_SERIES, utc_to_cet, format_each

_SCALE_SQL = "if(min({0}) = max({0}), 1, stddev_pop({0}))"
_STANDARDIZE_SQL = "({0} - {0}_mean) / {0}_scale"

CALENDAR_FEATURES = f"""{WITH_SERIES}
SELECT country_code, hourly, year(hourly)::INT AS utc_year, {CALENDAR} FROM weather_hours"""

CAPACITY_BY_LOCAL_YEAR = f"""{WITH_SERIES}
SELECT country_code, year({utc_to_cet("time_stamp")})::INT AS snapshot_year,
       year(time_stamp)::INT AS utc_year, time_stamp, {", ".join(CAPACITIES)}
FROM capacity WHERE snapshot_year BETWEEN 2021 AND 2024
QUALIFY row_number() OVER (PARTITION BY country_code, snapshot_year ORDER BY data_id DESC) = 1"""

CAPACITY_FACTORS = f"{WITH_SERIES} SELECT * FROM factors"

TRAINING_FRAME = f"{WITH_SERIES} SELECT * FROM frame"

SCALER_STATS = (
    f"{WITH_SERIES}, training AS MATERIALIZED (SELECT * FROM frame WHERE split = 'train')"
    + format_each(
        f"SELECT '{{0}}' AS column_name, count({{0}}) AS value_count, avg({{0}}) AS mean, {_SCALE_SQL} AS scale FROM training",
        FEATURES + TARGETS,
        " UNION ALL ",
    )
)

STANDARDIZED_FRAME = f"""{WITH_SERIES},
described AS (
    SELECT *, {format_each("avg({0}) FILTER (split = 'train') OVER () AS {0}_mean", FEATURES + TARGETS)},
           {format_each(f"(SELECT {_SCALE_SQL} FROM examples WHERE split = 'train') AS {{0}}_scale", FEATURES + TARGETS)}
    FROM examples)
SELECT country_code, hourly, split, {format_each(f"{_STANDARDIZE_SQL} AS {{0}}", FEATURES)},
       {format_each(f"if(split = 'test', {{0}}, {_STANDARDIZE_SQL}) AS {{0}}", TARGETS)}
FROM described"""

SEQUENCE_WINDOWS = f"""{WITH_SERIES},
coded AS (SELECT *, {CALENDAR} FROM weather_hours JOIN generation_hours USING (country_code, hourly))
SELECT country_code, hourly, lag(hourly, 24) OVER zone AS window_start,
       window_start = hourly - INTERVAL 24 HOUR AS gap_free,
       list([{", ".join(FEATURES)}]) OVER (zone ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS feature_window
FROM coded WINDOW zone AS (PARTITION BY country_code ORDER BY hourly)
QUALIFY window_start IS NOT NULL"""

SPLIT_SEQUENCES = f"""{WITH_SERIES}
SELECT country_code, hourly, split, lag(hourly, 24) OVER part AS window_start, lag(hourly) OVER part AS window_end,
       {", ".join(TARGETS)}
FROM frame WINDOW part AS (PARTITION BY country_code, split ORDER BY hourly)
QUALIFY window_start IS NOT NULL"""
