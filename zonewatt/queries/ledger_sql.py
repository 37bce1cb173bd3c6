"""DuckDB SQL equivalents of the queries in ``zonewatt.queries.ledger``."""

from zonewatt.columns import CAPACITIES, FORECASTS, GENERATION, LEDGER_KEY, QUANTILES
from zonewatt.queries.shared_sql import RENEWABLES, WITH_SERIES, format_each

_KEY = ", ".join(LEDGER_KEY)
_REGIME = (
    "if(json_type(situation, '$.regime') = 'VARCHAR', situation ->> '$.regime', NULL)"
)
_CURTAILED = "coalesce((situation -> '$.curtailment')::VARCHAR = 'true', false)"
# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so check for them outside string literals.
_IS_STRICT_JSON = r"""json_valid(situation) AND NOT regexp_matches(
    regexp_replace(situation, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')"""

WITH_ERRORS = f"""{WITH_SERIES},
matched AS (
    SELECT l.*, {", ".join(GENERATION)}, {RENEWABLES} AS actual_mw, {" + ".join(FORECASTS)} AS predicted_mw,
           actual_mw - predicted_mw AS error_mw
    FROM ledger l JOIN generation_hours g ON g.country_code = l.country_code AND hourly = time_stamp),
technology_errors AS (
    SELECT country_code, model, unnest([{format_each("'{0}'", GENERATION)}]) AS technology,
           unnest([{format_each("{0} - {0}_pred", GENERATION)}]) AS error_mw
    FROM matched)"""

WITH_SUBMISSIONS = f"""{WITH_SERIES},
offers AS (
    SELECT inbox.*, ledger.data_id IS NOT NULL AS is_stored, faults
    FROM (SELECT *, [rule FOR rule IN [
              if({format_each("{0} IS NULL", LEDGER_KEY + FORECASTS, " OR ")}, 'required', NULL),
              if(time_stamp <> date_trunc('hour', time_stamp), 'hour_aligned', NULL),
              if(quantile_10 > quantile_50 OR quantile_50 > quantile_90, 'quantile_order', NULL),
              if(NOT ({_IS_STRICT_JSON}), 'json', NULL)] IF rule IS NOT NULL] AS faults
          FROM inbox) AS inbox
    LEFT JOIN ledger USING ({_KEY}))"""

PUBLISHED_FORECASTS = f"""{WITH_SERIES},
bands AS (
    SELECT model, country_code, hourly, list(renewable_total_capacity_factor) AS shares FROM last_saved
    WHERE alpha IN (0.1, 0.5, 0.9) GROUP BY ALL HAVING count(renewable_total_capacity_factor) = 3),
candidates AS (
    SELECT p.country_code, model, hourly AS time_stamp,
           {format_each("{0} * coalesce({0}_capacity, 0) AS {0}_pred", GENERATION)},
           list_sort([share * ({format_each("coalesce({0}, 0)", CAPACITIES, " + ")}) FOR share IN shares]) AS band
    FROM last_saved p LEFT JOIN bands USING (model, country_code, hourly)
    JOIN capacity_years c ON c.country_code = p.country_code AND c.utc_year = year(hourly)
    WHERE alpha IS NULL AND {RENEWABLES} IS NOT NULL AND hourly = date_trunc('hour', hourly))
SELECT * EXCLUDE (band), band[1] AS quantile_10, band[2] AS quantile_50, band[3] AS quantile_90
FROM candidates ANTI JOIN ledger USING ({_KEY})"""

BATCH_VERDICTS = f"""{WITH_SUBMISSIONS},
batches AS (
    SELECT batch_id, count(*) AS row_count,
           CASE WHEN bool_or(len(faults) > 0) THEN 'invalid'
                WHEN count(DISTINCT ({_KEY})) < count(*) THEN 'repeated_key'
                WHEN bool_or(is_stored) THEN 'already_stored' END AS fault
    FROM offers GROUP BY ALL),
resent AS (
    SELECT batch_id FROM offers JOIN batches USING (batch_id) WHERE fault IS NULL
    QUALIFY batch_id > min(batch_id) OVER (PARTITION BY {_KEY}))
SELECT batch_id, status, row_count, if(status = 'accepted', row_count, 0) AS appended_rows
FROM (SELECT *, coalesce(fault, if(batch_id IN (FROM resent), 'resent', 'accepted')) AS status FROM batches)"""

VIOLATIONS = f"""{WITH_SUBMISSIONS}
SELECT submission_id, unnest(faults) AS rule, batch_id FROM offers
UNION ALL SELECT submission_id, 'already_stored', batch_id FROM offers WHERE is_stored
UNION ALL (SELECT submission_id, 'repeated_key', batch_id FROM offers
           WHERE {format_each("{0} IS NOT NULL", LEDGER_KEY, " AND ")} QUALIFY count(*) OVER (PARTITION BY {_KEY}) > 1)"""

SITUATION_FIELDS = f"""{WITH_SERIES}
SELECT country_code, model, time_stamp, coalesce(json_type(situation) = 'OBJECT', false) AS is_object,
       {_REGIME} AS regime,
       if(json_type(situation, '$.curtailment') = 'BOOLEAN', (situation ->> '$.curtailment') = 'true', NULL)
           AS curtailment,
       if(json_type(situation, '$.weather.wind_kmh') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          try_cast(situation ->> '$.weather.wind_kmh' AS DOUBLE), NULL) AS wind_kmh,
       if(json_type(situation, '$.tags') = 'ARRAY', json_array_length(situation, '$.tags')::INT, NULL) AS tag_count
FROM ledger"""

LEDGER_WITH_ACTUALS = f"""{WITH_SERIES}
SELECT f.country_code, hourly, model, net_balance, {format_each("{0} AS {0}_actual", GENERATION)}, {", ".join(FORECASTS)},
       {format_each("{0} - {0}_pred AS {0}_error", GENERATION)}, {", ".join(QUANTILES)}
FROM ledger l JOIN full_hours f ON f.country_code = l.country_code AND hourly = time_stamp"""

MONTHLY_ACCURACY = f"""{WITH_ERRORS}
SELECT country_code, model, date_trunc('month', time_stamp)::DATE AS month_start, count(*) AS hour_count,
       avg(error_mw) AS bias_mw, avg(abs(error_mw)) AS mae_mw, sqrt(avg(error_mw * error_mw)) AS rmse_mw,
       count(quantile_10 + quantile_90) AS band_hours,
       count(*) FILTER (actual_mw BETWEEN quantile_10 AND quantile_90) AS covered_hours
FROM matched WHERE error_mw IS NOT NULL GROUP BY ALL"""

LARGEST_ERRORS = f"""{WITH_ERRORS}
SELECT country_code, model,
       row_number() OVER (PARTITION BY country_code, model ORDER BY round(abs(error_mw), 6) DESC, time_stamp)::INT
           AS error_rank,
       time_stamp, actual_mw, predicted_mw, error_mw,
       {_CURTAILED} AS curtailment_noted
FROM matched WHERE error_mw IS NOT NULL QUALIFY error_rank <= 10"""

ACCURACY_BY_SITUATION = f"""{WITH_ERRORS}
SELECT model, {_REGIME} AS regime, {_CURTAILED} AS curtailment_noted, count(*) AS hour_count,
       avg(error_mw) AS bias_mw, avg(abs(error_mw)) AS mae_mw, sqrt(avg(error_mw * error_mw)) AS rmse_mw
FROM matched WHERE error_mw IS NOT NULL GROUP BY ALL"""
