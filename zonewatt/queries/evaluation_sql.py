"""DuckDB SQL equivalents of the queries in ``zonewatt.queries.evaluation``."""

from zonewatt.columns import TARGETS
from zonewatt.queries.shared_sql import DATASET_SPLIT, WITH_SERIES, format_each

_UNPIVOT_TARGETS_SQL = f"""unnest([{format_each("'{0}'", TARGETS)}]) AS target, unnest([{", ".join(TARGETS)}])"""

_WITH_PAIRS = f"""{WITH_SERIES},
actuals AS (SELECT country_code, hourly, {_UNPIVOT_TARGETS_SQL} AS actual FROM factors),
truth AS (SELECT * FROM actuals SEMI JOIN full_hours USING (country_code, hourly) WHERE year(hourly) = 2024),
predicted AS (SELECT model, country_code, hourly, alpha, {_UNPIVOT_TARGETS_SQL} AS prediction FROM last_saved),
pairs AS (
    SELECT *, actual - prediction AS residual FROM predicted JOIN actuals USING (country_code, hourly, target)),
test_pairs AS (SELECT * FROM pairs WHERE year(hourly) = 2024 AND residual IS NOT NULL)"""


def _build_plot_series_sql(
    series_expr: str, models_sql: str, start: str, end: str
) -> str:
    return f"""{_WITH_PAIRS}
SELECT * FROM (
    SELECT country_code, hourly, target, 'Actual' AS series, actual AS capacity_factor FROM truth
    UNION ALL
    SELECT country_code, hourly, target, {series_expr}, prediction
    FROM predicted WHERE alpha IS NULL AND model IN ({models_sql}))
WHERE hourly >= '{start}' AND hourly < '{end}'"""


ACTUALS_LONG = f"{_WITH_PAIRS} SELECT * FROM truth"

FORECAST_VS_ACTUAL = _build_plot_series_sql(
    "'Predicted'", "'cedar'", "2024-06-16", "2024-06-17"
)

MODEL_OVERLAY = _build_plot_series_sql(
    "model", "'alder', 'birch', 'Elm v2.1'", "2024-01-01", "2024-12-30"
)

MODEL_SCORECARD = f"""{_WITH_PAIRS}
SELECT country_code, model, target, count(*) AS pair_count,
       sqrt(avg(residual * residual)) AS rmse, avg(abs(residual)) AS mae,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN min(actual) = max(actual) THEN if(bool_and(residual = 0), 1, 0)
            ELSE 1 - avg(residual * residual) / var_pop(actual) END AS r2
FROM test_pairs SEMI JOIN full_hours USING (country_code, hourly) WHERE alpha IS NULL GROUP BY ALL"""

PREDICTION_RESIDUALS = f"""{_WITH_PAIRS}
SELECT model, country_code, hourly, target, actual, prediction, residual FROM pairs WHERE alpha IS NULL"""

MODEL_RANKING = f"""{_WITH_PAIRS},
rivals AS (
    SELECT country_code, count(DISTINCT model) AS rival_count FROM saved
    WHERE alpha IS NULL AND year(hourly) = 2024 GROUP BY ALL),
common AS (
    SELECT * FROM test_pairs JOIN rivals USING (country_code) WHERE alpha IS NULL
    QUALIFY count(*) OVER (PARTITION BY country_code, hourly, target) = rival_count),
scored AS (
    SELECT country_code, target, model, count(*) AS common_hours, sqrt(avg(residual * residual)) AS rmse
    FROM common GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY country_code, target ORDER BY round(rmse, 9), model)::INT AS rmse_rank
FROM scored"""

ERROR_PROFILE = f"""{_WITH_PAIRS}
SELECT model, target, month(hourly)::INT AS utc_month, hour(hourly)::INT AS utc_hour, count(*) AS pair_count,
       avg(residual) AS bias, avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse
FROM test_pairs WHERE alpha IS NULL GROUP BY ALL"""

STANDARDIZED_MSE = f"""{_WITH_PAIRS},
scales AS (
    SELECT target, stddev_pop(actual) AS scale FROM actuals WHERE year(hourly) BETWEEN 2020 AND 2022
    GROUP BY ALL HAVING min(actual) < max(actual))
SELECT model, {DATASET_SPLIT} AS split, count(*) AS pair_count, avg(pow(residual / coalesce(scale, 1), 2)) AS mse
FROM pairs LEFT JOIN scales USING (target)
WHERE alpha IS NULL AND residual IS NOT NULL AND split IS NOT NULL GROUP BY ALL"""

PINBALL_LOSS = f"""{_WITH_PAIRS},
losses AS (
    SELECT model, alpha, count(*) AS pair_count,
           avg(greatest(alpha * residual, (alpha - 1) * residual)) AS pinball_loss
    FROM test_pairs WHERE alpha IS NOT NULL GROUP BY ALL)
SELECT *, sum(pinball_loss) OVER (PARTITION BY model) AS joint_loss FROM losses"""

INTERVAL_COVERAGE = f"""{_WITH_PAIRS},
bands AS (
    SELECT model, target, a.actual, least(a.prediction, b.prediction) AS low,
           greatest(a.prediction, b.prediction) AS high
    FROM test_pairs a JOIN test_pairs b USING (model, country_code, hourly, target)
    WHERE a.alpha = 0.1 AND b.alpha = 0.9)
SELECT model, target, count(*) AS case_count, count(*) FILTER (actual BETWEEN low AND high) AS covered_count,
       covered_count / case_count AS coverage, coverage - 0.8 AS coverage_gap, avg(high - low) AS mean_width
FROM bands GROUP BY model, target"""

QUANTILE_CROSSINGS = f"""{_WITH_PAIRS},
levels AS (SELECT DISTINCT model, alpha FROM saved WHERE alpha IS NOT NULL),
forecasts AS (SELECT DISTINCT model, country_code, hourly, target FROM predicted WHERE alpha IS NOT NULL),
rungs AS (
    SELECT model, country_code, hourly, target,
           lag(alpha) OVER ladder IS NOT NULL AND (lag(prediction) OVER ladder <= prediction) IS NOT TRUE AS broken
    FROM forecasts JOIN levels USING (model)
    LEFT JOIN predicted USING (model, country_code, hourly, target, alpha)
    WINDOW ladder AS (PARTITION BY model, country_code, hourly, target ORDER BY alpha)),
checked AS (SELECT model, country_code, hourly, target, bool_or(broken) AS crossed FROM rungs GROUP BY ALL)
SELECT model, target, count(*) AS hour_count, count(*) FILTER (crossed) AS crossed_count,
       bool_or(crossed) AS any_crossing
FROM checked GROUP BY ALL"""

REARRANGED_QUANTILES = f"""{WITH_SERIES}
SELECT model, country_code, hourly, alpha,
       {format_each("list_sort(list({0}) OVER ladder, 'ASC', 'NULLS LAST')[rung] AS {0}", TARGETS)}
FROM (SELECT *, row_number() OVER (PARTITION BY model, country_code, hourly ORDER BY alpha) AS rung
      FROM last_saved WHERE alpha IS NOT NULL)
WINDOW ladder AS (PARTITION BY model, country_code, hourly)"""

FORECAST_SKILL = f"""{_WITH_PAIRS}
SELECT model, p.target, count(*) AS pair_count, sqrt(avg(residual * residual)) AS rmse,
       sqrt(avg(pow(p.actual - y.actual, 2))) AS persistence_rmse, 1 - rmse / nullif(persistence_rmse, 0) AS skill
FROM test_pairs p
JOIN actuals y ON y.country_code = p.country_code AND y.target = p.target AND y.hourly = p.hourly - INTERVAL 24 HOUR
WHERE alpha IS NULL AND y.actual IS NOT NULL GROUP BY model, p.target"""

QUANTILE_CALIBRATION = f"""{_WITH_PAIRS}
SELECT model, target, alpha, count(*) AS pair_count, count(*) FILTER (actual < prediction) / count(*) AS share_below,
       count(*) FILTER (actual <= prediction) / count(*) AS share_at_most,
       CASE WHEN share_below > alpha THEN share_below - alpha
            WHEN share_at_most < alpha THEN share_at_most - alpha ELSE 0 END AS calibration_gap
FROM test_pairs WHERE alpha IS NOT NULL GROUP BY model, target, alpha"""

CONFORMAL_BANDS = f"""{_WITH_PAIRS},
margins AS (
    SELECT model, target, abs(residual) AS margin FROM test_pairs WHERE alpha IS NULL AND month(hourly) <= 6
    QUALIFY row_number() OVER (PARTITION BY model, target ORDER BY abs(residual))
        = (4 * (count(*) OVER (PARTITION BY model, target) + 1) + 4) // 5)
SELECT model, country_code, hourly, target, prediction,
       prediction - margin AS lower_bound, prediction + margin AS upper_bound,
       abs(actual - prediction) <= margin AS covered
FROM predicted LEFT JOIN actuals USING (country_code, hourly, target) LEFT JOIN margins USING (model, target)
WHERE alpha IS NULL AND hourly >= '2024-07-01' AND prediction IS NOT NULL"""
