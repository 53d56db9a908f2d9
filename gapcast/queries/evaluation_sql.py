"""DuckDB reference SQL for the queries on logged predictions."""

from gapcast.queries.defaults import LAYOUT
from gapcast.queries.shared_sql import (
    CALENDAR_FEATURES_SQL,
    ERROR_METRICS_SQL,
    FEATURES_CTE,
    LAST_OBSERVED_COLUMNS_SQL,
    ROLLING_MEAN_COLUMNS_SQL,
    OTHER_SENSOR_COLUMNS_SQL,
    PREDICTION_COLUMNS_SQL,
    TARGET_COLUMNS_SQL,
    format_each,
    finite_or_null,
    r_squared,
)

_SPLIT_KEY = "run_id, fold, split_name"
_UNPIVOTED_PREDICTIONS = f"unnest({list(LAYOUT.targets)}) AS target_name, unnest([{PREDICTION_COLUMNS_SQL}]) AS predicted"
_ALL_FINITE = format_each("isfinite({0}_pred)", LAYOUT.targets, " AND ")

PAIRS = f"""pairs AS (
    SELECT * FROM (
        SELECT {_SPLIT_KEY}, row_id, site, obs_date, {_UNPIVOTED_PREDICTIONS}, unnest([{TARGET_COLUMNS_SQL}]) AS actual
        FROM (SELECT DISTINCT * FROM fold_predictions) JOIN site_days USING (row_id)
    )
    WHERE isfinite(actual) AND isfinite(predicted)
)"""

METRICS_SQL = f"""
WITH {PAIRS}
SELECT {_SPLIT_KEY}, target_name, {ERROR_METRICS_SQL}, avg(abs(error)) AS mae, max(abs(error)) AS max_error,
    median(abs(error)) AS median_absolute_error, {r_squared()} AS r2,
    CASE WHEN min(actual) = max(actual) THEN (min(error) = max(error))::DOUBLE
        ELSE 1 - var_pop(error) / var_pop(actual) END AS explained_variance
FROM (SELECT *, actual - predicted AS error FROM pairs) GROUP BY ALL
"""

PREDICTION_EXPORT_SQL = f"""
WITH {FEATURES_CTE}
SELECT {_SPLIT_KEY}, row_id, site, obs_date, site_lat, site_lon, {CALENDAR_FEATURES_SQL}, {OTHER_SENSOR_COLUMNS_SQL}, {ROLLING_MEAN_COLUMNS_SQL},
    {format_each("{0} AS {0}_true", LAYOUT.targets)}, {format_each(finite_or_null("{0}_pred") + " AS {0}_pred", LAYOUT.targets)}
FROM (SELECT DISTINCT * FROM fold_predictions) JOIN features USING (row_id)
"""

ALIGNMENT_SQL = f"""
SELECT {_SPLIT_KEY}, count(*) AS n_rows, count(*) - count(DISTINCT row_id) AS n_repeated,
    count(DISTINCT row_id) FILTER (received_at IS NULL) AS n_unknown,
    count(DISTINCT row_id) FILTER (({_ALL_FINITE}) IS NOT TRUE) AS n_non_finite,
    CASE WHEN split_name = 'final_test' THEN max(n_of_run) - count(DISTINCT row_id) ELSE 0 END AS n_missing,
    n_repeated + n_unknown + n_non_finite + n_missing = 0 AS is_valid
FROM (SELECT *, count(DISTINCT row_id) OVER (PARTITION BY run_id, split_name) AS n_of_run FROM fold_predictions)
LEFT JOIN site_days USING (row_id)
GROUP BY {_SPLIT_KEY}
"""

SCATTER_POINTS_SQL = f"""
WITH {PAIRS}, bounded AS (
    SELECT *, min(least(actual, predicted)) OVER plot AS low, max(greatest(actual, predicted)) OVER plot AS high
    FROM pairs WHERE obs_date IS NOT NULL WINDOW plot AS (PARTITION BY {_SPLIT_KEY}, target_name)
)
SELECT {_SPLIT_KEY}, target_name, row_id, actual, predicted, obs_date, month(obs_date)::INT AS obs_month,
    week(obs_date)::INT AS iso_week, low - (low = high)::INT AS axis_min, high + (low = high)::INT AS axis_max
FROM bounded
"""

_PIVOTED_METRICS = ", ".join(
    f"max({metric}) FILTER (target_name = '{target}') AS {target}_{metric}"
    for target in LAYOUT.targets
    for metric in ("mse", "rmse", "r2")
)
FINAL_FOLD_SUMMARY_SQL = f"""
WITH {PAIRS}, scores AS (
    SELECT run_id, fold, target_name, {ERROR_METRICS_SQL}, {r_squared()} AS r2
    FROM pairs WHERE split_name = 'final_test' GROUP BY ALL
)
SELECT run_id, fold, try_cast(regexp_extract(fold, '_([0-9]{{1,9}})$', 1) AS INT) AS fold_step, {_PIVOTED_METRICS}
FROM scores GROUP BY ALL
"""

SITE_MONTH_ERRORS_SQL = f"""
WITH {PAIRS}
SELECT run_id, site, month(obs_date)::INT AS obs_month, target_name, count(*) AS n_rows,
    avg(predicted - actual) AS bias, avg(abs(predicted - actual)) AS mae,
    sqrt(avg((predicted - actual) ** 2)) AS rmse
FROM pairs WHERE split_name = 'test' AND obs_date IS NOT NULL GROUP BY ALL
"""

PERSISTENCE_SKILL_SQL = f"""
WITH {FEATURES_CTE}, long AS (
    SELECT run_id, fold, {_UNPIVOTED_PREDICTIONS}, unnest([{TARGET_COLUMNS_SQL}]) AS actual, unnest([{LAST_OBSERVED_COLUMNS_SQL}]) AS carried
    FROM (SELECT DISTINCT * FROM fold_predictions WHERE split_name = 'final_test') JOIN features USING (row_id)
)
SELECT run_id, fold, target_name, count(*) AS n_rows, sqrt(avg((actual - predicted) ** 2)) AS model_rmse,
    sqrt(avg((actual - carried) ** 2)) AS baseline_rmse, 1 - model_rmse / nullif(baseline_rmse, 0) AS skill
FROM long WHERE isfinite(actual) AND isfinite(predicted) AND isfinite(carried)
GROUP BY run_id, fold, target_name
"""

_COMPLETE_PREDICTIONS = f"""final AS (
    SELECT *, count(DISTINCT fold) OVER (PARTITION BY run_id) AS n_folds
    FROM (SELECT DISTINCT * FROM fold_predictions WHERE split_name = 'final_test')
), complete AS (
    SELECT run_id, row_id, fold, n_folds, {_UNPIVOTED_PREDICTIONS} FROM (
        FROM final QUALIFY count(*) FILTER ({_ALL_FINITE}) OVER (PARTITION BY run_id, row_id) = n_folds
    )
)"""
_WEIGHTED_PREDICTIONS = f"""{_COMPLETE_PREDICTIONS}, scores AS (
    SELECT run_id, fold, target_name, score, 1 / greatest(score, 1e-8) AS target_weight,
        1 / greatest(avg(score) OVER (PARTITION BY run_id, fold), 1e-8) AS fold_weight
    FROM validation_scores JOIN (SELECT DISTINCT run_id, fold, n_folds FROM final) USING (run_id, fold)
    WHERE stage = 'fit' AND metric = 'rmse' AND isfinite(score) AND score >= 0
    QUALIFY count(*) OVER (PARTITION BY run_id) = 3 * n_folds
), weighted AS (SELECT * FROM complete JOIN scores USING (run_id, fold, target_name))"""
_PIVOTED_PREDICTIONS = format_each(
    "max(predicted) FILTER (target_name = '{0}') AS {0}_pred", LAYOUT.targets
)


def _weighted_mean_sql(weight: str) -> str:
    return f"""SELECT run_id, row_id, target_name, sum({weight} * predicted) / sum({weight}) AS predicted
        FROM weighted GROUP BY ALL"""


SIMPLE_ENSEMBLE_SQL = f"""
WITH {_COMPLETE_PREDICTIONS}
SELECT run_id, row_id, n_folds::INT AS n_folds,
    {format_each("avg(predicted) FILTER (target_name = '{0}') AS {0}_pred", LAYOUT.targets)}
FROM complete GROUP BY ALL
"""

WEIGHTED_ENSEMBLE_SQL = f"""
WITH {_WEIGHTED_PREDICTIONS} SELECT run_id, row_id, {_PIVOTED_PREDICTIONS} FROM ({_weighted_mean_sql("fold_weight")}) GROUP BY ALL
"""

TARGET_WEIGHTED_ENSEMBLE_SQL = f"""
WITH {_WEIGHTED_PREDICTIONS} SELECT run_id, row_id, {_PIVOTED_PREDICTIONS} FROM ({_weighted_mean_sql("target_weight")}) GROUP BY ALL
"""

BEST_PER_TARGET_PREDICTIONS_SQL = f"""
WITH {_WEIGHTED_PREDICTIONS}, best AS (
    FROM weighted QUALIFY row_number() OVER (PARTITION BY run_id, row_id, target_name ORDER BY score, fold) = 1
)
SELECT run_id, row_id, {format_each("max(fold) FILTER (target_name = '{0}') AS {0}_fold", LAYOUT.targets)}, {_PIVOTED_PREDICTIONS}
FROM best GROUP BY ALL
"""

FINAL_TEST_METRICS_SQL = f"""
WITH {_WEIGHTED_PREDICTIONS}, models AS (
    SELECT fold AS model_name, run_id, row_id, target_name, predicted FROM weighted
    UNION ALL SELECT 'ensemble_simple', * FROM ({_weighted_mean_sql("1")})
    UNION ALL SELECT 'ensemble_weighted', * FROM ({_weighted_mean_sql("fold_weight")})
    UNION ALL SELECT 'ensemble_weighted_per_target', * FROM ({_weighted_mean_sql("target_weight")})
), truth AS (
    SELECT row_id, unnest({list(LAYOUT.targets)}) AS target_name, unnest([{TARGET_COLUMNS_SQL}]) AS actual
    FROM site_days WHERE {format_each("isfinite({0})", LAYOUT.targets, " AND ")}
)
SELECT run_id, model_name, target_name, {ERROR_METRICS_SQL}, {r_squared()} AS r2
FROM models JOIN truth USING (row_id, target_name) GROUP BY ALL
"""
