"""DuckDB reference SQL for the model selection queries over logged validation scores."""

from gapcast.queries.defaults import LAYOUT
from gapcast.queries.shared_sql import format_each, finite_or_null

_FIT_SCORES = f"fit AS (SELECT * REPLACE ({finite_or_null('score')} AS score) FROM validation_scores WHERE stage = 'fit')"
_DIRECTION_SIGN = "CASE direction WHEN 'minimize' THEN 1 ELSE -1 END"
_BEST_FOLD_SELECTION = f"""CASE WHEN NOT list_contains(metric_names, selection_metric) THEN 'unknown_metric'
        WHEN count(score) < count(*) THEN 'bad_score' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN first(fold ORDER BY {_DIRECTION_SIGN} * score, fold) END AS best_fold,
    CASE WHEN status = 'ok' THEN first(score ORDER BY {_DIRECTION_SIGN} * score, fold) END AS best_score"""


def _weight_sql(score: str) -> str:
    return f"""CASE WHEN direction = 'minimize' AND {score} >= 0 THEN 1 / greatest({score}, 1e-8)
        WHEN direction = 'maximize' AND {score} IS NOT NULL THEN greatest({score}, 1e-8) END"""


METRIC_COMPARISON_SQL = f"""
WITH {_FIT_SCORES}
SELECT run_id, fold, metric, {format_each("max(score) FILTER (target_name = '{0}') AS {0}", LAYOUT.targets)},
    count(score) = 3 AS is_complete,
    first(upper(target_name[1]) || target_name[2:-10] ORDER BY score DESC, target_name)
        FILTER (score IS NOT NULL) AS highest_target
FROM fit GROUP BY ALL
"""

FOLD_SCORES_SQL = f"""
WITH {_FIT_SCORES}
SELECT run_id, fold, CASE WHEN count(score) = 3 THEN avg(score) END AS mean_score,
    CASE WHEN count(score) = 3 THEN median(score) END AS median_score,
    CASE WHEN count(score) = 3 THEN {_DIRECTION_SIGN} * max({_DIRECTION_SIGN} * score) END AS worst_score,
    CASE WHEN selection_target IS NOT NULL THEN max(score) FILTER (target_name = selection_target)
        WHEN selection_mode = 'mean' THEN mean_score WHEN selection_mode = 'median' THEN median_score
        ELSE worst_score END AS fold_score
FROM fit JOIN training_runs USING (run_id) WHERE metric = selection_metric
GROUP BY run_id, fold, direction, selection_mode, selection_target
"""

BEST_FOLD_SQL = f"""
WITH folds AS (
    SELECT run_id, fold, fold_score AS score
    FROM (SELECT DISTINCT run_id, fold FROM validation_scores WHERE stage = 'fit')
    LEFT JOIN ({FOLD_SCORES_SQL}) USING (run_id, fold)
)
SELECT run_id, {_BEST_FOLD_SELECTION} FROM training_runs LEFT JOIN folds USING (run_id)
GROUP BY run_id, metric_names, selection_metric
"""

BEST_FOLD_PER_TARGET_SQL = f"""
WITH {_FIT_SCORES}
SELECT run_id, target_name, count(fold)::INT AS n_folds, {_BEST_FOLD_SELECTION}
FROM (SELECT *, selection_metric AS metric, unnest({list(LAYOUT.targets)}) AS target_name FROM training_runs)
LEFT JOIN fit USING (run_id, target_name, metric)
GROUP BY run_id, target_name, metric_names, selection_metric
"""

FOLD_WEIGHTS_SQL = f"""
WITH {_FIT_SCORES}, used AS (
    SELECT *, CASE WHEN count(score) OVER own_fold = 3 THEN avg(score) OVER own_fold END AS mean_score
    FROM fit JOIN training_runs USING (run_id)
    WHERE metric = CASE WHEN list_contains(metric_names, selection_metric) THEN selection_metric
        ELSE metric_names[1] END
    WINDOW own_fold AS (PARTITION BY run_id, fold)
)
SELECT run_id, fold, target_name, metric AS weight_metric, {_weight_sql("score")} AS target_weight,
    {_weight_sql("mean_score")} AS global_weight
FROM used
"""

TRIAL_OBJECTIVES_SQL = f"""
WITH trials AS (
    SELECT run_id, fold, trial, CASE WHEN count(score) = 3 THEN avg(score) END AS mean_objective,
        CASE WHEN count(score) = 3 THEN sum(score * CASE target_name
            WHEN 'diatoms_ug_per_l' THEN 0.5 WHEN 'cyanobacterial_ug_per_l' THEN 0.3 ELSE 0.2 END)
        END AS weighted_objective,
        CASE WHEN count(score) = 3 THEN max(score) END AS worst_objective
    FROM (SELECT * REPLACE ({finite_or_null("score")} AS score) FROM validation_scores)
    WHERE stage = 'tuning' AND metric = 'rmse' GROUP BY ALL
)
SELECT *, min(mean_objective) OVER (PARTITION BY run_id, fold ORDER BY trial) AS best_so_far,
    mean_objective IS NOT NULL
        AND row_number() OVER (PARTITION BY run_id, fold ORDER BY mean_objective NULLS LAST, trial) = 1 AS is_best
FROM trials
"""
