"""Select and weight folds by their validation scores, for any number of runs at once.

``scores`` has one row per ``run_id``, ``fold``, ``stage``, ``trial``, ``target_name`` and ``metric``.
``runs`` has each run's ``metric_names``, ``selection_metric``, ``direction``, ``selection_mode`` and
``selection_target``. The settings are columns, so each run is evaluated with its own configuration.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcast.errors import SettingsError
from gapcast.functions.columns import all_of, first_match, alias_columns, stack_rows
from gapcast.functions.names import display_name
from gapcast.functions.numbers import finite_or_null, row_sum
from gapcast.operators.skew import join_by_group, with_running_min
from gapcast.session import materialize

DIRECTIONS = ("minimize", "maximize")
SELECTION_MODES = ("mean", "median", "worst")

# Scores are floored at this value before they are converted to weights.
MIN_SCORE = 1e-8

_FOLD_KEY = ("run_id", "fold")


def _minimizes() -> Column:
    return F.col("direction") == "minimize"


def filter_fit_scores(scores: DataFrame) -> DataFrame:
    """Return the scores of each fold's final model, excluding tuning trials."""
    return scores.where(F.col("stage") == "fit")


def _score_if(condition: Column) -> Column:
    return F.max(F.when(condition, finite_or_null("score")))


def _pivot_target_scores(
    targets: Sequence[str], condition: Column | bool = True
) -> list[Column]:
    return [
        _score_if((F.col("target_name") == target) & condition).alias(target)
        for target in targets
    ]


def aggregate_target_scores(
    targets: Sequence[str], minimizes: Column
) -> dict[str, Column]:
    """Return the mean, median and worst of the target score columns; null if any score is missing."""
    total = row_sum(targets)
    sorted_scores = F.sort_array(F.array(*targets))
    count = len(targets)
    aggregates = {
        "mean": total / count,
        "median": (sorted_scores[(count - 1) // 2] + sorted_scores[count // 2]) / 2,
        "worst": F.when(minimizes, sorted_scores[count - 1]).otherwise(
            sorted_scores[0]
        ),
    }
    return {
        mode: F.when(total.isNotNull(), value) for mode, value in aggregates.items()
    }


def check_target_weights(weights: Mapping[str, float], targets: Sequence[str]) -> None:
    if missing := [target for target in targets if target not in weights]:
        raise SettingsError(f"Targets without a weight: {missing}")
    if not 0 < sum(weights[target] for target in targets) < math.inf:
        raise SettingsError(
            f"Target weights must sum to a positive number: {dict(weights)}"
        )


def weighted_target_mean(
    targets: Sequence[str], weights: Mapping[str, float]
) -> Column:
    check_target_weights(weights, targets)
    return row_sum(F.col(t) * weights[t] for t in targets) / sum(
        weights[t] for t in targets
    )


def score_weight(score: Column) -> Column:
    """Convert a score to an ensemble weight: its inverse when minimizing, the score itself when maximizing.

    Scores are floored at ``MIN_SCORE``. A negative score yields null when minimizing.
    """
    floored = F.when(score < MIN_SCORE, MIN_SCORE).otherwise(score)
    return F.when(~_minimizes(), floored).when(score >= 0, 1 / floored)


def score_folds(
    scores: DataFrame, runs: DataFrame, targets: Sequence[str]
) -> DataFrame:
    """Compute ``fold_score`` for each fitted fold; ``has_metric`` flags folds that logged the selection metric."""
    settings = runs.select(
        "run_id", "selection_metric", "direction", "selection_mode", "selection_target"
    )
    has_metric = F.col("metric") == F.col("selection_metric")
    folds = (
        join_by_group(filter_fit_scores(scores), settings, ["run_id"])
        .groupBy(*_FOLD_KEY, "direction", "selection_mode", "selection_target")
        .agg(
            *_pivot_target_scores(targets, has_metric),
            _score_if(
                has_metric & (F.col("target_name") == F.col("selection_target"))
            ).alias("target_score"),
            F.bool_or(has_metric).alias("has_metric"),
        )
    )
    aggregates = aggregate_target_scores(targets, _minimizes())
    mode_score = F.coalesce(
        *(
            F.when(F.col("selection_mode") == mode, value)
            for mode, value in aggregates.items()
        )
    )
    return folds.select(
        *_FOLD_KEY,
        "direction",
        "has_metric",
        *(value.alias(f"{mode}_score") for mode, value in aggregates.items()),
        F.when(F.col("selection_target").isNull(), mode_score)
        .otherwise(F.col("target_score"))
        .alias("fold_score"),
    )


def _select_best_fold(
    groups: DataFrame, candidates: DataFrame, keys: Sequence[str], score: Column
) -> DataFrame:
    """Return each group's best candidate fold, or a status explaining why there is none. Ties break by fold name."""
    sort_key = F.struct(
        F.when(_minimizes(), score).otherwise(-score), "fold", score.alias("score")
    )
    best_folds = candidates.groupBy(*keys).agg(
        F.min(sort_key).alias("best"),
        F.count("*").alias("n_folds"),
        F.bool_and(score.isNotNull()).alias("usable"),
    )
    error_conditions = {
        "unknown_metric": ~F.array_contains("metric_names", F.col("selection_metric")),
        "bad_score": ~F.col("usable").eqNullSafe(True),
    }
    status = first_match(error_conditions, "ok")
    return groups.join(best_folds, list(keys), "left").select(
        *keys,
        F.coalesce("n_folds", F.lit(0)).cast("int").alias("n_folds"),
        status.alias("status"),
        F.when(status == "ok", F.col("best.fold")).alias("best_fold"),
        F.when(status == "ok", F.col("best.score")).alias("best_score"),
    )


def best_overall(
    scores: DataFrame, runs: DataFrame, targets: Sequence[str]
) -> DataFrame:
    """Return each run's best fold. No fold is selected if any of the run's folds lacks a finite score."""
    return _select_best_fold(
        runs, score_folds(scores, runs, targets), ["run_id"], F.col("fold_score")
    ).drop("n_folds")


def best_per_target(
    scores: DataFrame, runs: DataFrame, targets: Sequence[str]
) -> DataFrame:
    """Return the best fold per run and target, among the folds that logged a score for that target."""
    settings = runs.select(
        "run_id", F.col("selection_metric").alias("metric"), "direction"
    )
    candidates = join_by_group(
        filter_fit_scores(scores), settings, ["run_id", "metric"]
    )
    run_targets = runs.withColumn("target_name", F.explode(F.lit(list(targets))))
    return _select_best_fold(
        run_targets, candidates, ["run_id", "target_name"], finite_or_null("score")
    )


def resolve_weight_metrics(runs: DataFrame) -> DataFrame:
    """Resolve each run's weighting metric: the selection metric if it was computed, otherwise the first metric."""
    was_computed = F.array_contains("metric_names", F.col("selection_metric"))
    metric = F.when(was_computed, F.col("selection_metric")).otherwise(
        F.get("metric_names", 0)
    )
    return runs.where(F.size("metric_names") > 0).select(
        "run_id",
        "direction",
        "selection_metric",
        metric.alias("weight_metric"),
        (~was_computed).alias("fell_back"),
    )


def fold_weights(
    scores: DataFrame, runs: DataFrame, targets: Sequence[str]
) -> DataFrame:
    """Return the score and weight per fold and target, plus a global weight from the fold's mean score."""
    fit_scores = filter_fit_scores(scores).withColumnRenamed("metric", "weight_metric")
    folds = (
        join_by_group(
            fit_scores, resolve_weight_metrics(runs), ["run_id", "weight_metric"]
        )
        .groupBy(*_FOLD_KEY, "weight_metric", "direction")
        .agg(
            *_pivot_target_scores(targets),
            *(F.bool_or(F.col("target_name") == t).alias(f"has_{t}") for t in targets),
        )
        .withColumn(
            "global_weight",
            score_weight(aggregate_target_scores(targets, _minimizes())["mean"]),
        )
    )
    per_target = stack_rows(
        "target_name", {t: {"score": t, "is_logged": f"has_{t}"} for t in targets}
    )
    return (
        folds.select(
            *_FOLD_KEY, per_target, "weight_metric", "direction", "global_weight"
        )
        .where("is_logged")
        .withColumn("target_weight", score_weight(F.col("score")))
        .drop("is_logged")
    )


def pivot_scores_by_target(scores: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Pivot to one row per fitted fold and metric, with a score column per target (null if missing or non-finite)."""
    return (
        filter_fit_scores(scores)
        .groupBy(*_FOLD_KEY, "metric")
        .agg(*_pivot_target_scores(targets))
    )


def comparison_chart(scores: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return the pivoted scores with the display name of the highest-scoring target. Ties break by target name."""
    sort_keys = [
        F.when(
            F.col(t).isNotNull(),
            F.struct(*alias_columns({"rank": -F.col(t), "name": F.lit(t)})),
        )
        for t in targets
    ]
    return pivot_scores_by_target(scores, targets).withColumns(
        {
            "is_complete": all_of(F.col(target).isNotNull() for target in targets),
            "highest_target": display_name(F.array_min(F.array(*sort_keys))["name"]),
        }
    )


def trial_objectives(
    scores: DataFrame, targets: Sequence[str], metric: str, weights: Mapping[str, float]
) -> DataFrame:
    """Return each tuning trial's objectives for an error ``metric``, with the running best and a best-trial flag."""
    aggregates = aggregate_target_scores(targets, F.lit(True))
    objectives = {
        "mean_objective": aggregates["mean"],
        "weighted_objective": weighted_target_mean(targets, weights),
        "worst_objective": aggregates["worst"],
    }
    trials = materialize(
        scores.where((F.col("stage") == "tuning") & (F.col("metric") == metric))
        .groupBy(*_FOLD_KEY, "trial")
        .agg(*_pivot_target_scores(targets))
        .select(*_FOLD_KEY, "trial", *alias_columns(objectives))
    )
    best_trials = (
        trials.where(F.col("mean_objective").isNotNull())
        .groupBy(*_FOLD_KEY)
        .agg(F.min(F.struct("mean_objective", "trial"))["trial"].alias("best_trial"))
    )
    progress = with_running_min(
        trials, _FOLD_KEY, "trial", "mean_objective", "best_so_far"
    )
    joined = join_by_group(progress, best_trials, _FOLD_KEY, "left")
    return joined.withColumn(
        "is_best", F.col("trial").eqNullSafe(F.col("best_trial"))
    ).drop("best_trial")
