"""Ensembles the logged final-test predictions across each run's folds.

Every strategy is a weighted mean: selecting the best fold gives it weight 1 and the others 0. A single
join to the fold weights and one aggregation per row therefore compute any number of strategies at once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcast.errors import require_choice
from gapcast.functions.columns import all_of, first_match, alias_columns
from gapcast.functions.numbers import is_concentration, row_sum
from gapcast.operators.evaluation import (
    all_predictions_finite,
    deduplicate_predictions,
    prediction_column_names,
)
from gapcast.operators.folds import FINAL_TEST
from gapcast.operators.selection import score_weight, pivot_scores_by_target
from gapcast.operators.skew import join_by_group
from gapcast.session import materialize

ENSEMBLES = ("ensemble_simple", "ensemble_weighted", "ensemble_weighted_per_target")
STRATEGIES = ("best_overall", "best_per_target", *ENSEMBLES)


def _strategy_weight(strategy: str, target: str) -> Column:
    require_choice("strategy", strategy, STRATEGIES)
    if strategy == "ensemble_simple":
        return F.lit(1.0)
    score_col = target if strategy.endswith("per_target") else "overall"
    if strategy.startswith("best"):
        return (F.col("fold") == F.col(f"{score_col}_fold")).cast("double")
    return score_weight(F.col(score_col))


def _get_ensemble_members(
    final_test_df: DataFrame,
    scores_df: DataFrame | None,
    targets: Sequence[str],
    metric: str,
) -> DataFrame:
    """Return the folds that have predictions, with their errors and the run's fold count, score validity and best folds."""
    folds_df = final_test_df.select("run_id", "fold").distinct()
    run_aggs = {"n_folds": F.count("*").cast("int"), "has_scores": F.lit(True)}
    if scores_df is not None:
        errors_df = pivot_scores_by_target(
            scores_df.where(F.col("metric") == metric), targets
        ).drop("metric")
        folds_df = materialize(
            folds_df.join(errors_df, ["run_id", "fold"], "left").withColumns(
                {
                    "overall": row_sum(targets) / len(targets),
                    "direction": F.lit("minimize"),
                }
            )
        )
        run_aggs["has_scores"] = F.bool_and(all_of(map(is_concentration, targets)))
        run_aggs |= {
            f"{score_col}_fold": F.min(F.struct(score_col, "fold"))["fold"]
            for score_col in ("overall", *targets)
        }
    return join_by_group(
        folds_df, folds_df.groupBy("run_id").agg(*alias_columns(run_aggs)), ["run_id"]
    )


def combine_folds(
    predictions_df: DataFrame,
    scores_df: DataFrame | None,
    targets: Sequence[str],
    strategies: Sequence[str],
    metric: str = "rmse",
) -> DataFrame:
    """Return one row per run and final-test row, with a struct of predictions for each strategy.

    Weights are derived from each fold's validation ``metric``; the simple mean does not need ``scores_df``.
    ``<target>_fold`` is the best fold for a target, and ``folds`` lists the per-fold predictions.
    ``reason`` explains why a row must not be used: averaging over fewer folds would be a different model.
    """
    final_test_df = predictions_df.where(F.col("split_name") == FINAL_TEST)
    members_df = _get_ensemble_members(final_test_df, scores_df, targets, metric)
    run_cols = [
        "n_folds",
        "has_scores",
        *(name for name in members_df.columns if name.endswith("_fold")),
    ]

    def weighted_mean(strategy: str, target: str) -> Column:
        weight = _strategy_weight(strategy, target)
        return F.try_divide(
            F.sum(weight * F.col(f"{target}_pred")), F.sum(weight)
        ).alias(f"{target}_pred")

    error_conditions = {
        "unusable_scores": ~F.col("has_scores"),
        "missing_fold": F.count("*") < F.col("n_folds"),
        "non_finite_prediction": ~F.bool_and(all_predictions_finite(targets)),
    }
    return (
        join_by_group(
            deduplicate_predictions(final_test_df, targets),
            members_df,
            ["run_id", "fold"],
        )
        .groupBy("run_id", "row_id", *run_cols)
        .agg(
            *(
                F.struct(*(weighted_mean(s, target) for target in targets)).alias(s)
                for s in strategies
            ),
            F.collect_list(
                F.struct(
                    F.col("fold").alias("model_name"), *prediction_column_names(targets)
                )
            ).alias("folds"),
            first_match(error_conditions).alias("reason"),
        )
        .drop("has_scores")
    )


def unpivot_models(combined_df: DataFrame, strategies: Sequence[str]) -> DataFrame:
    """Unpivot each combined row into one row per ``model_name``, covering every fold and strategy."""
    strategy_structs = F.array(
        *(F.struct(F.lit(name).alias("model_name"), f"{name}.*") for name in strategies)
    )
    models_df = combined_df.withColumn("models", F.concat("folds", strategy_structs))
    return models_df.select("*", F.inline("models")).drop(
        "models", "folds", *strategies
    )
