"""Evaluate held-out predictions against ground truth: alignment checks, metrics, and plot data.

Predictions are in wide format, with one ``<target>_pred`` per target, and join to the panel on ``row_id``.
Metrics are computed on long-format *pairs*: one row per prediction and target, with ``actual`` and ``predicted``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcast.errors import require_columns
from gapcast.functions.columns import all_of, alias_columns, stack_rows
from gapcast.functions.metrics import (
    MEDIAN_ERROR,
    ONE_PASS_METRICS,
    validate_metrics,
    rmse,
)
from gapcast.functions.names import fold_number
from gapcast.functions.numbers import finite_or_null, is_finite
from gapcast.functions.times import calendar_parts
from gapcast.layout import PanelLayout
from gapcast.operators.features import last_observed
from gapcast.operators.skew import exact_median, join_by_group
from gapcast.session import materialize

SPLIT_KEY = ("run_id", "fold", "split_name")


def prediction_column_names(targets: Sequence[str]) -> list[str]:
    return [f"{target}_pred" for target in targets]


def prediction_schema(targets: Sequence[str]) -> str:
    prediction_fields = "".join(
        f", {name} double" for name in prediction_column_names(targets)
    )
    return f"run_id bigint, fold string, split_name string, row_id bigint{prediction_fields}"


def truth_columns(targets: Sequence[str]) -> list[Column]:
    return [F.col(target).alias(f"{target}_true") for target in targets]


def all_predictions_finite(targets: Sequence[str]) -> Column:
    return all_of(map(is_finite, prediction_column_names(targets)))


def deduplicate_predictions(
    predictions: DataFrame, targets: Sequence[str]
) -> DataFrame:
    """Deduplicate logged predictions by split and ``row_id``, replacing non-finite values with null."""
    names = prediction_column_names(targets)
    require_columns(
        predictions.columns, (*SPLIT_KEY, "row_id", *names), "the predictions"
    )
    return predictions.groupBy(*SPLIT_KEY, "row_id").agg(
        *(F.max(finite_or_null(n)).alias(n) for n in names)
    )


def join_ground_truth(
    predictions: DataFrame, panel: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Inner join predictions to the given ``columns`` of ``panel`` on ``row_id``."""
    require_columns(panel.columns, ("row_id", *columns), "the panel")
    return predictions.join(panel.select("row_id", *columns), "row_id")


def to_pairs(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Unpivot to one actual/predicted pair per row and target, keeping pairs where both values are finite."""
    pair_columns = {
        target: {"actual": target, "predicted": f"{target}_pred"} for target in targets
    }
    pairs = df.select("*", stack_rows("target_name", pair_columns)).drop(
        *targets, *prediction_column_names(targets)
    )
    return pairs.where(is_finite("actual") & is_finite("predicted"))


def score_pairs(
    pairs: DataFrame, by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows`` and one column per metric for each group and target."""
    validate_metrics(metrics)
    keys = [*by, "target_name"]
    actual = F.col("actual")
    predicted = F.col("predicted")
    if MEDIAN_ERROR in metrics:
        pairs = materialize(pairs.select(*keys, actual, predicted))
    one_pass_aggs = {
        name: ONE_PASS_METRICS[name](actual, predicted)
        for name in metrics
        if name != MEDIAN_ERROR
    }
    scores = pairs.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), *alias_columns(one_pass_aggs)
    )
    if MEDIAN_ERROR in metrics:
        errors = pairs.select(*keys, F.abs(actual - predicted).alias(MEDIAN_ERROR))
        scores = join_by_group(scores, exact_median(errors, keys, MEDIAN_ERROR), keys)
    return scores.select(*keys, "n_rows", *dict.fromkeys(metrics))


def per_fold_summary(
    scores: DataFrame,
    run_keys: Sequence[str],
    targets: Sequence[str],
    metrics: Sequence[str],
) -> DataFrame:
    """Pivot the scores of a single split to one row per fold, with ``<target>_<metric>`` columns."""
    pivot_aggs = {
        f"{target}_{metric}": F.max(
            F.when(F.col("target_name") == target, F.col(metric))
        )
        for target in targets
        for metric in metrics
    }
    return scores.groupBy(*run_keys, "fold").agg(
        fold_number("fold").alias("fold_step"), *alias_columns(pivot_aggs)
    )


def scatter_points(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return dated pairs with their month, ISO week, and axis limits covering all pairs in the same plot."""
    plot_keys = [*by, "target_name"]
    points = materialize(
        pairs.where(F.col("obs_date").isNotNull()).select(
            *plot_keys, "row_id", "actual", "predicted", "obs_date"
        )
    )
    low = F.min(F.least("actual", "predicted"))
    high = F.max(F.greatest("actual", "predicted"))
    margin = (low == high).cast("double")
    limits = points.groupBy(*plot_keys).agg(
        (low - margin).alias("axis_min"), (high + margin).alias("axis_max")
    )
    date_parts = calendar_parts("obs_date")
    return join_by_group(
        points.withColumns({n: date_parts[n] for n in ("obs_month", "iso_week")}),
        limits,
        plot_keys,
    )


def alignment_report(
    predictions: DataFrame, panel: DataFrame, targets: Sequence[str]
) -> DataFrame:
    """Count duplicate, unmatched and non-finite predictions per split, plus missing final-test rows.

    A fold's missing count is the run's distinct row count minus its own, which avoids comparing folds pairwise.
    """
    row_stats = materialize(
        predictions.groupBy(*SPLIT_KEY, "row_id").agg(
            F.count("*").alias("copies"),
            F.bool_and(all_predictions_finite(targets)).alias("is_finite"),
        )
    )
    split_stats = (
        row_stats.join(
            panel.select("row_id", F.lit(True).alias("is_known")), "row_id", "left"
        )
        .groupBy(*SPLIT_KEY)
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_distinct"),
            F.count_if(F.col("is_known").isNull()).alias("n_unknown"),
            F.count_if(~F.col("is_finite")).alias("n_non_finite"),
        )
    )
    expected_counts = (
        row_stats.where(F.col("split_name") == "final_test")
        .groupBy("run_id", "split_name")
        .agg(F.count_distinct("row_id").alias("n_expected"))
    )
    violations = {
        "n_repeated": F.col("n_rows") - F.col("n_distinct"),
        "n_unknown": F.col("n_unknown"),
        "n_non_finite": F.col("n_non_finite"),
        "n_missing": F.coalesce(F.col("n_expected") - F.col("n_distinct"), F.lit(0)),
    }
    return join_by_group(
        split_stats, expected_counts, ["run_id", "split_name"], "left"
    ).select(
        *SPLIT_KEY,
        "n_rows",
        *alias_columns(violations),
        all_of(n == 0 for n in violations.values()).alias("is_valid"),
    )


def persistence_skill(
    predictions: DataFrame, deduped: DataFrame, by: Sequence[str], layout: PanelLayout
) -> DataFrame:
    """Compare model RMSE with a persistence baseline (the forward-filled satellite reading) on the same rows."""
    baselines = {
        f"{target}_carried": last_observed(s)
        for target, s in layout.sensor_of_target.items()
    }
    joined = join_ground_truth(
        predictions, deduped.withColumns(baselines), [*layout.targets, *baselines]
    )
    value_columns = {
        t: {"actual": t, "model": f"{t}_pred", "baseline": f"{t}_carried"}
        for t in layout.targets
    }
    model_rmse, baseline_rmse = (
        rmse(F.col("actual"), F.col(name)) for name in ("model", "baseline")
    )
    return (
        joined.select(*by, stack_rows("target_name", value_columns))
        .where(all_of(map(is_finite, ("actual", "model", "baseline"))))
        .groupBy(*by, "target_name")
        .agg(
            F.count("*").alias("n_rows"),
            model_rmse.alias("model_rmse"),
            baseline_rmse.alias("baseline_rmse"),
            (1 - F.try_divide(model_rmse, baseline_rmse)).alias("skill"),
        )
    )


def sketched_median_errors(pairs: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate the median absolute error per run and overall in one pass; rank error is at most ``1 / accuracy``."""
    pooled_keys = ["split_name", "target_name"]
    return pairs.groupingSets(
        [["run_id", *pooled_keys], pooled_keys], "run_id", *pooled_keys
    ).agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx(
            F.abs(F.col("actual") - F.col("predicted")), 0.5, accuracy
        ).alias(MEDIAN_ERROR),
    )
