"""Reports on logged predictions and scores across all training runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.functions.columns import all_of, alias_columns
from gapcast.functions.numbers import is_finite
from gapcast.functions.times import calendar_parts
from gapcast.layout import COORDINATE_COLUMNS, ROW_COLUMNS, PanelLayout
from gapcast.operators.ensembles import ENSEMBLES, unpivot_models, combine_folds
from gapcast.operators.evaluation import (
    SPLIT_KEY,
    deduplicate_predictions,
    per_fold_summary,
    prediction_column_names,
    score_pairs,
    to_pairs,
    truth_columns,
)
from gapcast.operators.features import with_features
from gapcast.operators.folds import FINAL_TEST
from gapcast.operators.panel import deduplicate_site_days
from gapcast.operators.selection import fold_weights, resolve_weight_metrics
from gapcast.session import materialize
from gapcast.sources.csv_files import write_csv
from gapcast.sources.files import Location
from gapcast.sources.sinks import (
    observed,
    write_grouped_json,
    write_report,
    write_with_quarantine,
    write_table,
)


def report_metrics(
    pairs: DataFrame, metrics: Sequence[str], output: Location
) -> DataFrame:
    """Compute metrics per run, fold, split and target, and write one JSON record per run and fold."""
    scores = materialize(score_pairs(pairs, SPLIT_KEY, metrics))
    write_grouped_json(scores, ["run_id", "fold"], "metrics", output)
    return scores


def report_final_folds(
    pairs: DataFrame, targets: Sequence[str], metrics: Sequence[str], output: Location
) -> DataFrame:
    """Write the held-out year's metrics as CSV, with one row per run and fold."""
    scores = score_pairs(
        pairs.where(F.col("split_name") == FINAL_TEST), ["run_id", "fold"], metrics
    )
    summary = materialize(per_fold_summary(scores, ["run_id"], targets, metrics))
    write_csv(summary, output)
    return summary


def export_with_inputs(
    predictions: DataFrame,
    panel: DataFrame,
    inputs: Sequence[str],
    layout: PanelLayout,
    output: Location,
) -> DataFrame:
    """Join predictions to the current panel rows' metadata, inputs and ground truth, and write CSV per split."""
    coordinate_columns = [name for name in COORDINATE_COLUMNS if name in panel.columns]
    features_df = with_features(
        deduplicate_site_days(panel, layout), inputs, layout
    ).select(
        *ROW_COLUMNS,
        *coordinate_columns,
        *alias_columns(calendar_parts("obs_date")),
        *inputs,
        *truth_columns(layout.targets),
    )
    is_matched = F.col("obs_date").isNotNull()
    joined_df, observation = observed(
        deduplicate_predictions(predictions, layout.targets).join(
            features_df, "row_id", "left"
        ),
        n_exported=F.count_if(is_matched),
        n_without_current_row=F.count_if(~is_matched),
    )
    export_df = materialize(
        joined_df.where(is_matched).select(
            *SPLIT_KEY, *features_df.columns, *prediction_column_names(layout.targets)
        )
    )
    write_csv(export_df, output, ["split_name"])
    write_report(output, observation.get)
    return export_df


def report_weights(
    scores: DataFrame, runs: DataFrame, targets: Sequence[str], output: Location
) -> DataFrame:
    """Write each run's model selection record and list the runs that fell back to their first metric."""
    fallbacks, observation = observed(
        resolve_weight_metrics(runs).where("fell_back"),
        n_runs_that_fell_back=F.count("*"),
    )
    write_table(fallbacks, output / "fallbacks")
    write_report(output, observation.get)
    weights = materialize(fold_weights(scores, runs, targets))
    write_grouped_json(
        weights,
        ["run_id", "weight_metric", "direction"],
        "weights",
        output / "selections",
    )
    return weights


def write_combined_predictions(
    predictions: DataFrame,
    scores: DataFrame | None,
    targets: Sequence[str],
    strategy: str,
    output: Location,
) -> DataFrame:
    """Write one strategy's final-test predictions and quarantine invalid rows."""
    combined_df = combine_folds(predictions, scores, targets, [strategy])
    return write_with_quarantine(
        combined_df.select("*", f"{strategy}.*").drop(strategy, "folds"), output
    ).accepted


def report_final_test(
    predictions: DataFrame,
    scores: DataFrame,
    panel: DataFrame,
    targets: Sequence[str],
    metrics: Sequence[str],
    output: Location,
) -> DataFrame:
    """Evaluate each run's folds and ensembles on the same held-out rows, and write the rows and metrics."""
    invalid_label_reason = F.when(~all_of(map(is_finite, targets)), "no_finite_truth")
    labelled_df = (
        combine_folds(predictions, scores, targets, ENSEMBLES)
        .join(panel.select("row_id", *targets), "row_id", "left")
        .select(
            "run_id",
            "row_id",
            *targets,
            *ENSEMBLES,
            "folds",
            F.coalesce("reason", invalid_label_reason).alias("reason"),
        )
    )
    valid_df = write_with_quarantine(labelled_df, output / "predictions").accepted
    pairs = to_pairs(unpivot_models(valid_df, ENSEMBLES), targets)
    test_scores = materialize(score_pairs(pairs, ["run_id", "model_name"], metrics))
    write_grouped_json(test_scores, ["run_id"], "metrics", output / "summaries")
    return test_scores
