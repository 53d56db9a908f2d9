"""Queries on the held-out predictions logged by training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.functions.metrics import MEDIAN_ERROR
from gapcast.layout import SITE_DAY_KEY
from gapcast.operators import evaluation
from gapcast.operators.evaluation import SPLIT_KEY, prediction_column_names
from gapcast.operators.folds import FINAL_TEST
from gapcast.operators.panel import deduplicate_site_days, drop_undated_rows
from gapcast.operators.sampling import sample_row_ids
from gapcast.plans import reports
from gapcast.queries.defaults import LAYOUT, MODEL_INPUTS, SEED
from gapcast.session import new_work_folder
from gapcast.sources.tables import load_table

ALL_METRICS = (
    "mse",
    "rmse",
    "mae",
    "max_error",
    MEDIAN_ERROR,
    "r2",
    "explained_variance",
)
FINAL_METRICS = ("mse", "rmse", "r2")
ATTRIBUTION_SAMPLE_SIZE = 200


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "fold_predictions")


def _load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "site_days")


def _load_pairs(spark: SparkSession, data_dir: str, *metadata_cols: str) -> DataFrame:
    predictions = evaluation.deduplicate_predictions(
        _load_predictions(spark, data_dir), LAYOUT.targets
    )
    joined_df = evaluation.join_ground_truth(
        predictions, _load_panel(spark, data_dir), [*metadata_cols, *LAYOUT.targets]
    )
    return evaluation.to_pairs(joined_df, LAYOUT.targets)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all seven regression metrics per run, fold, split and target."""
    return reports.report_metrics(
        _load_pairs(spark, data_dir), ALL_METRICS, new_work_folder(spark, "metrics")
    )


def approx_median_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median absolute error per run and across all runs (null ``run_id``)."""
    return evaluation.sketched_median_errors(_load_pairs(spark, data_dir))


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export predictions joined with ground truth, model inputs and calendar metadata."""
    tables = _load_predictions(spark, data_dir), _load_panel(spark, data_dir)
    return reports.export_with_inputs(
        *tables, MODEL_INPUTS, LAYOUT, new_work_folder(spark, "export")
    )


def check_prediction_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fold's predictions are unique, finite, complete and matched to panel rows."""
    return evaluation.alignment_report(
        _load_predictions(spark, data_dir), _load_panel(spark, data_dir), LAYOUT.targets
    )


def scatter_plot_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points and axis limits for predicted vs. actual scatter plots."""
    return evaluation.scatter_points(
        _load_pairs(spark, data_dir, "obs_date"), SPLIT_KEY
    )


def final_test_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the held-out year, with one row per fold model and per-target metrics pivoted to columns."""
    output_dir = new_work_folder(spark, "final-folds")
    return reports.report_final_folds(
        _load_pairs(spark, data_dir), LAYOUT.targets, FINAL_METRICS, output_dir
    )


def errors_by_site_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's test errors by site and calendar month to show where and when its models underperform."""
    pairs = drop_undated_rows(_load_pairs(spark, data_dir, *SITE_DAY_KEY)).where(
        F.col("split_name") == "test"
    )
    pairs_with_month = pairs.withColumn("obs_month", F.month("obs_date"))
    return evaluation.score_pairs(
        pairs_with_month, ["run_id", "site", "obs_month"], ["bias", "mae", "rmse"]
    )


def persistence_baseline_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fold model on the held-out year against a baseline that forward-fills the last satellite reading."""
    final_test_df = _load_predictions(spark, data_dir).where(
        F.col("split_name") == FINAL_TEST
    )
    predictions = evaluation.deduplicate_predictions(final_test_df, LAYOUT.targets)
    panel_df = deduplicate_site_days(_load_panel(spark, data_dir), LAYOUT)
    return evaluation.persistence_skill(
        predictions, panel_df, ["run_id", "fold"], LAYOUT
    )


def attribution_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of up to 200 rows per evaluated split for feature attribution."""
    return sample_row_ids(
        _load_predictions(spark, data_dir), SPLIT_KEY, ATTRIBUTION_SAMPLE_SIZE, SEED
    )


def _load_combined_predictions(
    spark: SparkSession, data_dir: str, strategy: str, *extra_cols: str
) -> DataFrame:
    scores = (
        None
        if strategy == "ensemble_simple"
        else load_table(spark, data_dir, "validation_scores")
    )
    output_dir = new_work_folder(spark, strategy)
    combined_df = reports.write_combined_predictions(
        _load_predictions(spark, data_dir), scores, LAYOUT.targets, strategy, output_dir
    )
    return combined_df.select(
        "run_id", "row_id", *extra_cols, *prediction_column_names(LAYOUT.targets)
    )


def ensemble_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each run's fold predictions on the held-out year with equal weights."""
    return _load_combined_predictions(spark, data_dir, "ensemble_simple", "n_folds")


def ensemble_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each run's fold predictions, weighted by inverse mean validation RMSE."""
    return _load_combined_predictions(spark, data_dir, "ensemble_weighted")


def ensemble_weighted_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each run's fold predictions, weighted by inverse per-target validation RMSE."""
    return _load_combined_predictions(spark, data_dir, "ensemble_weighted_per_target")


def best_per_target_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select held-out predictions from the fold with the best validation score for each target."""
    return _load_combined_predictions(
        spark,
        data_dir,
        "best_per_target",
        *(f"{target}_fold" for target in LAYOUT.targets),
    )


def final_test_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each run's fold models and three ensembles on the same held-out rows."""
    tables = (
        load_table(spark, data_dir, name)
        for name in ("fold_predictions", "validation_scores", "site_days")
    )
    return reports.report_final_test(
        *tables, LAYOUT.targets, FINAL_METRICS, new_work_folder(spark, "final-test")
    )
