"""Model selection queries over the validation scores logged by training runs."""

from pyspark.sql import DataFrame, SparkSession

from gapcast.operators import selection
from gapcast.plans.reports import report_weights
from gapcast.queries.defaults import LAYOUT
from gapcast.session import new_work_folder
from gapcast.sources.tables import load_table

TARGET_WEIGHTS = {
    "diatoms_ug_per_l": 0.5,
    "cyanobacterial_ug_per_l": 0.3,
    "others_ug_per_l": 0.2,
}


def _load_scores_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "validation_scores"), load_table(
        spark, data_dir, "training_runs"
    )


def metric_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each fold's validation metrics to one column per target."""
    return selection.comparison_chart(
        load_table(spark, data_dir, "validation_scores"), LAYOUT.targets
    )


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each fold's scores into a single score using its run's selection settings."""
    folds = selection.score_folds(
        *_load_scores_and_runs(spark, data_dir), LAYOUT.targets
    )
    return folds.where("has_metric").drop("has_metric", "direction")


def best_fold_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best fold under its selection settings, or the reason selection failed."""
    return selection.best_overall(
        *_load_scores_and_runs(spark, data_dir), LAYOUT.targets
    )


def best_fold_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best fold for each run and target."""
    return selection.best_per_target(
        *_load_scores_and_runs(spark, data_dir), LAYOUT.targets
    )


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global and per-target ensemble weights for each run's folds."""
    weights = report_weights(
        *_load_scores_and_runs(spark, data_dir),
        LAYOUT.targets,
        new_work_folder(spark, "weights")
    )
    return weights.select(
        "run_id",
        "fold",
        "target_name",
        "weight_metric",
        "target_weight",
        "global_weight",
    )


def tuning_objectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, weighted and worst RMSE for logged tuning trials and flag each fold's best trial."""
    scores = load_table(spark, data_dir, "validation_scores")
    return selection.trial_objectives(scores, LAYOUT.targets, "rmse", TARGET_WEIGHTS)
