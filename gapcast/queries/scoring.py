"""Queries that score the daily panel with packaged model bundles and explain the predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.functions.names import fold_number
from gapcast.layout import ROW_COLUMNS
from gapcast.models import explain
from gapcast.models.bundle import ModelBundle
from gapcast.operators.ensembles import STRATEGIES
from gapcast.operators.evaluation import prediction_column_names, score_pairs, to_pairs
from gapcast.operators.features import last_observed_names
from gapcast.operators.folds import FINAL_TEST_YEAR
from gapcast.operators.panel import is_sample
from gapcast.plans import scoring
from gapcast.plans.features import build_training_samples
from gapcast.queries.defaults import LAYOUT, MODEL_INPUTS, SEED
from gapcast.session import new_work_folder
from gapcast.sources.bundles import BundleInput
from gapcast.sources.sinks import write_table
from gapcast.sources.tables import load_table, table_path
from gapcast.sources.versions import PanelInput

PREDICTIONS = prediction_column_names(LAYOUT.targets)
EARLY_STOPPING_PATIENCE = 5
START_DATE = "2024-01-01"


def _load_panel_and_bundle(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ModelBundle]:
    bundle = BundleInput(table_path(data_dir, "bundle_models"), "absolute").load(spark)
    return load_table(spark, data_dir, "site_days"), bundle


def _score(
    spark: SparkSession, data_dir: str, bundle_name: str, **options: object
) -> DataFrame:
    settings = scoring.ScoringSettings(
        BundleInput(table_path(data_dir, "bundle_models"), bundle_name),
        PanelInput(table_path(data_dir, "site_days")),
        output_path=new_work_folder(spark, "predictions").path,
        **options,
    )
    return scoring.score_panel(spark, settings)


def score_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each site's latest day with the best fold and include the input features."""
    scored = _score(
        spark,
        data_dir,
        "absolute",
        mode="latest",
        strategy="best_overall",
        extra_features=MODEL_INPUTS,
    )
    return scored.select(*ROW_COLUMNS, "fold", *MODEL_INPUTS, *PREDICTIONS)


def score_from_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all days from 2024 onward with the weighted ensemble and include calendar metadata."""
    scored = _score(
        spark,
        data_dir,
        "absolute",
        mode="from_date",
        start_date=START_DATE,
        strategy="ensemble_weighted",
    )
    return scored.select(*scoring.metadata_columns(scored, LAYOUT), *PREDICTIONS)


def score_log_delta_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score gap days with each target's best model of the log delta from the last observation."""
    scored = _score(
        spark, data_dir, "log_delta", mode="gaps", strategy="best_per_target"
    )
    return scored.select(
        *ROW_COLUMNS, *last_observed_names(LAYOUT.gap_sensors), *PREDICTIONS
    )


def score_log_fractions_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score gap days with total-algae and log-fraction models, averaging concentrations across folds."""
    scored = _score(
        spark,
        data_dir,
        "log_fractions",
        mode="gaps",
        strategy="ensemble_simple",
        keep_model_inputs=False,
    )
    return scored.select(*ROW_COLUMNS, *PREDICTIONS)


def score_all_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score gap days with each of the five fold selection and ensembling strategies."""
    panel, bundle = _load_panel_and_bundle(spark, data_dir)
    scored = bundle.score_each(
        scoring.gap_rows(panel, bundle.inputs, LAYOUT), STRATEGIES
    )
    return scored.select("strategy", *ROW_COLUMNS, *PREDICTIONS)


def fill_sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute gap days in each site's satellite algae time series with nowcasts."""
    return write_table(
        scoring.fill_gaps(*_load_panel_and_bundle(spark, data_dir)),
        new_work_folder(spark, "filled"),
    )


def evaluate_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bundle's regression metrics on the panel by fold, target and year."""
    panel, bundle = _load_panel_and_bundle(spark, data_dir)
    samples = build_training_samples(panel, bundle.inputs, LAYOUT).withColumn(
        "obs_year", F.year("obs_date")
    )
    pairs = to_pairs(bundle.score_folds(samples), LAYOUT.targets)
    metrics = ["mse", "rmse", "mae", "r2"]
    scores = score_pairs(pairs, ["fold", "obs_year"], metrics)
    return scores.select("fold", "target_name", "obs_year", "n_rows", *metrics)


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's learning curve on its validation year, up to the early stopping round."""
    panel, bundle = _load_panel_and_bundle(spark, data_dir)
    samples = build_training_samples(panel, bundle.inputs, LAYOUT).withColumn(
        "fold", F.explode(F.lit(list(bundle.models)))
    )
    curves = explain.learning_curves(
        samples.where(fold_number("fold") == F.year("obs_date")), bundle.models
    )
    return explain.apply_early_stopping(curves, EARLY_STOPPING_PATIENCE)


def shapley_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature Shapley values for each site's latest nowcast from the best fold."""
    panel, bundle = _load_panel_and_bundle(spark, data_dir)
    latest_rows = scoring.latest_rows(panel, bundle.inputs, LAYOUT)
    return explain.shapley_contributions(
        latest_rows, bundle.best_models, ["site", "row_id"]
    ).select(
        "site",
        "target_name",
        "feature",
        "row_id",
        "contribution",
        "base_value",
        "prediction",
    )


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the best fold's features by mean absolute Shapley value over all samples in each year."""
    panel, bundle = _load_panel_and_bundle(spark, data_dir)
    samples = build_training_samples(panel, bundle.inputs, LAYOUT).withColumn(
        "obs_year", F.year("obs_date")
    )
    contributions = explain.shapley_contributions(
        samples, bundle.best_models, ["obs_year"]
    )
    return explain.rank_contributions(contributions, ["obs_year"])


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation feature importance for the best fold on the holdout year."""
    panel, bundle = _load_panel_and_bundle(spark, data_dir)
    up_to_year_end = panel.where(F.col("obs_date") <= date(FINAL_TEST_YEAR, 12, 31))
    holdout = scoring.build_features_from_date(
        up_to_year_end, date(FINAL_TEST_YEAR, 1, 1), bundle.inputs, LAYOUT
    )
    return explain.permutation_importances(
        holdout.where(is_sample(LAYOUT)), bundle.best_models, SEED
    )
