"""Queries that fit and tune models on the daily panel."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapcast.functions.columns import lookup, alias_columns
from gapcast.functions.numbers import floor_at_zero
from gapcast.layout import ROW_COLUMNS
from gapcast.models.explain import top_contributions
from gapcast.models.learner import Learner, ModelSettings
from gapcast.models.params import BoostingParams
from gapcast.models.tuning import STANDARD_SEARCH_SPACE, TuningSettings
from gapcast.operators.evaluation import (
    prediction_column_names,
    to_pairs,
    truth_columns,
)
from gapcast.operators.features import (
    SEASONAL_FEATURES,
    FeatureSelection,
    last_observed_names,
)
from gapcast.operators.folds import Fold, explode_by_fold
from gapcast.operators.targets import SCALES, Scale, TargetSettings
from gapcast.plans import experiments
from gapcast.plans.features import publish_features
from gapcast.plans.nowcast import NowcastSettings, nowcast_from_raw
from gapcast.plans.packaging import PackagingSettings, package_run_folders
from gapcast.plans.scoring import ScoringSettings, score_panel
from gapcast.plans.training import EvaluatedSplit, TrainingRun, TrainingSettings, train
from gapcast.queries.datasets import standard_features
from gapcast.queries.defaults import LAYOUT, MODEL_INPUTS, ROLLING
from gapcast.session import new_work_folder
from gapcast.sources.bundles import BundleInput
from gapcast.sources.files import Location
from gapcast.sources.tables import load_table, table_path
from gapcast.sources.versions import DatasetInput, PanelInput

SMALL_TREE_PARAMS = {
    "n_rounds": 20,
    "max_depth": 2,
    "learning_rate": 0.1,
    "early_stopping_rounds": 5,
}
FULL_TREE_PARAMS = {
    "n_rounds": 500,
    "max_depth": 6,
    "learning_rate": 0.05,
    "subsample": 0.8,
    "colsample_bytree": 0.8,
    "early_stopping_rounds": 50,
}
SMALL_PER_TARGET_SETTINGS = ModelSettings(
    "per_target", params_by_target=dict.fromkeys(LAYOUT.targets, SMALL_TREE_PARAMS)
)
QUICK_TUNING_SETTINGS = TuningSettings(
    n_trials=2,
    search_space={
        name: STANDARD_SEARCH_SPACE[name]
        for name in ("n_rounds", "learning_rate", "max_depth")
    },
)
RECENT_FOLD = Fold(val_year=2022, test_year=2024)
SQRT_SCALE = Scale(forward=F.sqrt, inverse=lambda output: floor_at_zero(output) ** 2)


def _load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "site_days")


def _prepare_training_settings(spark: SparkSession, data_dir: str) -> TrainingSettings:
    """Publish the feature dataset and return settings for a new run on the registered version."""
    feature_settings = standard_features(spark, data_dir)
    version = publish_features(spark, feature_settings).location.name
    dataset = DatasetInput(
        None,
        feature_settings.output.base_path,
        feature_settings.output.registry_path,
        version,
    )
    return TrainingSettings(
        dataset, new_work_folder(spark, "run").path, model=SMALL_PER_TARGET_SETTINGS
    )


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training and return metrics per fold and split, plus ensemble metrics on the holdout year."""
    return train(spark, _prepare_training_settings(spark, data_dir))


def _run_training(spark: SparkSession, settings: TrainingSettings) -> TrainingRun:
    run = TrainingRun(spark, settings)
    run.fit(run.pending_folds())
    run.finish()
    return run


def train_with_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each fold with the better of two tuning trials and return the metrics and selected hyperparameters."""
    model_settings = ModelSettings(params=FULL_TREE_PARAMS)
    tuning = TuningSettings(n_trials=2)
    run = _run_training(
        spark,
        replace(
            _prepare_training_settings(spark, data_dir),
            model=model_settings,
            tuning=tuning,
        ),
    )
    sampling_aliases = {"row_share": "subsample", "feature_share": "colsample_bytree"}
    penalty_aliases = {"l2_penalty": "reg_lambda", "l1_penalty": "reg_alpha"}
    best_trials = run.trials().where("is_best").withColumnRenamed("fold", "model_name")
    best_trials = best_trials.select(
        "model_name",
        *QUICK_TUNING_SETTINGS.search_space,
        *alias_columns(sampling_aliases | penalty_aliases),
        "objective",
    )
    return run.finish().drop("is_best").join(best_trials, "model_name", "left")


def train_with_hooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with exporter and explainer hooks and return each fold's predictions with their top contributing feature."""
    settings = _prepare_training_settings(spark, data_dir)
    key_columns = ["model_name", "split_name", "row_id"]

    def export_predictions(split: EvaluatedSplit) -> None:
        pairs = to_pairs(split.rows, list(split.output_names)).select(
            *key_columns, "target_name", "actual", "predicted"
        )
        pairs.withColumnRenamed("predicted", "prediction").write.parquet(
            f"{split.folder}/pairs/{split.split_name}"
        )

    def export_contributions(split: EvaluatedSplit) -> None:
        top_contributions(split.rows, split.models, key_columns).write.parquet(
            f"{split.folder}/causes/{split.split_name}"
        )

    train(spark, settings, exporter=export_predictions, explainer=export_contributions)
    pairs, contributions = (
        spark.read.parquet(f"{settings.output_path}/fold_*/{name}/*")
        for name in ("pairs", "causes")
    )
    return pairs.join(contributions, [*key_columns, "target_name"]).withColumnRenamed(
        "model_name", "fold"
    )


def _package_run(run: TrainingRun) -> Location:
    bundles_folder = new_work_folder(run.spark, "bundles")
    package_run_folders(
        run.spark,
        PackagingSettings(run.folder.parent.path, bundles_folder.path, run.folder.name),
    )
    return bundles_folder / run.folder.name


def _score_all_days(
    bundle_folder: Location, data_dir: str, *extra_strategies: str, **options: object
) -> DataFrame:
    panel = PanelInput(table_path(data_dir, "site_days"))
    settings = ScoringSettings(
        BundleInput(bundle_folder.path),
        panel,
        "all",
        keep_model_inputs=False,
        **options,
    )
    return score_panel(bundle_folder.spark, settings, extra_strategies)


def score_packaged_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw rows with a copy of a run's bundle and join the run's exported predictions for comparison."""
    run = _run_training(spark, _prepare_training_settings(spark, data_dir))
    bundle_copy = new_work_folder(spark, "delivered-bundle")
    _package_run(run).copy_to(bundle_copy)
    best_fold = run.finish().where("is_best").first().model_name
    ensemble = "ensemble_weighted_per_target"
    prediction_columns = prediction_column_names(LAYOUT.targets)
    exported_columns = [f"{target}_exported" for target in LAYOUT.targets]
    exports = run.exports().withColumnsRenamed(
        dict(zip(prediction_columns, exported_columns))
    )
    strategy_by_model = {best_fold: "best_overall", ensemble: ensemble}
    strategy_exports = exports.where(
        F.col("model_name").isin(*strategy_by_model)
    ).withColumn("strategy", lookup("model_name", strategy_by_model))
    scored = _score_all_days(bundle_copy, data_dir, ensemble, strategy="best_overall")
    return scored.join(strategy_exports, ["row_id", "strategy"], "left").select(
        "strategy", *ROW_COLUMNS, *prediction_columns, *exported_columns
    )


def train_custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a square-root target transform in the public registry, train a bundle and return holdout predictions."""
    SCALES["square_root"] = SQRT_SCALE
    model_settings = replace(
        SMALL_PER_TARGET_SETTINGS,
        targets=TargetSettings(dict.fromkeys(LAYOUT.targets, "square_root")),
    )
    run = _run_training(
        spark,
        replace(
            _prepare_training_settings(spark, data_dir),
            model=model_settings,
            folds=(RECENT_FOLD,),
        ),
    )
    holdout = explode_by_fold(run.samples, run.folds, ("val", "test"))
    ground_truth = holdout.select(
        "row_id", "split_name", *truth_columns(LAYOUT.targets)
    )
    output_columns = [
        f"{target}_{suffix}"
        for suffix in ("output", "pred")
        for target in LAYOUT.targets
    ]
    scored = _score_all_days(_package_run(run), data_dir, keep_outputs=True)
    return ground_truth.join(scored.select("row_id", *output_columns), "row_id")


def resume_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two folds, fit the rest in a second attempt, and validate all folds' reloaded models."""
    settings = _prepare_training_settings(spark, data_dir)
    initial_run = TrainingRun(spark, settings)
    initial_run.fit(initial_run.pending_folds()[:2])
    resumed_run = TrainingRun(spark, settings)
    resumed_run.fit(resumed_run.pending_folds())
    return resumed_run.validate_saved_models().select(
        "fold", "target_name", "attempt", "n_train", "n_val", "baseline_rmse", "rmse"
    )


def raw_to_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run degradation, feature engineering, training and packaging, and return each site's latest nowcast."""
    features = FeatureSelection(
        include=(*last_observed_names(LAYOUT.gap_sensors), *SEASONAL_FEATURES)
    )
    paths = table_path(data_dir, "site_days"), new_work_folder(spark, "nowcast").path
    nowcasts = nowcast_from_raw(
        spark, NowcastSettings(*paths, ROLLING, features, SMALL_PER_TARGET_SETTINGS)
    )
    return nowcasts.select(*ROW_COLUMNS, *prediction_column_names(LAYOUT.targets))


def _fit_recent_fold(
    spark: SparkSession, data_dir: str, model_settings: ModelSettings
) -> DataFrame:
    inputs = FeatureSelection(
        include=tuple(model_settings.targets.references.values())
    ).inputs(LAYOUT, ROLLING)
    learner = Learner(LAYOUT.targets, inputs, model_settings)
    return experiments.fit_one_fold(
        _load_panel(spark, data_dir),
        RECENT_FOLD,
        learner,
        LAYOUT,
        new_work_folder(spark, "fold"),
    )


def _predict_recent_fold(
    spark: SparkSession, data_dir: str, model_settings: ModelSettings
) -> DataFrame:
    output_columns = [
        "row_id",
        "split_name",
        *truth_columns(LAYOUT.targets),
        *prediction_column_names(LAYOUT.targets),
    ]
    return _fit_recent_fold(spark, data_dir, model_settings).select(*output_columns)


def train_multi_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions of one fold's full-size models with shared hyperparameters and joint early stopping."""
    return _predict_recent_fold(spark, data_dir, ModelSettings(params=FULL_TREE_PARAMS))


def train_log_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on each target's log delta from the last satellite observation and return holdout predictions."""
    model_settings = replace(
        SMALL_PER_TARGET_SETTINGS,
        targets=TargetSettings.change_from_last_reading(LAYOUT),
    )
    return _predict_recent_fold(spark, data_dir, model_settings)


def train_log_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on total algae and two log fractions and return holdout predictions."""
    model_settings = ModelSettings(
        params=SMALL_TREE_PARAMS, targets=TargetSettings(remainder="others_ug_per_l")
    )
    return _predict_recent_fold(spark, data_dir, model_settings)


def train_mixed_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions with per-target hyperparameters, cyanobacteria as a log delta and the rest absolute."""
    diatoms, cyanobacteria, others = LAYOUT.targets
    target_settings = TargetSettings.change_from_last_reading(LAYOUT, [cyanobacteria])
    no_subsampling_params = FULL_TREE_PARAMS | {
        "subsample": 1.0,
        "colsample_bytree": 1.0,
    }
    params_by_target = {
        diatoms: no_subsampling_params,
        cyanobacteria: no_subsampling_params,
        others: SMALL_TREE_PARAMS,
    }
    return _fit_recent_fold(
        spark,
        data_dir,
        ModelSettings("per_target", {}, params_by_target, target_settings),
    ).select(
        "row_id",
        "split_name",
        F.col(target_settings.references[cyanobacteria]).alias("reference_value"),
        *truth_columns(LAYOUT.targets),
        F.col(f"{cyanobacteria}_output").alias("log_delta"),
        *prediction_column_names(LAYOUT.targets),
    )


def train_site_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train separate models for each site and predict that site's holdout year."""
    params = BoostingParams.of(SMALL_TREE_PARAMS, {"early_stopping_rounds": None})
    output_folder = new_work_folder(spark, "site-models")
    return experiments.train_each_site(
        _load_panel(spark, data_dir), MODEL_INPUTS, params, LAYOUT, output_folder
    )


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation error with default features, with seasonal features added, and without the s3 instrument."""
    s3_sensors = LAYOUT.sensor_groups["s3"]
    feature_sets = {
        "default": FeatureSelection(),
        "seasonal": FeatureSelection(include=SEASONAL_FEATURES),
        "no_s3": FeatureSelection(exclude=(*s3_sensors, *ROLLING.names(s3_sensors))),
    }
    inputs = {
        name: feature_set.inputs(LAYOUT, ROLLING)
        for name, feature_set in feature_sets.items()
    }
    output_folder = new_work_folder(spark, "experiments")
    metrics = experiments.compare_inputs(
        _load_panel(spark, data_dir),
        RECENT_FOLD,
        inputs,
        SMALL_PER_TARGET_SETTINGS,
        LAYOUT,
        output_folder,
    )
    return metrics.select(
        "experiment",
        "target_name",
        "n_features",
        "n_train",
        "n_val",
        "baseline_rmse",
        "rmse",
    )


def _run_tuning_trials(
    spark: SparkSession,
    data_dir: str,
    model_settings: ModelSettings,
    tuning: TuningSettings,
    folds: list[Fold] | None = None,
) -> DataFrame:
    learner = Learner(LAYOUT.targets, MODEL_INPUTS, model_settings)
    output_folder = new_work_folder(spark, "tuning")
    return experiments.tune_folds(
        _load_panel(spark, data_dir), folds, learner, tuning, LAYOUT, output_folder
    )


def tune_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two trials of shared hyperparameters per fold, scored by mean validation RMSE across targets."""
    return _run_tuning_trials(
        spark, data_dir, ModelSettings(params=FULL_TREE_PARAMS), QUICK_TUNING_SETTINGS
    ).select(
        "fold",
        "trial",
        "n_train",
        "n_val",
        "baseline",
        *QUICK_TUNING_SETTINGS.search_space,
        "objective",
        "is_best",
    )


def tune_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two trials per target on one fold, scored by that target's validation RMSE."""
    return _run_tuning_trials(
        spark, data_dir, SMALL_PER_TARGET_SETTINGS, QUICK_TUNING_SETTINGS, [RECENT_FOLD]
    ).select(
        F.col("targets")[0].alias("target_name"),
        "trial",
        "n_train",
        "n_val",
        F.col("baseline").alias("baseline_rmse"),
        *QUICK_TUNING_SETTINGS.search_space,
        F.col("objective").alias("rmse"),
        "is_best",
    )


def tune_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 20 trials per fold over the full search space, using earlier scores to propose later trials."""
    tuning = TuningSettings(n_trials=20, n_random=8, wave_size=6)
    trials = _run_tuning_trials(
        spark, data_dir, ModelSettings(params={"early_stopping_rounds": 50}), tuning
    )
    return trials.select(
        "fold",
        "trial",
        F.when(F.col("trial") < tuning.n_random, "random")
        .otherwise("adaptive")
        .alias("proposal"),
        "n_train",
        "n_val",
        "baseline",
        *tuning.search_space,
        "best_round",
        "objective",
        F.min("objective")
        .over(Window.partitionBy("fold").orderBy("trial"))
        .alias("best_so_far"),
        "is_best",
    )
