import gc
import pickle
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapcast.errors import DataError, SettingsError
from gapcast.models import boosting, predict
from gapcast.models.boosting import boosted_trees, fit_boosted_trees
from gapcast.models.learner import Learner, ModelSettings
from gapcast.models.params import BoostingParams, FitSpec, TrainingHistory
from gapcast.models.passes import run_pass, with_outputs
from gapcast.models.trees import TreeModel
from gapcast.session import get_checkpoint_folder
from gapcast.sources.files import Location
from tests.builders import NAN, table

INPUT_COLUMNS = ("x0", "x1", "x2")
N_TRAIN = 400


@pytest.fixture(scope="module")
def data() -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels. Low cardinality makes binning lossless, and a missing ``x1`` is predictive."""
    rng = np.random.default_rng(5)
    matrix = rng.integers(-10, 10, size=(3, 600)).astype(float)
    matrix[rng.random(matrix.shape) < 0.2] = NAN
    label = (
        np.nan_to_num(matrix[0], nan=-8) ** 2 / 10
        + 6 * np.isnan(matrix[1])
        + rng.normal(size=600)
    )
    return matrix, label


@pytest.fixture(scope="module")
def rows(spark, data):
    matrix, label = data
    records = [
        ("f", "train" if i < N_TRAIN else "val", i, *matrix[:, i], label[i])
        for i in range(len(label))
    ]
    schema = "fold string, split_name string, row_id int, x0 double, x1 double, x2 double, y double"
    return table(spark, schema, *records)


def predict_tree_by_brute_force(
    matrix: np.ndarray, residuals: np.ndarray, depth: int, params: BoostingParams
) -> np.ndarray:
    """Fit a reference regression tree by exhaustive split search and return its predictions."""

    def soft_threshold_sum(values: np.ndarray) -> float:
        return np.sign(values.sum()) * max(abs(values.sum()) - params.reg_alpha, 0)

    def node_score(values: np.ndarray) -> float:
        return soft_threshold_sum(values) ** 2 / (len(values) + params.reg_lambda)

    split_masks = [
        (x <= threshold) | (np.isnan(x) & missing_left)
        for x in matrix
        for threshold in np.unique(x)
        for missing_left in (False, True)
    ]
    valid_masks = (
        [
            mask
            for mask in split_masks
            if min(mask.sum(), (~mask).sum()) >= params.min_child_weight
        ]
        if depth
        else []
    )
    gains = [
        node_score(residuals[mask])
        + node_score(residuals[~mask])
        - node_score(residuals)
        for mask in valid_masks
    ]
    predictions = np.full(
        len(residuals),
        params.learning_rate
        * soft_threshold_sum(residuals)
        / (len(residuals) + params.reg_lambda),
    )
    if max(gains, default=0) > params.gamma:
        for mask in (valid_masks[np.argmax(gains)], ~valid_masks[np.argmax(gains)]):
            predictions[mask] = predict_tree_by_brute_force(
                matrix[:, mask], residuals[mask], depth - 1, params
            )
    return predictions


@pytest.mark.parametrize("cells_per_copy", [0, boosting.MAX_CELLS_PER_COPY])
def test_both_execution_strategies_match_reference_boosting(
    rows, data, monkeypatch, cells_per_copy
):
    monkeypatch.setattr(boosting, "MAX_CELLS_PER_COPY", cells_per_copy)
    params = BoostingParams(
        5, 3, 0.5, reg_lambda=2.0, reg_alpha=0.5, gamma=3.0, min_child_weight=4
    )
    (result,) = fit_boosted_trees(rows, [FitSpec("f", INPUT_COLUMNS, ("y",), params)])
    matrix = data[0][:, :N_TRAIN]
    label = data[1][:N_TRAIN]
    expected = np.full(N_TRAIN, label.mean())
    for _ in range(params.n_rounds):
        expected += predict_tree_by_brute_force(
            matrix, label - expected, params.max_depth, params
        )
    np.testing.assert_allclose(result.models["y"].predict(matrix), expected, atol=1e-5)


def test_fits_stop_early_and_predict_with_best_round(rows, data):
    early_stopping_params = BoostingParams(200, 4, 0.6, early_stopping_rounds=3)
    subsample_params = BoostingParams(30, 3, 0.1, subsample=0.8)
    specs = [
        FitSpec("f", INPUT_COLUMNS, ("y",), early_stopping_params),
        FitSpec("f", ("x1", "x0"), ("y",), subsample_params),
    ]
    stopped_result, full_result = fit_boosted_trees(rows, specs)
    assert (
        stopped_result.progress.stopped_early
        and len(stopped_result.progress.val_curve)
        == stopped_result.progress.best_round + 3
    )
    assert (
        len(full_result.models["y"].trees) == len(full_result.progress.val_curve) == 30
    )

    matrix = data[0][:, N_TRAIN:]
    label = data[1][N_TRAIN:]
    for result in (stopped_result, full_result):
        model = TreeModel.from_record(result.models["y"].to_record())
        rmse = np.sqrt(
            np.mean((model.predict(model.own_rows(matrix, INPUT_COLUMNS)) - label) ** 2)
        )
        assert 0.5 * label.std() > rmse == pytest.approx(result.progress.best_score)


def test_deep_tree_grows_one_leaf_per_bin(spark):
    df = spark.range(8192).selectExpr(
        "'f' AS fold", "'train' AS split_name", "id AS row_id", "double(id) AS x0"
    )
    fine_spec = FitSpec(
        "f", ("x0",), ("y",), BoostingParams(1, 20, 1.0, reg_lambda=0.0, max_bin=8192)
    )
    coarse_spec = FitSpec(
        "f", ("x0",), ("y",), BoostingParams(1, 20, 1.0, reg_lambda=0.0, max_bin=4)
    )
    results = fit_boosted_trees(
        df.withColumn("y", F.col("x0")), [fine_spec, coarse_spec]
    )
    assert [(len(result.models["y"].trees[0]) + 1) // 2 for result in results] == [
        8192,
        4,
    ]


def test_rows_are_binned_once_across_fit_calls(rows, monkeypatch):
    calls = []
    original_blocks_cls = boosting.TrainingBlocks
    monkeypatch.setattr(
        boosting,
        "TrainingBlocks",
        lambda *args: calls.append(args) or original_blocks_cls(*args),
    )
    with boosted_trees(rows) as fitter:
        for depth in (1, 2):
            fitter([FitSpec("f", INPUT_COLUMNS, ("y",), BoostingParams(2, depth))])
    assert len(calls) == 1


def test_fit_cleans_up_checkpoints(spark, rows, monkeypatch):
    monkeypatch.setattr(boosting, "MAX_CELLS_PER_COPY", 0)
    for name in ("boosting.TREES_PER_CHECKPOINT", "boosting.WALKS_PER_CHECKPOINT"):
        monkeypatch.setattr(f"gapcast.models.{name}", 0)
    monkeypatch.setattr("gapcast.models.blocks.UPDATES_PER_COPY", 2)
    get_checkpoint_folder(spark)
    checkpoint_dir = Location(spark, spark.sparkContext.getCheckpointDir())
    existing_checkpoints = set(checkpoint_dir.names())
    (result,) = fit_boosted_trees(
        rows,
        [
            FitSpec(
                "f",
                INPUT_COLUMNS,
                ("y",),
                BoostingParams(6, 1, early_stopping_rounds=1),
            )
        ],
    )
    assert (
        result.progress.best_round == 6
        and set(checkpoint_dir.names()) <= existing_checkpoints
    )


def test_longest_fits_start_first_and_results_preserve_input_order(rows, monkeypatch):
    scheduled_specs = []
    original_fit_all = boosting._fit_all
    monkeypatch.setattr(
        boosting,
        "_fit_all",
        lambda blocks, specs: scheduled_specs.extend(specs)
        or original_fit_all(blocks, specs),
    )
    results = fit_boosted_trees(
        rows,
        [
            FitSpec("f", INPUT_COLUMNS, ("y",), BoostingParams(n_rounds, 2))
            for n_rounds in (2, 9, 4)
        ],
    )
    assert [spec.params.n_rounds for spec in scheduled_specs] == [9, 4, 2]
    assert [len(result.models["y"].trees) for result in results] == [2, 9, 4]


def test_exported_mllib_model_reproduces_validation_score(rows, data):
    params = {
        "n_rounds": 6,
        "max_depth": 3,
        "early_stopping_rounds": 2,
        "reg_lambda": 5,
    }
    learner = Learner(
        ("y",), INPUT_COLUMNS, ModelSettings(params=params, backend="mllib")
    )
    with learner.fitting(rows.withColumn("y_label", F.col("y"))) as fitter:
        result = learner.fit_folds(fitter, ["f"])["f"]
    matrix = data[0][:, N_TRAIN:]
    label = data[1][N_TRAIN:]
    rmse = np.sqrt(np.mean((result.models["y"].predict(matrix) - label) ** 2))
    assert 0.5 * label.std() > rmse == pytest.approx(result.fits["y"]["best_score"])
    assert learner.unhonoured == {"reg_lambda": 5}


def test_models_are_invariant_to_strategy_partitioning_batching_and_cache_eviction(
    spark, rows, monkeypatch
):
    specs = [
        FitSpec(
            "f",
            INPUT_COLUMNS,
            ("y",),
            BoostingParams(4, 3, 0.3, subsample=0.7, colsample_bytree=0.7),
        )
    ]
    specs += [
        FitSpec(
            "f",
            INPUT_COLUMNS,
            ("y", "row_id"),
            BoostingParams(9, 2, 1.0, gamma=30.0, early_stopping_rounds=1),
        )
    ]
    expected_results = fit_boosted_trees(rows, specs)

    limits = {
        "boosting.MAX_CELLS_PER_COPY": 0,
        "blocks.MAX_CELLS_PER_TASK": 750,
        "blocks.ROWS_PER_BLOCK": 40,
        "passes.NODES_PER_KEY": 2,
        "passes.MAX_FAN_IN": 2,
        "passes.PILE_SIZE": 1,
        "boosting.TREES_PER_CHECKPOINT": 1,
        "boosting.WALKS_PER_CHECKPOINT": 0,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"gapcast.models.{name}", value)
    monkeypatch.setattr(
        boosting,
        "run_pass",
        lambda blocks, growers: run_pass(blocks.unpersist(True), growers),
    )
    test_split_df = rows.withColumns({"split_name": F.lit("test"), "y": F.lit(1e9)})
    monkeypatch.setattr(
        boosting,
        "sendable_batches",
        lambda growers, _: filter(None, [growers[:2], growers[2:]]),
    )
    for actual, expected in zip(
        fit_boosted_trees(rows.union(test_split_df).repartition(5), specs),
        expected_results,
    ):
        assert actual.models["y"].to_record() == expected.models["y"].to_record()


def count_shuffles_and_jobs(spark, action) -> tuple[int, int]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group_id)
    ]
    return sum(len(job.stageIds) - 1 for job in jobs), len(jobs)


def test_narrow_trees_use_one_job_per_level_without_shuffle(spark, rows, monkeypatch):
    specs = [
        FitSpec(
            "f", INPUT_COLUMNS, ("y",), BoostingParams(6, 2, early_stopping_rounds=50)
        )
    ]
    results = []
    with boosted_trees(rows) as fitter:
        (expected,) = fitter(specs)
        monkeypatch.setattr(boosting, "MAX_CELLS_PER_COPY", 0)
        assert count_shuffles_and_jobs(
            spark, lambda: results.extend(fitter(specs))
        ) == (0, 6 * 2 + 1)
    assert results[0].models["y"].to_record() == expected.models["y"].to_record()
    assert results[0].progress.val_curve == pytest.approx(
        expected.progress.val_curve, rel=1e-12
    )


def test_pass_reads_sampled_bins_and_residuals_with_minimal_overhead(
    spark, monkeypatch
):
    n_rows = 40_000
    input_columns = tuple(f"x{i}" for i in range(10))
    serialized_sizes = []
    column_exprs = [
        f"double(hash(id, '{name}') % 50) AS {name}" for name in input_columns
    ]
    df = spark.range(n_rows).selectExpr(
        "'f' AS fold", "'train' AS split_name", "id AS row_id", *column_exprs
    )
    specs = [
        FitSpec(
            "f",
            input_columns,
            ("y",),
            BoostingParams(2, 3, subsample=0.5, colsample_bytree=0.5),
        )
    ]

    def run_pass_spy(blocks, growers):
        serialized_sizes.append(
            blocks.map(lambda block: len(pickle.dumps(block))).sum()
        )
        assert blocks.is_cached
        run_pass(blocks, growers)

    with boosted_trees(df.withColumn("y", F.expr(" + ".join(input_columns)))) as fitter:
        (expected,) = fitter(specs)
        monkeypatch.setattr(boosting, "MAX_CELLS_PER_COPY", 0)
        monkeypatch.setattr(boosting, "run_pass", run_pass_spy)
        assert (
            fitter(specs)[0].models["y"].to_record() == expected.models["y"].to_record()
        )
    assert len(serialized_sizes) == 6 and max(serialized_sizes) < n_rows / 2 * (
        5 + 4 + 1
    )


def test_fits_with_different_row_and_column_samples_can_share_passes(rows, monkeypatch):
    sampling_configs = [(0.001, 1.0, 1), (0.4, 0.4, 1), (0.6, 0.7, 2)]
    param_sets = [
        BoostingParams(3, 2 + seed, 0.3, subsample, colsample, seed=seed)
        for subsample, colsample, seed in sampling_configs
    ]
    specs = [FitSpec("f", INPUT_COLUMNS, ("y",), params) for params in param_sets]
    with boosted_trees(rows) as fitter:
        expected = [result.models["y"].to_record() for result in fitter(specs)]
        monkeypatch.setattr(boosting, "MAX_CELLS_PER_COPY", 0)
        assert [result.models["y"].to_record() for result in fitter(specs)] == expected
        assert fitter(specs[:1])[0].models["y"].to_record() == expected[0]


def test_worker_gc_skips_loaded_modules_between_passes(spark):
    def check_gc_tracks_numpy(partition):
        return [*partition, any(obj is np for obj in gc.get_objects())]

    blocks = with_outputs(
        spark.sparkContext.parallelize([], 2), [], lambda grower: 0, set()
    )
    assert blocks.mapPartitions(check_gc_tracks_numpy).collect() == [False, False]


def test_deep_tree_built_with_one_shuffle_matches_level_wise_growth(
    spark, rows, monkeypatch
):
    specs, results = [
        FitSpec(
            "f",
            INPUT_COLUMNS,
            ("y",),
            BoostingParams(1, 9, reg_lambda=0.0, subsample=0.9),
        )
    ], []
    monkeypatch.setattr("gapcast.models.histograms.CELLS_PER_GROVE", 150)
    monkeypatch.setattr("gapcast.models.blocks.MAX_CELLS_PER_TASK", 800)
    with boosted_trees(rows) as fitter:
        results += fitter(specs)
        monkeypatch.setattr(boosting, "MAX_CELLS_PER_COPY", 0)
        assert (
            count_shuffles_and_jobs(spark, lambda: results.extend(fitter(specs)))[0]
            == 1
        )
        monkeypatch.setattr("gapcast.models.histograms.MAX_CELLS_PER_GATHERED_LEAF", 0)
        for name, value in {
            "MAX_COLLECTED_CELLS": 0,
            "NODES_PER_KEY": 2,
            "MAX_FAN_IN": 2,
            "PILE_SIZE": 1,
        }.items():
            monkeypatch.setattr(f"gapcast.models.passes.{name}", value)
        results += fitter(specs)
    single_task, single_shuffle, level_wise = (
        result.models["y"].to_record() for result in results
    )
    assert (
        single_task == single_shuffle == level_wise and len(level_wise["nodes"]) > 100
    )


def test_batches_respect_max_nodes_per_task(monkeypatch):
    monkeypatch.setattr(predict, "MAX_NODES_PER_TASK", 10)
    assert predict.sendable_batches([0, 4, 6, 1, 10], int) == [[0, 4, 6], [1], [10]]
    with pytest.raises(DataError, match="11 tree nodes"):
        predict.sendable_batches([11], int)


def test_single_row_and_constant_folds_can_be_fitted(spark):
    schema = "fold string, split_name string, row_id int, x0 double, y double"
    df = table(
        spark,
        schema,
        ("one", "train", 1, None, 3.0),
        *(("flat", "train", i, 0.0, 0.0) for i in range(5)),
    )
    specs = [
        FitSpec(fold, ("x0",), ("y",), BoostingParams(3, 2, subsample=0.1))
        for fold in ("one", "flat")
    ]
    predictions = [
        result.models["y"].predict(np.array([[1.0, NAN]]))
        for result in fit_boosted_trees(df, specs)
    ]
    np.testing.assert_allclose(predictions, [[3, 3], [0, 0]])


def test_rejects_empty_folds_and_non_finite_labels(rows):
    with pytest.raises(DataError, match="without training rows"):
        fit_boosted_trees(
            rows, [FitSpec("other", INPUT_COLUMNS, ("y",), BoostingParams())]
        )
    with pytest.raises(DataError, match="not finite"):
        fit_boosted_trees(rows, [FitSpec("f", ("x0",), ("x1",), BoostingParams())])


def test_history_ignores_improvements_after_early_stopping():
    history = TrainingHistory.of(
        [3.0, 2.0, 2.0, 2.5, 1.0], BoostingParams(early_stopping_rounds=2)
    )
    assert history == TrainingHistory(
        (3.0, 2.0, 2.0, 2.5), best_round=2, stopped_early=True
    )


def test_ignored_params_are_logged_and_sampled_params_take_precedence(caplog):
    params = {
        "n_estimators": 7,
        "max_depth": 2,
        "objective": "reg:squarederror",
        "tree_method": "exact",
        "n_jobs": 4,
    }
    learner = Learner(("y",), INPUT_COLUMNS, ModelSettings(params=params))
    assert learner.unhonoured == {"tree_method": "exact", "n_jobs": 4}
    assert "n_jobs" in caplog.text
    assert learner.plan_fit("f", ("y",), {"n_rounds": 9}).params == BoostingParams(9, 2)


def test_per_target_settings_reject_missing_and_extra_targets():
    with pytest.raises(SettingsError, match=r"lacks \['b'\] and has \['c'\] too many"):
        Learner(
            ("a", "b"),
            INPUT_COLUMNS,
            ModelSettings("per_target", params_by_target={"a": {}, "c": {}}),
        )
