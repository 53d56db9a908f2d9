"""Test that trained models outperform naive baselines on held-out years."""

import numpy as np
import pytest

from gapcast.queries import training
from gapcast.queries.datasets_sql import SAMPLES_BY_FOLD
from gapcast.queries.defaults import LAYOUT
from gapcast.queries.scoring_sql import IS_LATEST
from gapcast.queries.shared_sql import CURRENT_CTE, SAMPLES_CTE
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def larger_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def load_samples(data_dir: str):
    sql = f"WITH {SAMPLES_CTE} SELECT *, year(obs_date) AS year FROM samples"
    return run_sql(sql, data_dir).to_pandas().set_index("row_id").sort_index()


@pytest.fixture(scope="module")
def samples(larger_dir):
    return load_samples(larger_dir)


def assert_beats_baselines(predictions_df, held_out_pdf, baselines) -> None:
    predictions_pdf = predictions_df.toPandas().set_index("row_id").sort_index()
    assert list(predictions_pdf.index) == list(held_out_pdf.index)
    for target in LAYOUT.targets:
        actual = held_out_pdf[target].to_numpy()
        assert np.array_equal(predictions_pdf[f"{target}_true"], actual)
        assert np.linalg.norm(
            predictions_pdf[f"{target}_pred"] - actual
        ) < np.linalg.norm(baselines[target] - actual)


def test_log_delta_model_beats_persistence_baseline(spark, larger_dir, samples):
    target_by_reference = {
        f"{sensor}_last_observed": target
        for target, sensor in LAYOUT.sensor_of_target.items()
    }
    held_out_pdf = samples[
        samples.year.isin([2022, 2024])
        & (samples[list(target_by_reference)] >= 0).all(axis=1)
    ]
    baseline_pdf = held_out_pdf[list(target_by_reference)].rename(
        columns=target_by_reference
    )
    assert_beats_baselines(
        training.train_log_delta(spark, larger_dir), held_out_pdf, baseline_pdf
    )


def test_log_fraction_model_beats_training_mean(spark, larger_dir, samples):
    train_means = samples.loc[samples.year < 2022, list(LAYOUT.targets)].mean()
    assert_beats_baselines(
        training.train_log_fractions(spark, larger_dir),
        samples[samples.year.isin([2022, 2024])],
        train_means,
    )


def test_site_models_beat_per_site_training_mean(spark, larger_dir, samples):
    samples = samples.fillna({"site": "unnamed"})
    train_pdf = (
        samples[samples.year != 2023]
        .groupby("site")
        .filter(lambda site_pdf: site_pdf.year.nunique() >= 3)
    )
    held_out_pdf = samples[(samples.year == 2023) & samples.site.isin(train_pdf.site)]
    site_means = (
        train_pdf.groupby("site")[list(LAYOUT.targets)].mean().loc[held_out_pdf.site]
    )
    assert_beats_baselines(
        training.train_site_models(spark, larger_dir), held_out_pdf, site_means
    )


def test_every_feature_set_beats_training_mean(spark, larger_dir, samples):
    train_pdf = samples[samples.year < 2022]
    val_pdf = samples[samples.year == 2022]
    rows = training.compare_feature_sets(spark, larger_dir).collect()
    assert sorted(row[0:3:2] for row in rows) == sorted(
        [("default", 17), ("no_s3", 11), ("seasonal", 19)] * 3
    )
    for row in rows:
        baseline_errors = val_pdf[row.target_name] - train_pdf[row.target_name].mean()
        assert (row.n_train, row.n_val) == (len(train_pdf), len(val_pdf))
        assert (
            row.rmse
            < row.baseline_rmse
            == pytest.approx(np.sqrt(np.mean(baseline_errors**2)), abs=1e-9)
        )


def test_full_training_run_exceeds_r2_threshold_on_every_split(spark, larger_dir):
    sql = f"WITH {SAMPLES_BY_FOLD} SELECT fold, split_name, count(*) AS n FROM splits GROUP BY ALL"
    split_sizes = {
        (row["fold"], row["split_name"]): row["n"]
        for row in run_sql(sql, larger_dir).to_pylist()
    }
    scores_pdf = training.train_and_evaluate(spark, larger_dir).toPandas()
    assert len(scores_pdf) == (4 * 4 + 3) * 3
    fold_scores_pdf = scores_pdf[scores_pdf.split_name != "final_test"]
    assert (
        fold_scores_pdf.groupby(["model_name", "split_name"]).n_rows.max().to_dict()
        == split_sizes
    )
    assert (scores_pdf.r2 > 0.3).all()
    best_model = (
        scores_pdf[scores_pdf.split_name == "val"]
        .groupby("model_name")
        .rmse.mean()
        .idxmin()
    )
    assert scores_pdf.is_best.equals(scores_pdf.model_name == best_model)


def test_full_size_models_beat_training_mean(spark, data_dir):
    samples_pdf = load_samples(data_dir)
    train_means = samples_pdf.loc[samples_pdf.year < 2022, list(LAYOUT.targets)].mean()
    assert_beats_baselines(
        training.train_multi_target(spark, data_dir),
        samples_pdf[samples_pdf.year.isin([2022, 2024])],
        train_means,
    )


def test_tuned_run_reproduces_objective_for_each_fold(spark, data_dir):
    scores_pdf = training.train_with_tuning(spark, data_dir).toPandas()
    val_means = (
        scores_pdf[scores_pdf.split_name == "val"]
        .groupby("model_name")[["rmse", "objective"]]
        .mean()
    )
    assert len(scores_pdf) == (
        4 * 4 + 3
    ) * 3 and val_means.rmse.tolist() == pytest.approx(
        val_means.objective.tolist(), rel=1e-12
    )
    assert scores_pdf.max_depth.isna().equals(
        scores_pdf.model_name.str.startswith("ensemble")
    )


def test_bundle_reproduces_exported_predictions(spark, data_dir):
    samples_pdf = load_samples(data_dir)
    scored_pdf = training.score_packaged_run(spark, data_dir).toPandas()
    exported_pdf = scored_pdf.dropna(subset="others_ug_per_l_exported")
    assert len(scored_pdf) == 2 * len(
        run_sql(f"WITH {CURRENT_CTE} FROM current", data_dir)
    )
    assert exported_pdf.groupby("strategy").size().tolist() == [
        len(samples_pdf),
        (samples_pdf.year == 2023).sum(),
    ]
    for target in LAYOUT.targets:
        np.testing.assert_allclose(
            exported_pdf[f"{target}_pred"],
            exported_pdf[f"{target}_exported"],
            rtol=0,
            atol=1e-9,
        )


def test_mixed_target_model_beats_training_mean(spark, larger_dir, samples):
    held_out_pdf = samples[
        samples.year.isin([2022, 2024])
        & (samples.chime_cyanobacteria_ug_per_l_last_observed >= 0)
    ]
    predictions_df = training.train_mixed_targets(spark, larger_dir)
    assert_beats_baselines(
        predictions_df,
        held_out_pdf,
        samples.loc[samples.year < 2022, list(LAYOUT.targets)].mean(),
    )
    predictions_pdf = predictions_df.toPandas()
    restored = (
        (1 + predictions_pdf.reference_value) * np.exp(predictions_pdf.log_delta) - 1
    ).clip(lower=0)
    np.testing.assert_allclose(
        predictions_pdf.cyanobacterial_ug_per_l_pred, restored, atol=1e-9
    )


def test_sqrt_transform_model_beats_training_mean(spark, larger_dir, samples):
    predictions_df = training.train_custom_transform(spark, larger_dir)
    train_means = samples.loc[samples.year < 2022, list(LAYOUT.targets)].mean()
    assert_beats_baselines(
        predictions_df, samples[samples.year.isin([2022, 2024])], train_means
    )
    predictions_pdf = predictions_df.toPandas()
    np.testing.assert_allclose(
        predictions_pdf.others_ug_per_l_pred,
        predictions_pdf.others_ug_per_l_output.clip(lower=0) ** 2,
    )


def test_explainer_attributions_sum_to_exported_predictions(spark, data_dir):
    result_pdf = training.train_with_hooks(spark, data_dir).toPandas()
    assert len(result_pdf) == 4 * 3 * len(load_samples(data_dir))
    np.testing.assert_allclose(
        result_pdf.base_value
        + result_pdf.top_contribution
        + result_pdf.other_contribution,
        result_pdf.prediction,
    )
    train_means = (
        result_pdf[result_pdf.split_name == "train"]
        .groupby(["fold", "target_name"])[["base_value", "prediction"]]
        .mean()
    )
    np.testing.assert_allclose(train_means.base_value, train_means.prediction)


def test_resumed_run_trains_remaining_folds(spark, data_dir):
    fold_means = (
        training.resume_training_run(spark, data_dir)
        .toPandas()
        .groupby("fold")
        .mean(numeric_only=True)
    )
    assert fold_means.attempt.to_dict() == {
        "fold_2020": 1,
        "fold_2021": 1,
        "fold_2022": 2,
        "fold_2024": 2,
    }
    assert (fold_means.rmse < fold_means.baseline_rmse).all()


@pytest.mark.parametrize(
    ("query", "study", "n_trials", "score", "baseline"),
    [
        (training.tune_joint, "fold", 2, "objective", "baseline"),
        (training.tune_per_target, "target_name", 2, "rmse", "baseline_rmse"),
        (training.tune_adaptive, "fold", 20, "objective", "baseline"),
    ],
)
def test_best_trial_is_flagged_and_beats_training_mean(
    spark, data_dir, query, study, n_trials, score, baseline
):
    for _, trials_pdf in (
        query(spark, data_dir).toPandas().sort_values("trial").groupby(study)
    ):
        assert list(trials_pdf.trial) == list(range(n_trials))
        assert list(trials_pdf.index[trials_pdf.is_best]) == [
            trials_pdf[score].idxmin()
        ]
        assert trials_pdf[score].min() < trials_pdf[baseline].min()


def test_end_to_end_pipeline_nowcasts_latest_day_per_site(spark, data_dir):
    sql = f"WITH {CURRENT_CTE} FROM current WHERE {IS_LATEST}"
    latest_pdf = run_sql(sql, data_dir).to_pandas().set_index("row_id").sort_index()
    nowcasts_pdf = (
        training.raw_to_nowcast(spark, data_dir)
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    assert list(nowcasts_pdf.index) == list(latest_pdf.index)
    samples_pdf = load_samples(data_dir)
    for target in LAYOUT.targets:
        assert (
            nowcasts_pdf[f"{target}_pred"]
            .between(samples_pdf[target].min(), samples_pdf[target].max())
            .all()
        )
