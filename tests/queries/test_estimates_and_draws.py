"""Test that approximate and randomised queries stay within tolerance of exact, brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest

from gapcast.operators.satellite import AREA_QUANTILES
from gapcast.queries import evaluation, ingestion, scoring
from gapcast.queries.defaults import LAYOUT, MODEL_INPUTS
from gapcast.queries.evaluation_sql import PAIRS
from gapcast.queries.ingestion_sql import TYPED_PIXELS
from gapcast.queries.panel_sql import DOWNSAMPLED_PANEL_SQL
from gapcast.queries.scoring_sql import BUNDLE_METRICS_SQL, LATEST_NOWCASTS_SQL, scored
from gapcast.queries.shared_sql import IS_SAMPLE
from tests.comparison import run_sql


@pytest.fixture
def larger_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def exact(sql: str, data_dir: str, n_keys: int) -> dict[tuple, tuple]:
    rows = (tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())
    return {row[:n_keys]: row[n_keys:] for row in rows}


def assert_is_quantile(estimate: float, values: list[float], quantile: float) -> None:
    assert np.mean(np.array(values) < estimate) <= quantile + 0.01
    assert np.mean(np.array(values) > estimate) <= 1 - quantile + 0.01


def test_approx_pixel_percentiles_are_within_rank_tolerance(spark, larger_dir):
    sql = f"""WITH {TYPED_PIXELS} SELECT site, sat_system, year(datetime_utc), list(conc_chl) FROM pixels
        WHERE site || sat_system IS NOT NULL AND datetime_utc IS NOT NULL AND isfinite(conc_chl) GROUP BY ALL"""
    groups = exact(sql, larger_dir, 3)
    rows = ingestion.approx_pixel_percentiles(spark, larger_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        (values,) = groups[row[:3]]
        assert (row.samplesize, row.mean_value) == (
            len(values),
            pytest.approx(np.mean(values)),
        )
        for name, quantile in AREA_QUANTILES.items():
            assert_is_quantile(row[name], values, quantile)


def test_coverage_estimates_are_within_five_percent(spark, larger_dir):
    sql = f"""WITH {TYPED_PIXELS} SELECT region, sat_system, count(*), count(DISTINCT (site, datetime_utc::DATE)),
        count(DISTINCT (site, datetime_utc)) FROM pixels
        WHERE site || sat_system IS NOT NULL AND datetime_utc IS NOT NULL GROUP BY ALL"""
    groups = exact(sql, larger_dir, 2)
    rows = ingestion.approx_coverage(spark, larger_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        assert row.n_rows == groups[row[:2]][0]
        assert row[3:] == pytest.approx(groups[row[:2]][1:], rel=0.05, abs=2)


def test_approx_median_errors_are_within_rank_tolerance_per_run_and_pooled(
    spark, data_dir
):
    sql = f"""WITH {PAIRS} SELECT run_id, split_name, target_name, list(abs(actual - predicted)) FROM pairs
        GROUP BY split_name, target_name, ROLLUP (run_id)"""
    groups = exact(sql, data_dir, 3)
    rows = evaluation.approx_median_error(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        assert row.n_rows == len(groups[row[:3]][0])
        assert_is_quantile(row.median_absolute_error, groups[row[:3]][0], 0.5)


def test_attribution_sample_is_uniform_and_keeps_all_rows_of_small_groups(
    spark, larger_dir
):
    sql = "SELECT run_id, fold, split_name, list_sort(list(DISTINCT row_id)) FROM fold_predictions GROUP BY ALL"
    groups = exact(sql, larger_dir, 3)
    below_median = []
    sampled_groups = (
        evaluation.attribution_sample(spark, larger_dir)
        .toPandas()
        .groupby(["run_id", "fold", "split_name"])
    )
    assert len(sampled_groups) == len(groups)
    for key, sample_pdf in sampled_groups:
        (row_ids,) = groups[key]
        assert set(sample_pdf.n_group) == {len(row_ids)}
        assert (
            len(set(sample_pdf.row_id) & set(row_ids))
            == len(sample_pdf)
            == min(200, len(row_ids))
        )
        if len(row_ids) > 200:
            below_median.extend(sample_pdf.row_id < np.median(row_ids))
    assert np.mean(below_median) == pytest.approx(
        0.5, abs=5 * 0.5 / math.sqrt(len(below_median))
    )


def test_base_value_and_shapley_contributions_sum_to_latest_nowcasts(spark, data_dir):
    nowcasts_pdf = (
        run_sql(LATEST_NOWCASTS_SQL, data_dir).to_pandas().set_index("row_id")
    )
    attributions_pdf = scoring.shapley_attribution(spark, data_dir).toPandas()
    assert len(attributions_pdf) == len(nowcasts_pdf) * len(LAYOUT.targets) * len(
        MODEL_INPUTS
    )
    for (row_id, target), group_pdf in attributions_pdf.groupby(
        ["row_id", "target_name"]
    ):
        expected = pytest.approx(nowcasts_pdf.loc[row_id, f"{target}_pred"], abs=1e-9)
        assert group_pdf.prediction.iloc[0] == expected
        assert group_pdf.base_value.iloc[0] + group_pdf.contribution.sum() == expected


def test_mean_contributions_explain_differences_in_yearly_mean_predictions(
    spark, data_dir
):
    sql = f"""WITH {scored("absolute", IS_SAMPLE)} SELECT year(obs_date), count(*), avg(others_ug_per_l_pred)
        FROM chosen JOIN blended USING (row_id) WHERE strategy = 'best_overall' GROUP BY ALL"""
    stats_by_year = exact(sql, data_dir, 1)
    base_values = []
    summary_pdf = (
        scoring.attribution_summary(spark, data_dir)
        .where("target_name = 'others_ug_per_l'")
        .toPandas()
    )
    for year, year_pdf in summary_pdf.sort_values("rank").groupby(["obs_year"]):
        assert (
            set(year_pdf.n_rows) == {stats_by_year[year][0]}
            and year_pdf.mean_abs_contribution.is_monotonic_decreasing
        )
        base_values.append(stats_by_year[year][1] - year_pdf.mean_contribution.sum())
    assert base_values == pytest.approx(base_values[:1] * len(stats_by_year))


def test_permutation_importance_baseline_matches_best_fold_held_out_rmse(
    spark, data_dir
):
    (best_fold,) = set(run_sql(LATEST_NOWCASTS_SQL, data_dir)["fold"].to_pylist())
    expected_metrics = exact(
        f"SELECT fold, target_name, obs_year, n_rows, rmse FROM ({BUNDLE_METRICS_SQL})",
        data_dir,
        3,
    )
    rows = scoring.permutation_importance(spark, data_dir).collect()
    assert len(rows) == len(LAYOUT.targets) * len(MODEL_INPUTS)
    for row in rows:
        assert (row.n_rows, row.base_rmse) == pytest.approx(
            expected_metrics[best_fold, row.target_name, 2023]
        )
    assert max(row.importance for row in rows) > 0.1
