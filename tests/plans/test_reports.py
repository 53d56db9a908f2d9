"""Test the output files written by the reporting jobs."""

import json
from pathlib import Path

import pytest

from gapcast.operators.evaluation import (
    deduplicate_predictions,
    prediction_schema,
    to_pairs,
    join_ground_truth,
)
from gapcast.operators.subset import PixelRequest
from gapcast.plans import reports
from gapcast.plans.ingest import HarmoniseSettings, harmonise
from gapcast.sources.tables import load_table, table_path
from tests.builders import TINY_LAYOUT, collect_sorted_rows, table, make_tiny_panel

SCORES_SCHEMA = "run_id bigint, fold string, stage string, metric string, target_name string, score double"


@pytest.fixture
def panel(spark):
    return make_tiny_panel(
        spark,
        (1, "a", 0, None, 1.0, 9.0),
        (2, "a", 0, None, 2.0, 4.0),
        (3, "a", 1, None, 3.0, 6.0),
    )


@pytest.fixture
def predictions(spark):
    final_test_predictions = [
        ("f1", 2, 3.0),
        ("f2", 2, 7.0),
        ("f1", 3, 1.0),
        ("f1", 8, 1.0),
        ("f2", 8, 1.0),
    ]
    rows = [
        (7, fold, "final_test", row_id, value)
        for fold, row_id, value in final_test_predictions
    ]
    return table(
        spark,
        prediction_schema(TINY_LAYOUT.targets),
        *rows,
        (7, "f1", "test", 1, 5.0),
        (7, "f1", "test", 3, 5.0)
    )


@pytest.fixture
def scores(spark):
    return table(
        spark,
        SCORES_SCHEMA,
        (7, "f1", "fit", "rmse", "algae", 1.0),
        (7, "f2", "fit", "rmse", "algae", 3.0),
    )


def read_json_records(folder) -> list[dict]:
    return [
        json.loads(line)
        for file in Path(folder.path).glob("part-*")
        for line in file.read_text().splitlines()
    ]


def test_metrics_are_written_per_run_and_fold(panel, predictions, folder):
    pairs_df = to_pairs(
        join_ground_truth(
            deduplicate_predictions(predictions, TINY_LAYOUT.targets),
            panel,
            TINY_LAYOUT.targets,
        ),
        TINY_LAYOUT.targets,
    )
    reports.report_metrics(pairs_df, ["median_absolute_error"], folder)
    medians = {
        r["fold"]: {m["split_name"]: m["median_absolute_error"] for m in r["metrics"]}
        for r in read_json_records(folder)
    }
    assert medians == {
        "f1": {"final_test": 3.0, "test": 2.5},
        "f2": {"final_test": 3.0},
    }


def test_export_partitions_by_split_and_counts_unmatched_predictions(
    panel, predictions, folder
):
    reports.export_with_inputs(
        predictions, panel, ["warmth_mean_3"], TINY_LAYOUT, folder
    )
    assert folder.names() == ["split_name=final_test", "split_name=test"]
    assert (folder / "_report.json").read_record() == {
        "n_exported": 4,
        "n_without_current_row": 3,
    }


def test_final_test_report_writes_evaluated_and_excluded_rows(
    spark, panel, predictions, scores, folder
):
    reports.report_final_test(
        predictions, scores, panel, TINY_LAYOUT.targets, ["mae"], folder
    )
    output_df = spark.read.parquet((folder / "predictions").path)
    assert collect_sorted_rows(output_df, "row_id", "algae", "reason") == [
        (2, 4.0, None),
        (3, 6.0, "missing_fold"),
        (8, None, "no_finite_truth"),
    ]
    (summary,) = read_json_records(folder / "summaries")
    expected_mae = {
        "f1": 1,
        "f2": 3,
        "ensemble_simple": 1,
        "ensemble_weighted": 0,
        "ensemble_weighted_per_target": 0,
    }
    assert {
        metric["model_name"]: metric["mae"] for metric in summary["metrics"]
    } == pytest.approx(expected_mae)


def test_harmonise_report_row_counts_reconcile(spark, data_dir, folder):
    table_paths = (
        table_path(data_dir, name)
        for name in ("pixel_extracts", "net_rules", "area_stats", "area_sites")
    )
    harmonised_df = harmonise(
        spark, HarmoniseSettings(*table_paths, folder.path, PixelRequest())
    )
    report = (folder / "_report.json").read_record()
    extracts_df = load_table(spark, data_dir, "pixel_extracts").where(
        "file_name LIKE '%pixels.csv'"
    )
    assert (
        extracts_df.count()
        == report["n_pixels_before_merging"]
        > report["n_pixels_after_merging"]
    )
    assert (
        report["n_rows_before_dropping"]
        == report["n_pixels_after_merging"] + report["n_area_rows"]
    )
    assert (
        report["n_rows_before_dropping"]
        > report["n_rows_after_dropping"]
        == harmonised_df.count()
    )
