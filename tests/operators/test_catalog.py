"""Tests for lineage, version resolution and logged scores, using hand-computed expected values."""

import hashlib

from gapcast.operators.catalog import get_latest_versions, find_duplicate_configs
from gapcast.operators.lineage import trace_lineage
from gapcast.operators.selection import comparison_chart, trial_objectives
from tests.builders import INF, NAN, collect_sorted_rows, table

SCORES_SCHEMA = "run_id int, fold string, stage string, trial int, metric string, target_name string, score double"


def test_lineage_stops_at_raw_inputs_missing_provenance_and_cycles(spark):
    schema = "dataset_path string, stage string, input_kind string, input_path string, file_list array<string>"
    edges = [
        ("a", "raw", "x.csv"),
        ("b", "dataset", "a"),
        ("c", "dataset", "old"),
        ("d", "raw", "a"),
    ]
    edges += [
        ("self", "dataset", "self"),
        ("p", "dataset", "q"),
        ("q", "dataset", "r"),
        ("r", "dataset", "q"),
    ]
    rows = [
        (path, path.upper(), input_kind, input_path, ["provenance.yml"])
        for path, input_kind, input_path in edges
    ]
    folders_df = table(spark, schema, *rows, ("old", "OLD", "raw", "x.csv", []))
    lineage_df = trace_lineage(
        folders_df,
        table(spark, "file_name string, content_hash string", ("x.csv", "beef")),
    )
    actual = {}
    for path, hop, *step in collect_sorted_rows(lineage_df):
        assert hop == len(actual.setdefault(path, []))
        actual[path].append(":".join(filter(None, step)))
    assert actual == {
        "a": ["a:A", "x.csv:raw_input:beef"],
        "b": ["b:B", "a:A", "x.csv:raw_input:beef"],
        "c": ["c:C", "old:unknown_input_dataset"],
        "d": ["d:D", "a:raw_input"],
        "self": ["self:SELF"],
        "p": ["p:P", "q:Q", "r:R"],
        "q": ["q:Q", "r:R"],
        "r": ["r:R", "q:Q"],
    }


def test_resolves_latest_version_without_fallback(spark):
    entries = [
        ("tie", "1", 5),
        ("tie", "2", 5),
        ("gone", "1", 1),
        ("gone", "0", 2),
        ("two", "1", 1),
        ("none", "1", 1),
    ]
    schema = "dataset_path string, base_key string, version_id string, created_at int"
    registry_df = table(
        spark,
        schema,
        *(
            (f"{key}/{version}", key, version, created_at)
            for key, version, created_at in entries
        ),
    )
    files_by_path = {
        "tie/2": ["a.csv", "a.csv", "c.yml"],
        "gone/1": ["a.csv"],
        "two/1": ["a.csv", "a.parquet"],
    }
    folders_df = table(
        spark,
        "dataset_path string, file_list array<string>",
        *files_by_path.items(),
        ("none/1", ["fold/a.csv"]),
    )
    assert collect_sorted_rows(
        get_latest_versions(registry_df, folders_df),
        "base_key",
        "n_versions",
        "status",
        "data_file",
    ) == [
        ("gone", 2, "missing_folder", None),
        ("none", 1, "no_data_file", None),
        ("tie", 2, "ok", "tie/2/a.csv"),
        ("two", 1, "ambiguous", None),
    ]


def test_duplicates_require_identical_stage_input_and_config(spark):
    schema = "dataset_path string, written_at int, config_json string, input_path string, stage string"
    rows = [
        ("a", 2, "{}", "in"),
        ("c", 1, "{}", "in"),
        ("b", 1, "{}", "in"),
        ("d", 0, "{ }", "in"),
    ]
    rows += [("e", 0, "{}", "other"), ("f", 0, None, "in"), ("g", 1, None, "in")]
    duplicates_df = find_duplicate_configs(
        table(spark, schema, *((*row, "stage") for row in rows))
    )
    expected = [
        ("a", 3, "b"),
        ("b", 3, "b"),
        ("c", 3, "b"),
        *((path, 1, path) for path in "defg"),
    ]
    assert (
        collect_sorted_rows(duplicates_df, "dataset_path", "n_twins", "original_path")
        == expected
    )
    hashes = dict(collect_sorted_rows(duplicates_df, "dataset_path", "config_hash"))
    assert (hashes["a"], hashes["f"]) == (hashlib.sha1(b"{}").hexdigest()[:8], None)


def test_highest_target_ignores_non_finite_scores_and_breaks_ties_by_name(spark):
    targets = ("red_algae_ug_per_l", "blue_green_ug_per_l")
    scores_by_metric = {"tie": (2.0, 2.0), "one": (1.0, INF), "none": (NAN, None)}
    rows = [
        (1, "f", "fit", 0, metric, *pair)
        for metric, scores in scores_by_metric.items()
        for pair in zip(targets, scores)
    ]
    chart_df = comparison_chart(
        table(
            spark, SCORES_SCHEMA, *rows, (1, "f", "tuning", 1, "tie", targets[0], 9.0)
        ),
        targets,
    )
    assert collect_sorted_rows(
        chart_df, "metric", *targets, "is_complete", "highest_target"
    ) == [
        ("none", None, None, False, None),
        ("one", 1.0, None, False, "Red Algae"),
        ("tie", 2.0, 2.0, True, "Blue Green"),
    ]


def test_selects_best_complete_trial_and_breaks_ties_by_trial_number(spark):
    scores_by_trial = [(0.0, NAN), (4.0, 8.0), (1.0, 5.0), (5.0, 1.0), (0.0,)]
    rows = [
        (1, "f", "tuning", trial, "rmse", *pair)
        for trial, scores in enumerate(scores_by_trial)
        for pair in zip("ab", scores)
    ]
    trials_df = trial_objectives(
        table(spark, SCORES_SCHEMA, *rows), ["a", "b"], "rmse", {"a": 3.0, "b": 1.0}
    )
    assert [row[2:] for row in collect_sorted_rows(trials_df)] == [
        (0, None, None, None, None, False),
        (1, 6.0, 5.0, 8.0, 6.0, False),
        (2, 3.0, 2.0, 5.0, 3.0, True),
        (3, 3.0, 4.0, 5.0, 3.0, False),
        (4, None, None, None, 3.0, False),
    ]
