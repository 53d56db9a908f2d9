import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gapcast.layout import ROW_COLUMNS
from gapcast.operators.features import with_features
from gapcast.operators.panel import deduplicate_site_days
from gapcast.plans.maintenance import StoredFeatures, StoredPanel
from gapcast.plans.registry import register_completed_folders
from gapcast.sources.tables import load_table
from tests.builders import (
    NAN,
    TINY_LAYOUT,
    day,
    collect_sorted_rows,
    get_shuffle_row_counts,
    make_tiny_panel,
)


def test_merge_reports_row_counts_by_outcome(spark, folder):
    panel = StoredPanel(folder, TINY_LAYOUT)
    first_df = make_tiny_panel(spark, (1, "a", 0, 1.0), (5, None, 0, 5.0))
    second_df = make_tiny_panel(
        spark,
        (2, "a", 0, 2.0),
        (3, "a", 0, NAN),
        (4, None, 0, 4.0),
        (6, "a", 9, 6.0),
        (7, "a", None),
    )
    reports = [
        tuple(panel.merge(batch_df).values())
        for batch_df in (first_df, second_df, first_df, make_tiny_panel(spark))
    ]
    assert reports == [(2, 0, 0, 0), (1, 1, 2, 1), (0, 0, 2, 0), (0, 0, 0, 0)]
    assert collect_sorted_rows(panel.table.read(), "row_id", "algae_seen") == [
        (3, None),
        (5, 5.0),
        (6, 6.0),
    ]
    assert collect_sorted_rows(panel.quarantine.read(), "row_id", "reason") == [
        (7, "undated")
    ]


@pytest.mark.parametrize(
    ("feature", "rewritten"),
    [("algae_seen_mean_3", [3, 9]), ("algae_seen_last_observed", [3, 4, 9])],
)
def test_update_rewrites_only_affected_days(spark, folder, feature, rewritten):
    initial_df = make_tiny_panel(
        spark,
        (1, None, 0, 1.0),
        (2, None, 1, 2.0),
        (3, None, 3),
        (4, None, 30),
        (5, "b", 2, 5.0),
    )
    correction_df = make_tiny_panel(spark, (9, None, 1))
    store = StoredFeatures(folder, [feature], TINY_LAYOUT)
    store.update(initial_df)
    (first_folder,) = (folder / "data").names()
    store.update(correction_df)
    (second_folder,) = set((folder / "data").names()) - {first_folder}
    assert (
        sorted(
            row.row_id
            for row in spark.read.parquet(f"{folder}/data/{second_folder}").collect()
        )
        == rewritten
    )

    recomputed_df = with_features(
        deduplicate_site_days(initial_df.union(correction_df), TINY_LAYOUT),
        [feature],
        TINY_LAYOUT,
    )
    expected = collect_sorted_rows(recomputed_df, *ROW_COLUMNS, feature)
    assert collect_sorted_rows(store.read()) == expected
    store.update(initial_df)
    store.update(make_tiny_panel(spark))
    assert collect_sorted_rows(store.read()) == expected


BOUNDED_FEATURES = ["algae_seen_mean_20", "warmth_count_3"]
UNBOUNDED_FEATURES = [
    "algae_seen_mean_3",
    "algae_seen_last_observed",
    "algae_seen_days_since_obs",
    "warmth_days_since_obs",
]


def recompute_features(spark, rows, features):
    site_days_df = deduplicate_site_days(make_tiny_panel(spark, *rows), TINY_LAYOUT)
    return collect_sorted_rows(
        with_features(site_days_df, features, TINY_LAYOUT), *ROW_COLUMNS, *features
    )


@pytest.mark.parametrize(
    "features", [BOUNDED_FEATURES, UNBOUNDED_FEATURES, ["warmth_last_observed"]]
)
def test_incremental_updates_match_full_recompute(spark, folder, features):
    rng, rows = random.Random(0), []
    store = StoredFeatures(
        folder, features, TINY_LAYOUT, period_days=60, site_buckets=2
    )
    for batch_size in (900, 50, 50):
        for _ in range(batch_size):
            readings = (
                float(rng.randrange(9)) if rng.random() < fill_rate else None
                for fill_rate in (0.15, 0.4)
            )
            rows.append(
                (
                    len(rows),
                    rng.choice([None, *map(str, range(40))]),
                    rng.randrange(200),
                    *readings,
                )
            )
        store.update(make_tiny_panel(spark, *rows[-batch_size:]))
    assert collect_sorted_rows(store.read()) == recompute_features(
        spark, rows, features
    )


@pytest.mark.parametrize("features", [BOUNDED_FEATURES, UNBOUNDED_FEATURES])
def test_update_skips_files_outside_affected_date_ranges(spark, folder, features):
    site_days = [
        (site, offset, 1.0 if offset == 0 else None)
        for site in "abcdef"
        for offset in range(0, 1000, 2)
    ]
    history = [(row_id, *row) for row_id, row in enumerate(site_days)]
    batch = [
        (9000 + site_index, site, 1000) for site_index, site in enumerate("abcdef")
    ] + [(9100, "a", 501, 7.0)]
    store = StoredFeatures(folder, features, TINY_LAYOUT, period_days=100)
    store.update(make_tiny_panel(spark, *history))

    def is_needed(path: Path) -> bool:
        columns = pq.read_table(path).to_pydict()
        return max(columns["obs_date"]) > day(470 if "a" in columns["site"] else 970)

    skippable_files = {
        path: path.read_bytes()
        for path in Path(f"{folder}/data").rglob("*.parquet")
        if not is_needed(path)
    }
    for path in skippable_files:
        path.write_bytes(b"Corrupted for the test: opening this file fails.")
    store.update(make_tiny_panel(spark, *batch))
    for path, content in skippable_files.items():
        path.write_bytes(content)
    assert len(skippable_files) > 12 and collect_sorted_rows(
        store.read()
    ) == recompute_features(spark, history + batch, features)


def test_redelivered_row_updates_row_id_without_rewriting_other_days(spark, folder):
    history = [
        (10 * site_index + n, site, 20 * n, float(n))
        for site_index, site in enumerate([None, "b"], 1)
        for n in range(5)
    ]
    redelivered_rows = [(50, None, 0, 0.0), (51, "b", 20, 1.0), (52, "b", 80, 4.0)]
    corrected_row = (53, "b", 40, 9.0)
    stale_row = (1, None, 20, 7.0)
    batch = [*redelivered_rows, corrected_row, stale_row]
    store = StoredFeatures(folder, UNBOUNDED_FEATURES, TINY_LAYOUT)
    store.update(make_tiny_panel(spark, *history))
    store.update(make_tiny_panel(spark, *batch))
    assert collect_sorted_rows(store.table.last_upserted(), "row_id") == [
        (23,),
        (50,),
        (51,),
        (52,),
        (53,),
    ]
    assert collect_sorted_rows(store.read()) == recompute_features(
        spark, history + batch, UNBOUNDED_FEATURES
    )


def test_unaffected_days_between_two_changes_are_not_rewritten(spark, folder):
    store = StoredFeatures(folder, ["algae_seen_mean_3"], TINY_LAYOUT)
    store.update(make_tiny_panel(spark, *((n, "a", n, 1.0) for n in range(12))))
    store.update(make_tiny_panel(spark, (20, "a", 0, 2.0), (21, "a", 7, 3.0)))
    assert collect_sorted_rows(store.table.last_upserted(), "obs_date") == [
        (day(n),) for n in (0, 1, 2, 7, 8, 9)
    ]


@pytest.mark.parametrize(
    ("features", "shuffled"),
    [(["algae_seen_mean_3"], [3, 4]), (UNBOUNDED_FEATURES, [1, 3, 4])],
)
def test_revised_days_are_shuffled_once_after_change_detection(
    spark, folder, configure, features, shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    store = StoredFeatures(folder, features, TINY_LAYOUT)
    upserted_dfs = []
    store.update(make_tiny_panel(spark, *((n, "a", n, 1.0) for n in range(3))))
    store.table.upsert = upserted_dfs.append
    store.update(
        make_tiny_panel(spark, *((n, "a", 1, float(n)) for n in range(10, 500)))
    )
    # The three stored rows are shuffled for the join, then for the windows along with the one deduplicated batch row.
    assert (
        sorted(filter(None, get_shuffle_row_counts(upserted_dfs[0], "obs_date")))
        == shuffled
    )


@pytest.mark.parametrize(
    "features",
    [["algae_seen_mean_3", "warmth_count_3"], ["warmth_max_2001"], UNBOUNDED_FEATURES],
)
def test_updates_with_edge_case_rows_match_full_recompute(spark, folder, features):
    first_batch = [
        (5, None, 0, 1.0, 2.0),
        (6, None, 1, NAN),
        (7, "", 1, 3.0),
        (8, "a", None, 4.0),
        (2, "b", 1, 5.0, 5.0),
    ]
    second_batch = [
        (9, None, 0, None, 6.0),
        (9, None, 0, None, 6.0),
        (1, "", 1, 9.0),
        (9, "", 2, 5.0),
        (10, "b", 2, 1.0),
    ]
    store = StoredFeatures(folder, features, TINY_LAYOUT)
    for batch in ([], first_batch, second_batch, first_batch):
        store.update(make_tiny_panel(spark, *batch))
    assert collect_sorted_rows(store.read()) == recompute_features(
        spark, first_batch + second_batch, features
    )


@pytest.mark.parametrize("features", [BOUNDED_FEATURES, UNBOUNDED_FEATURES])
def test_incremental_update_skips_rows_with_null_id(spark, folder, features):
    first_batch = [(None, "a", 0, 1.0)]
    second_batch = [(None, "a", 1, 2.0), (1, "a", 2, 3.0)]
    store = StoredFeatures(folder, features, TINY_LAYOUT)
    for batch in (first_batch, second_batch):
        store.update(make_tiny_panel(spark, *batch))
    assert collect_sorted_rows(store.read()) == recompute_features(
        spark, first_batch + second_batch[1:], features
    )


def test_folder_registration_is_idempotent(spark, data_dir, folder):
    folders_df = load_table(spark, data_dir, "dataset_folders")
    registry_df = register_completed_folders(
        load_table(spark, data_dir, "dataset_registry"), folders_df, folder / "first"
    )
    assert (
        register_completed_folders(registry_df, folders_df, folder / "second")
        .where("NOT added")
        .count()
        == registry_df.count()
    )
    report = (folder / "second/_report.json").read_record()
    assert report == {
        "n_added": 0,
        "n_unfinished": spark.read.parquet(f"{folder}/second/unfinished").count(),
    }
