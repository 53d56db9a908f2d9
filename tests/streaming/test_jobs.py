"""Test that streaming jobs recover when a micro-batch is written but not yet committed to the checkpoint."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gapcast.errors import DataError
from gapcast.functions.metrics import MOMENT_METRICS_SQL
from gapcast.operators.evaluation import (
    SPLIT_KEY,
    prediction_schema,
    score_pairs,
    to_pairs,
    join_ground_truth,
)
from gapcast.session import materialize
from gapcast.sources.pixels import PIXEL_EXTRACTS_SCHEMA
from gapcast.streaming.job import StreamingJob, read_inbox
from gapcast.streaming.metrics import PredictionMetrics
from gapcast.streaming.panel import Nowcast, RollingFeatures, SiteState
from gapcast.streaming.pixels import PixelIngest
from tests.builders import (
    INF,
    NAN,
    TINY_LAYOUT,
    TINY_SCHEMA,
    day,
    get_executed_plan,
    collect_sorted_rows,
    get_shuffle_row_counts,
    make_step_bundle,
    table,
    make_tiny_panel,
)


def run_with_restart(job: StreamingJob, schema: str, *batches):
    inbox = job.location / "inbox"
    Path(inbox.path).mkdir(parents=True)
    for batch_id, batch in enumerate(batches):
        pq.write_table(batch.toArrow(), f"{inbox}/{batch_id}.parquet")
        os.utime(f"{inbox}/{batch_id}.parquet", (batch_id + 1, batch_id + 1))
    original_apply, apply_results = job.apply, []

    def apply_and_fail_once(batch) -> None:
        apply_results.append(original_apply(batch))
        if len(apply_results) == 2:
            raise InterruptedError("stopped")

    job.apply = apply_and_fail_once
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up(read_inbox(inbox, schema, 1))
    job.catch_up(read_inbox(inbox, schema, 1))
    assert len(apply_results) == len(batches) + 1
    return job.read()


def test_pixel_ingest_keeps_latest_retrieval_regardless_of_arrival_order(spark, folder):
    def make_batch(*rows):
        return table(
            spark, PIXEL_EXTRACTS_SCHEMA, *(("east_pixels.csv", *row) for row in rows)
        )

    job = PixelIngest(folder)
    batches = [
        make_batch((5, "2024-01-01", "pond", "S2"), (1, "never", "pond", "S2")),
        make_batch(
            (2, "2024-01-01T02:00:00+02:00", "pond", "S2"),
            (3, "2024-01-01", "pond", "S2", "x"),
            (4, "2024-01-01"),
        ),
    ]
    assert collect_sorted_rows(
        run_with_restart(job, PIXEL_EXTRACTS_SCHEMA, *batches), "pixel_id", "net"
    ) == [(3, "x"), (5, None)]
    assert collect_sorted_rows(job.quarantine.read(), "pixel_id", "reason") == [
        (1, "unreadable_time"),
        (4, "no_site"),
    ]


def test_site_state_falls_back_to_previous_reading_after_retraction(spark, folder):
    batches = [
        make_tiny_panel(
            spark, (2, None, 0, 1.0, 7.0), (3, None, 5, 2.0), (4, "b", 1, 3.0)
        ),
        make_tiny_panel(spark, (9, None, 5, NAN), (1, "b", 1, 8.0, 8.0)),
        make_tiny_panel(spark, (8, None, 5, 6.0), (5, "b", 3), (6, "b", None, 9.0)),
        make_tiny_panel(spark, (7, "b", None)),
    ]
    assert collect_sorted_rows(
        run_with_restart(SiteState(folder, TINY_LAYOUT), TINY_SCHEMA, *batches)
    ) == [
        (None, "algae_seen", day(5), day(0), 1.0, 5),
        (None, "warmth", day(5), day(0), 7.0, 5),
        ("b", "algae_seen", day(3), day(1), 3.0, 2),
        ("b", "warmth", day(3), None, None, None),
    ]


def test_late_row_updates_rolling_features_for_subsequent_days(spark, folder):
    batches = [
        make_tiny_panel(spark, (1, "a", 0, 9.0), (2, "a", 2, 1.0), (3, "a", 3)),
        make_tiny_panel(spark, (4, "a", 0, 3.0)),
    ]
    features = run_with_restart(
        RollingFeatures(folder, ["algae_seen_mean_3"], TINY_LAYOUT),
        TINY_SCHEMA,
        *batches,
    )
    assert collect_sorted_rows(features, "row_id", "algae_seen_mean_3") == [
        (2, 2.0),
        (3, 1.0),
        (4, 3.0),
    ]


def test_late_row_updates_nowcast(spark, folder):
    batches = [
        make_tiny_panel(
            spark, (1, "a", 9, None, 1.0), (2, "b", 9, None, 1.0), (3, None, 9)
        ),
        make_tiny_panel(spark, (4, "a", 7, None, 99.0), (5, "b", 6, None, 99.0)),
    ]
    nowcasts = run_with_restart(
        Nowcast(folder, make_step_bundle("warmth_mean_3"), "best_overall"),
        TINY_SCHEMA,
        *batches,
    )
    assert collect_sorted_rows(nowcasts) == [
        (1, "a", day(9), 2.0),
        (2, "b", day(9), 1.0),
    ]


def test_nowcast_uses_latest_reading_regardless_of_age(spark, folder):
    batches = [
        make_tiny_panel(
            spark,
            (1, "a", 0, 9.0),
            (2, "a", 300, 1.0),
            (3, "a", 600),
            (4, "b", 0, 9.0),
            (5, "b", 600),
        ),
        make_tiny_panel(spark, (6, "a", 300), (7, "b", 900)),
    ]
    job = Nowcast(folder, make_step_bundle("algae_seen_last_observed"), "best_overall")
    assert collect_sorted_rows(run_with_restart(job, TINY_SCHEMA, *batches)) == [
        (3, "a", day(600), 2.0),
        (7, "b", day(900), 2.0),
    ]
    assert not job.recent.exists()


def test_redelivered_historical_row_leaves_nowcast_unchanged(spark, folder):
    batches = [
        make_tiny_panel(
            spark, (1, "a", 0, 9.0), (2, "a", 50), (3, "b", 0, 9.0), (4, "b", 50)
        ),
        make_tiny_panel(spark, (5, "a", 0, 9.0), (6, "b", 50)),
    ]
    job = Nowcast(folder, make_step_bundle("algae_seen_last_observed"), "best_overall")
    for batch in batches:
        job.apply(job.prepare(batch))
    assert collect_sorted_rows(job.read()) == [
        (2, "a", day(50), 2.0),
        (6, "b", day(50), 2.0),
    ]


def test_nowcast_fails_to_start_when_input_features_are_missing(spark, folder):
    make_tiny_panel(spark).write.parquet(folder.path)
    with pytest.raises(DataError, match="wind_mean_3"):
        Nowcast(folder, make_step_bundle("wind_mean_3"), "best_overall").catch_up(
            read_inbox(folder, TINY_SCHEMA, 1)
        )


def test_redelivered_predictions_are_deduplicated(spark, folder):
    schema = prediction_schema(["algae"])
    ground_truth = make_tiny_panel(
        spark, *((n, "a", n, None, None, 1.0) for n in (1, 2, 3))
    )
    first_row, *other_rows = [
        (7, "f", "test", row_id, value)
        for row_id, value in ((1, 2.0), (2, 4.0), (3, NAN), (4, 0.0))
    ]
    job = PredictionMetrics(folder, ground_truth, ["algae"], ["mae", "max_error"])
    metrics = run_with_restart(
        job,
        schema,
        table(spark, schema, first_row),
        table(spark, schema, first_row, *other_rows),
    )
    assert collect_sorted_rows(metrics) == [(7, "f", "test", "algae", 2, 2.0, 3.0)]
    assert (
        b"RocksDBStateStoreProvider" in (folder / "checkpoint/offsets/0").read_bytes()
    )


def test_streaming_metrics_match_batch_metrics(spark, folder):
    schema = prediction_schema(["algae"])
    metric_names = list(MOMENT_METRICS_SQL)
    ground_truth = make_tiny_panel(
        spark, *((n**5, "a", n, None, None, float(n % 7)) for n in range(30))
    )
    rows = [(7, "f", "test", n**5, n / 4) for n in range(30)]
    batches = [
        table(spark, schema, *batch_rows)
        for batch_rows in (rows[:1], rows[1:20], [], rows[20:])
    ]
    (streaming_metrics,) = run_with_restart(
        PredictionMetrics(folder, ground_truth, ["algae"], metric_names),
        schema,
        *batches,
    ).collect()
    pairs = to_pairs(
        join_ground_truth(table(spark, schema, *rows), ground_truth, ["algae"]),
        ["algae"],
    )
    assert streaming_metrics.asDict() == pytest.approx(
        score_pairs(pairs, SPLIT_KEY, metric_names).first().asDict()
    )


@pytest.fixture
def batch_moments(spark, folder, configure, monkeypatch):
    """Provide a function that scores predictions against a 20,000-row panel and returns the aggregated DataFrame."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    ground_truth = spark.range(20_000).selectExpr("id AS row_id", "double(id) AS algae")
    captured_dfs = []
    monkeypatch.setattr(
        "gapcast.streaming.metrics.materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )

    def apply_predictions(rows):
        job = PredictionMetrics(folder, ground_truth, ["algae"], ["mae"])
        job.apply(
            table(spark, prediction_schema(["algae"]), *rows).selectExpr(
                "*", "now() AS batch_time"
            )
        )
        return captured_dfs[-1]

    return apply_predictions


def test_unmatched_ground_truth_is_filtered_before_shuffle(spark, batch_moments):
    original_conf = spark.conf.getAll
    (n_shuffled,) = get_shuffle_row_counts(
        batch_moments([(7, "f", "test", 20 * n, 2.0) for n in range(1000)]), "algae"
    )
    assert 1000 <= n_shuffled < 3000
    assert spark.conf.getAll == original_conf


def test_only_skewed_partition_is_aggregated_across_multiple_tasks(batch_moments):
    moments_df = batch_moments(
        [(min(n // 4, 500), "f", "test", n, n / 7) for n in range(12_000)]
    )
    (n_partial_aggregates,) = get_shuffle_row_counts(moments_df, "target_name")
    # Of the 500 small splits, only the 1/8 that share a partition with the hot key may span multiple tasks.
    assert 501 < n_partial_aggregates < 800 and "skewed" in get_executed_plan(
        moments_df
    )


def test_metrics_handle_invalid_predictions_and_duplicate_ground_truth_keys(
    spark, folder
):
    targets = ["green", "blue"]
    schema = prediction_schema(targets)
    ground_truth_rows = [(1, 1.0, 1.0), (2, None, 2.0), (2, INF, 4.0), (None, 1.0, 1.0)]
    ground_truth = table(
        spark, "row_id bigint, green double, blue double", *ground_truth_rows
    )
    first_batch = [
        (None, None, "test", 1, NAN, 3.0),
        (7, "f", "", 1, None, INF),
        (7, "f", "", None, 1.0, 1.0),
    ]
    second_batch = [
        *first_batch,
        (None, None, "test", 2, 5.0, 5.0),
        (7, "f", "", 9, 1.0, 1.0),
    ]
    batches = [table(spark, schema, *rows) for rows in ([], first_batch, second_batch)]
    metrics = run_with_restart(
        PredictionMetrics(folder, ground_truth, targets, ["max_error"]),
        schema,
        *batches,
    )
    assert collect_sorted_rows(metrics) == [(None, None, "test", "blue", 3, 3.0)]
