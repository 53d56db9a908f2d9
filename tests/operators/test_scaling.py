"""Test that query plans scale to large, skewed data and that skew-resistant operators return exact results."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gapcast.layout import ALGAE_PANEL
from gapcast.operators.features import (
    ROLLING_STATISTICS,
    RollingSettings,
    history_feature_names,
    with_features,
)
from gapcast.operators.panel import deduplicate_site_days
from gapcast.operators.skew import (
    exact_median,
    join_by_group,
    latest_per_key,
    with_running_min,
)
from gapcast.plans.scoring import build_features_from_date
from gapcast.queries import ingestion
from gapcast.sources.tables import load_table
from tests.builders import (
    TINY_LAYOUT,
    day,
    get_executed_plan,
    collect_sorted_rows,
    table,
    make_tiny_panel,
)


def test_skew_join_splits_hot_key_between_two_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 90_000, numPartitions=8).withColumn(
        "run", F.when(F.col("id") % 3 > 0, F.col("id") % 1000)
    )
    counts_df = skewed_df.groupBy("run").count()
    result_df = (
        join_by_group(skewed_df, counts_df, ["run"])
        .groupBy("run")
        .agg(F.count("*") == F.max("count"), F.sum("id"))
    )
    assert "SortMergeJoin(skew=true)" in get_executed_plan(result_df)
    assert [row[1] for row in result_df.collect()] == [True] * 1001


def test_all_features_share_one_shuffle_after_deduplication(spark):
    feature_names = history_feature_names(
        TINY_LAYOUT, RollingSettings((3, 30), tuple(ROLLING_STATISTICS))
    )
    plan = get_executed_plan(
        with_features(
            deduplicate_site_days(
                make_tiny_panel(spark, (1, "a", 0), (2, "b", 0)), TINY_LAYOUT
            ),
            feature_names,
            TINY_LAYOUT,
        )
    )
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Window [")) == (
        2,
        1,
        1,
    )
    assert "partial_max_by" in plan


def test_ranked_latest_per_key_matches_default_and_limits_rows_before_shuffle(spark):
    edge_case_rows = [
        (None, 1, 1.0),
        (None, 2, None),
        ("", 3, 3.0),
        ("", 3, 3.0),
        ("", None, 4.0),
        ("a", None, 5.0),
    ]
    df = table(spark, "key string, version int, value double", *edge_case_rows)
    ranked_df = latest_per_key(df, ["key"], "version", ranked=True)
    assert "1, Partial" in get_executed_plan(ranked_df)
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(
        latest_per_key(df, ["key"], "version")
    )


def test_scoring_from_date_pushes_down_date_filter_and_prunes_columns(spark, data_dir):
    features_df = build_features_from_date(
        load_table(spark, data_dir, "site_days"),
        day(0),
        ["lstm_lswt_c_mean_3"],
        ALGAE_PANEL,
    )
    plan = get_executed_plan(features_df.select("lstm_lswt_c_mean_3"))
    assert "GreaterThanOrEqual(obs_date,2023-12-30)" in plan
    assert "struct<row_id:bigint,site:string,obs_date:date,lstm_lswt_c:double>" in plan


def test_timestamps_are_parsed_once_across_multiple_filters(spark, data_dir):
    plan = get_executed_plan(ingestion.subset_pixel_extracts(spark, data_dir))
    assert (plan.count("RLIKE"), plan.count("Exchange")) == (1, 0)


@pytest.mark.parametrize("accuracy", [5, 100_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(1)
    groups = [rng.exponential(size=size) for size in (1, 2, 3, 10, 2_000, 2_001)]
    groups += [np.array([1.0] * 50 + [2.0] * 50), np.round(rng.normal(size=999))]
    df = table(
        spark,
        "key int, value double",
        *((key, v) for key, values in enumerate(groups) for v in values),
    )
    medians = collect_sorted_rows(
        exact_median(df.repartition(4), ["key"], "value", accuracy)
    )
    assert medians == [(key, np.median(values)) for key, values in enumerate(groups)]


def test_blockwise_running_min_matches_window_function(spark):
    df = spark.range(600).select(
        (F.col("id") % 2).alias("key"),
        (F.col("id") * 997 - 200_000).alias("step"),
        F.when(F.col("id") % 7 > 1, F.xxhash64("id") % 1000 - F.col("id")).alias(
            "value"
        ),
    )
    expected_df = df.withColumn(
        "lowest", F.min("value").over(Window.partitionBy("key").orderBy("step"))
    )
    assert collect_sorted_rows(
        with_running_min(df, ["key"], "step", "value", "lowest")
    ) == collect_sorted_rows(expected_df)
