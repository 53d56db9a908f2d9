from collections import Counter

import pytest
from pyspark.sql import functions as F

from gapcast.llm import spread
from tests.llm.corpus import make_dataframe

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 24,
}


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_tiled_join_matches_brute_force(spark):
    left_keys = (
        ["both"] * 300
        + ["left"] * 900
        + ["right", "rare"]
        + [None] * 600
        + ["only left"] * 600
    )
    right_keys = (
        ["both"] * 270
        + ["right"] * 900
        + ["left", "rare", None, None]
        + ["only right"] * 600
    )
    left_rows, right_rows = (
        [(i % 500, key) for i, key in enumerate(keys)]
        for keys in (left_keys, right_keys)
    )
    input_dfs = make_dataframe(spark, left_rows, "a long, key string"), make_dataframe(
        spark, right_rows, "b long, key string"
    )
    actual = spread.join_tiled(*input_dfs, ["key"], "a", "b").toArrow().to_pydict()
    assert list(actual) == ["a", "key", "b"]
    expected = Counter(
        (a, left_key, b)
        for a, left_key in left_rows
        for b, right_key in right_rows
        if left_key == right_key
    )
    assert Counter(zip(*actual.values())) == expected
    assert (
        spread.join_tiled(
            input_dfs[0], input_dfs[1].limit(0), ["key"], "a", "b"
        ).collect()
        == []
    )


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_tiled_join_balances_skewed_key_without_aqe(spark, configure, hot_side):
    configure(SHUFFLE_JOIN_CONF)
    skewed_df = spark.range(60_000).selectExpr(
        "id AS a", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    lookup_df = spark.range(1000).selectExpr("id AS b", "id AS key")
    (left_df, left_id_col), (right_df, right_id_col) = (
        (skewed_df, "a"),
        (lookup_df, "b"),
    )[:: 1 if hot_side == "left" else -1]
    assert (
        largest_partition_fraction(
            spread.join_tiled(left_df, right_df, ["key"], left_id_col, right_id_col)
        )
        < 0.1
    )
    assert largest_partition_fraction(left_df.join(right_df, "key")) > 1 / 3


@pytest.mark.parametrize(("padding", "is_shuffled"), [(10, False), (10_000, True)])
def test_lookup_table_is_broadcast_only_below_size_threshold(
    spark, configure, padding, is_shuffled
):
    configure(SHUFFLE_JOIN_CONF)
    lookup_df = spark.range(1000).selectExpr(
        "id AS key", f"rpad(string(id), {padding}, 'x') AS fact"
    )
    joined_df = spread.join_lookup(
        spark.range(50).selectExpr("id", "id % 7 AS key"), lookup_df, "key", "id"
    )
    assert (
        "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_shuffled
    assert joined_df.count() == 50
