"""Skew-resistant group-wise operations that stay distributed when one group holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapcast.functions.columns import ColumnOrName, all_of, quoted, transform_columns
from gapcast.session import materialize

_STEPS_PER_BLOCK = 65_536


def join_by_group(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to per-group attributes with null-safe key matching.

    The number of groups grows with the data, so no broadcast is forced: adaptive query execution
    broadcasts ``groups`` if it is small at runtime, and otherwise splits skewed partitions across tasks.
    Skew handling applies only if the join has its own shuffles that no adjacent aggregation relies
    on, which using a single struct as the join key ensures.
    """
    join_key = F.struct(*keys)
    value_columns = [name for name in groups.columns if name not in keys]
    return df.join(
        groups.select(join_key.alias("_group"), *value_columns),
        join_key == F.col("_group"),
        how,
    ).drop("_group")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str, ranked: bool = False
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version_col``. Tied rows must be identical.

    Rows are reduced per key before the shuffle, and unused columns are pruned from the scan. By default this
    uses one aggregate per column, which shuffles a copy of the version for each. ``ranked`` sorts the rows
    instead and shuffles them unchanged, which is better for wide rows and before a window in key order.
    """
    columns = df.columns
    if ranked:
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc(version_col))
        )
        latest = df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")
        # Match ``max_by``: return null values when the version is null.
        return transform_columns(
            latest,
            set(columns) - {*keys, version_col},
            f"nvl2({quoted(version_col)}, {{0}}, NULL)",
        )
    value_columns = [
        quoted(name) for name in columns if name not in (*keys, version_col)
    ]
    latest_values = [
        F.expr(f"max_by({name}, {quoted(version_col)}) AS {name}")
        for name in value_columns
    ]
    return (
        df.groupBy(*keys)
        .agg(F.max(version_col).alias(version_col), *latest_values)
        .selectExpr(*map(quoted, columns))
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = 100_000
) -> DataFrame:
    """Compute the exact median of a non-null ``value_col`` per group, without collecting the group's values.

    Approximate percentiles first give lower and upper bounds. Clamping all values to those bounds
    preserves the median but leaves only about ``6 / accuracy`` of a group's values distinct; only these
    are counted and ranked.
    """
    quantiles = [0.5 - 2 / accuracy, 0.5 + 2 / accuracy]
    bounds = df.groupBy(*keys).agg(
        F.percentile_approx(value_col, quantiles, accuracy).alias("bracket")
    )
    clamped = F.least(F.greatest(value_col, F.col("bracket")[0]), F.col("bracket")[1])
    counts = (
        join_by_group(df, bounds, keys).groupBy(*keys, clamped.alias(value_col)).count()
    )

    group_window = Window.partitionBy(*keys)
    cumulative_counts = counts.withColumns(
        {
            "up_to": F.sum("count").over(group_window.orderBy(value_col)),
            "total": F.sum("count").over(group_window),
        }
    )
    n_below = F.col("up_to") - F.col("count")
    n_above = F.col("total") - F.col("up_to")
    median_rows = cumulative_counts.where(
        all_of(2 * count <= F.col("total") for count in (n_below, n_above))
    )
    return median_rows.groupBy(*keys).agg(F.avg(value_col).alias(value_col))


def with_running_min(
    df: DataFrame, keys: Sequence[str], step_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the running minimum of ``value_col`` per group, ordered by ``step_col``, a unique 32-bit number.

    Steps are bucketed into blocks. One window runs within each block and one over the block minima, so
    no window partition exceeds 65,536 rows however long the series is.
    """
    bucketed = df.withColumn("block", F.floor(F.col(step_col) / _STEPS_PER_BLOCK))
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_minima = (
        bucketed.groupBy(*keys, "block")
        .agg(F.min(value_col).alias("carried"))
        .withColumn("carried", F.min("carried").over(preceding_blocks))
    )
    block_running_min = F.min(value_col).over(
        Window.partitionBy(*keys, "block").orderBy(step_col)
    )
    joined = join_by_group(bucketed, preceding_minima, [*keys, "block"])
    return joined.withColumn(output_col, F.least(block_running_min, "carried")).drop(
        "block", "carried"
    )


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_by: Sequence[ColumnOrName],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` per group, ordered by ``block_col`` and then ``order_by``.

    One window runs within each block and one over the block totals, so no task processes a whole group.
    """

    def sum_preceding(window) -> Column:
        return F.coalesce(
            F.sum("_value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    with_value = df.withColumn("_value", value)
    block_totals = with_value.groupBy(*keys, block_col).agg(
        F.sum("_value").alias("_value")
    )
    block_offsets = block_totals.select(
        *keys,
        block_col,
        sum_preceding(Window.partitionBy(*keys).orderBy(block_col)).alias("_carried"),
    )
    local_sums = with_value.withColumn(
        output_col,
        sum_preceding(
            Window.partitionBy(F.struct(*keys, block_col)).orderBy(*order_by)
        ),
    )
    joined = join_by_group(local_sums, block_offsets, [*keys, block_col])
    return joined.withColumn(output_col, F.col(output_col) + F.col("_carried")).drop(
        "_value", "_carried"
    )


def with_global_prefix_sum(
    df: DataFrame, order_by: Sequence[ColumnOrName], value: Column, output_col: str
) -> DataFrame:
    """Add the global exclusive prefix sum of ``value``, ordered by ``order_by``, without a single-partition shuffle."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    return with_prefix_sum(partitioned, [], "_range", order_by, value, output_col).drop(
        "_range"
    )
