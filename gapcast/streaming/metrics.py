"""Running error metrics over a stream of predictions."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcast.errors import require_choice, require_columns
from gapcast.functions.columns import any_of, alias_columns
from gapcast.functions.metrics import MOMENT_METRICS_SQL, error_moments, merge_moments
from gapcast.functions.numbers import is_finite
from gapcast.operators.evaluation import SPLIT_KEY, prediction_column_names, to_pairs
from gapcast.operators.skew import join_by_group
from gapcast.session import configured, materialize, get_shuffle_partitions
from gapcast.sources.files import Location
from gapcast.sources.keyed_table import KeyedTable
from gapcast.sources.sinks import observed
from gapcast.streaming.job import StreamingJob

_GROUP_KEY = [*SPLIT_KEY, "target_name"]
_ID_RANGE_BITS = 5
_STATE_STORE = "spark.sql.streaming.stateStore"
_BLOOM_FILTER = "spark.sql.optimizer.runtime.bloomFilter"
_FILTER_BITS_PER_ID = 16
_MAX_FILTER_BITS = 2**26
# A task's partial moments hold 19 values; an (actual, predicted) pair holds two.
_MOMENTS_TO_PAIR_SIZE_RATIO = 9


class PredictionMetrics(StreamingJob):
    """Evaluates deduplicated predictions against a static panel, per run, fold, split and target.

    Duplicates can arrive arbitrarily late, so deduplication keys are kept indefinitely, off-heap in RocksDB.
    Each batch looks up ground truth for its own rows only and merges their moments into the stored ones.
    """

    options = {
        f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(
        self,
        location: Location,
        panel_df: DataFrame,
        targets: Sequence[str],
        metrics: Sequence[str],
    ) -> None:
        super().__init__(location)
        for name in metrics:
            require_choice("running metric", name, MOMENT_METRICS_SQL)
        require_columns(panel_df.columns, ("row_id", *targets), "the panel")
        self.truth = panel_df.select("row_id", *targets)
        self.targets = targets
        self.metrics = metrics
        self.table = KeyedTable(location / "moments", _GROUP_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the batch timestamp, which stays the same on replay.
        return stream_df.dropDuplicates([*SPLIT_KEY, "row_id"]).withColumn(
            "batch_time", F.current_timestamp()
        )

    def apply(self, batch_df: DataFrame) -> None:
        count_exprs = {
            "n_rows": F.count("*"),
            "n_splits": F.approx_count_distinct(F.xxhash64(*SPLIT_KEY)),
        }
        batch_df, observation = observed(
            batch_df, low=F.min("row_id"), high=F.max("row_id"), **count_exprs
        )
        batch_df = materialize(batch_df).where(
            any_of(map(is_finite, prediction_column_names(self.targets)))
        )
        n_rows, n_splits = (observation.get[name] for name in count_exprs)
        truth_df = self.truth.where(
            _id_range_filter(
                batch_df, (observation.get["high"] or 0) - (observation.get["low"] or 0)
            )
        )
        pairs_df = to_pairs(
            _maybe_repartition_by_split(
                truth_df.join(batch_df, "row_id"), n_rows, n_splits
            ),
            self.targets,
        )
        moments = error_moments(F.col("actual"), F.col("predicted")).alias("moments")
        with configured(pairs_df.sparkSession, _bloom_filter_options(n_rows)):
            updates_df = materialize(
                pairs_df.groupBy(*_GROUP_KEY, "batch_time").agg(moments)
            )

        stored_df = self.table.read(
            lambda df: join_by_group(df, updates_df, _GROUP_KEY, "left_semi"),
            like=updates_df,
        )
        previous_df = stored_df.select(
            *_GROUP_KEY,
            F.col("batch_time").alias("time_before"),
            F.col("moments").alias("before"),
        )
        pending_df = join_by_group(updates_df, previous_df, _GROUP_KEY, "left").where(
            "batch_time IS DISTINCT FROM time_before"
        )
        merged_moments = F.when(
            F.isnotnull("before"), merge_moments(F.col("before"), F.col("moments"))
        )
        self.table.upsert(
            pending_df.select(
                *_GROUP_KEY,
                "batch_time",
                F.coalesce(merged_moments, "moments").alias("moments"),
            )
        )

    def read(self) -> DataFrame:
        metrics = {name: F.expr(MOMENT_METRICS_SQL[name]) for name in self.metrics}
        return (
            self.table.read()
            .select(*_GROUP_KEY, "moments.*")
            .select(*_GROUP_KEY, "n_rows", *alias_columns(metrics))
        )


def _id_range_filter(batch_df: DataFrame, id_span: int) -> Column:
    """Build a pushdown predicate covering the batch's row IDs with at most 33 ranges. ``id_span`` is max ID - min ID."""
    bucket = F.shiftright("row_id", max(id_span.bit_length() - _ID_RANGE_BITS, 0))
    ranges = batch_df.groupBy(bucket).agg(F.min("row_id"), F.max("row_id")).collect()
    return any_of(
        F.col("row_id").between(min_id, max_id) for _, min_id, max_id in ranges
    )


def _maybe_repartition_by_split(df: DataFrame, n_rows: int, n_splits: int) -> DataFrame:
    """Repartition by split if shuffling the rows moves less data than shuffling every task's partial moments."""
    if (
        n_rows
        >= n_splits
        * get_shuffle_partitions(df.sparkSession)
        * _MOMENTS_TO_PAIR_SIZE_RATIO
    ):
        return df
    # The aggregation cannot rely on partitioning by a derived hash column, so AQE is free to split skewed partitions.
    return (
        df.select(F.hash(*SPLIT_KEY).alias("_split"), "*")
        .hint("rebalance", "_split")
        .drop("_split")
    )


def _bloom_filter_options(n_ids: int) -> dict[str, str]:
    """Return options for a runtime Bloom filter (at most 8 MB) that drops a join's unmatched left rows before the shuffle.

    Spark only builds it if the right side has a predicate. A saturated filter just yields more false positives.
    """
    n_bits = min(_FILTER_BITS_PER_ID * max(n_ids, 1), _MAX_FILTER_BITS)
    # With this expected item count, each item sets one bit, which keeps the tasks' partial filters cheap to shuffle.
    n_items = n_bits // 2
    options = {"numBits": n_bits, "expectedNumItems": n_items, "maxNumItems": n_items}
    options |= {
        "applicationSideScanSizeThreshold": 0,
        "creationSideThreshold": sys.maxsize,
    }
    return {f"{_BLOOM_FILTER}.{name}": str(value) for name, value in options.items()}
