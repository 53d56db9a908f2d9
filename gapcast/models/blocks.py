"""Training and validation rows, binned and packed into blocks distributed across the cluster.

Blocks are an RDD of arrays because they are read hundreds of times and carry each model's cumulative
output; as a DataFrame, every pass would plan a query and convert all rows again.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from gapcast.errors import DataError, require_columns
from gapcast.functions.columns import any_of, lookup, transform_columns
from gapcast.functions.numbers import FINITE_SQL
from gapcast.models.histograms import to_bins
from gapcast.models.trees import to_matrix
from gapcast.session import get_checkpoint_folder, ship_package
from gapcast.sources.files import Location

MIN_ROWS_PER_TASK = 25_000
MAX_CELLS_PER_TASK = 16_000_000
ROWS_PER_BLOCK = 64_000
UPDATES_PER_COPY = 20


class Block(NamedTuple):
    """Training or validation rows of one fold, with each model's output as of the last update.

    Validation blocks also hold ``errors``: each model's sum of squared errors after every tree of that update.
    """

    fold: str
    is_val: bool
    bins: np.ndarray
    labels: np.ndarray
    row_hashes: np.ndarray
    outputs: dict[int, np.ndarray]
    errors: dict[int, list[float]] | None = None

    def rows(self, indices: np.ndarray) -> Block:
        """Return a block of the rows at ``indices``, without model outputs."""
        arrays = (
            values.take(indices, axis=-1)
            for values in (self.bins, self.labels, self.row_hashes)
        )
        return Block(self.fold, self.is_val, *arrays, {})


def gathered(pieces: Iterable[Block]) -> Iterator[Block]:
    """Concatenate blocks by fold and split until they reach ``ROWS_PER_BLOCK`` rows, dropping model outputs."""

    def concat_blocks(blocks: list[Block]) -> Block:
        arrays = zip(
            *((piece.bins, piece.labels, piece.row_hashes) for piece in blocks)
        )
        return Block(
            blocks[0].fold,
            blocks[0].is_val,
            *(np.concatenate(parts, axis=-1) for parts in arrays),
            {},
        )

    buffers = defaultdict(list)
    for piece in pieces:
        (buffer := buffers[piece.fold, piece.is_val]).append(piece)
        if sum(len(part.row_hashes) for part in buffer) >= ROWS_PER_BLOCK:
            yield concat_blocks(buffers.pop((piece.fold, piece.is_val)))
    yield from map(concat_blocks, buffers.values())


class TrainingBlocks:
    """The ``train`` and ``val`` rows of ``folds``. Within a ``with`` block, ``rdd`` is cached and checkpointed."""

    def __init__(
        self,
        df: DataFrame,
        folds: Sequence[str],
        inputs: Sequence[str],
        labels: Sequence[str],
        max_bin: int,
    ) -> None:
        self.spark = df.sparkSession
        self.inputs = list(inputs)
        self.labels = list(labels)
        require_columns(
            df.columns,
            ["fold", "split_name", "row_id", *inputs, *labels],
            "the rows to fit",
        )
        train_val_df = df.where(
            F.col("fold").isin(*folds) & F.col("split_name").isin("train", "val")
        )
        is_val = (F.col("split_name") == "val").alias("is_val")
        row_hash = F.xxhash64("row_id").alias("row_hash")
        value_cols = [*inputs, *labels]
        self._rows = transform_columns(
            train_val_df.select("fold", is_val, row_hash, *value_cols),
            value_cols,
            FINITE_SQL,
        )

        self.facts = _compute_fold_stats(self._rows, folds, labels)
        self.edges = _compute_bin_edges(
            self._rows.where(~F.col("is_val")), folds, inputs, max_bin
        )
        cores_per_fold = math.ceil(
            self.spark.sparkContext.defaultParallelism / len(folds)
        )
        self._shards = {
            fold: _n_shards(self.facts[fold].n_rows, len(value_cols), cores_per_fold)
            for fold in folds
        }
        self.rows_per_task = max(
            self.facts[fold].n_rows / self._shards[fold] for fold in folds
        )
        self.rdd: RDD | None = None

    def __enter__(self) -> TrainingBlocks:
        ship_package(self.spark)
        self.rdd = _bin_and_shard(
            self._rows, self._shards, self.edges, self.inputs, self.labels
        )
        self._own_copy = _checkpoint_blocks(
            self.spark, self.rdd.persist(StorageLevel.MEMORY_AND_DISK)
        )
        return self

    def __exit__(self, *_: object) -> None:
        self.rdd.unpersist()
        self._own_copy.discard()


class IncrementalBlocks:
    """Blocks whose outputs are updated as trees are added. Updates run lazily, in the next job that reads ``rdd``.

    Periodic checkpoints to shared storage limit recomputation after an executor is lost.
    """

    def __init__(self, spark: SparkSession, blocks: RDD) -> None:
        self.spark = spark
        self._cached = []
        self._own_copies = []
        self._n_updates = 0
        self.update(blocks)

    def update(self, blocks: RDD) -> None:
        # At other storage levels, every pass would have to decompress all blocks first.
        self.rdd = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._cached.append(blocks)
        self._n_updates += 1
        if self._n_updates % UPDATES_PER_COPY == 0:
            self._own_copies.append(_checkpoint_blocks(self.spark, blocks))

    def release(self, keep: int = 1) -> None:
        """Drop all but the last ``keep`` cached RDDs and checkpoints. Call after a job has read the latest update."""
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._own_copies) > keep:
            self._own_copies.pop(0).discard()

    def __enter__(self) -> IncrementalBlocks:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(keep=0)


def _checkpoint_blocks(spark: SparkSession, blocks: RDD) -> Location:
    """Checkpoint cached ``blocks`` to shared storage so that a lost executor's partitions can be re-read."""
    get_checkpoint_folder(spark)
    blocks.checkpoint()
    blocks.count()
    return Location(spark, blocks.getCheckpointFile())


def _compute_fold_stats(
    df: DataFrame, folds: Sequence[str], labels: Sequence[str]
) -> dict[str, Row]:
    """Return each fold's ``n_rows`` and the ``means`` and ``ranges`` of its training labels."""
    train_labels = [F.when(~F.col("is_val"), F.col(name)) for name in labels]
    stats_df = df.groupBy("fold").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~F.col("is_val")).alias("n_train"),
        F.count_if(any_of(map(F.isnull, labels))).alias("n_unlabelled"),
        F.array(*map(F.avg, train_labels)).alias("means"),
        F.array(*(F.max(label) - F.min(label) for label in train_labels)).alias(
            "ranges"
        ),
    )
    fold_stats = {row.fold: row for row in stats_df.collect() if row.n_train}
    if empty_folds := [fold for fold in folds if fold not in fold_stats]:
        raise DataError(f"Folds without training rows: {empty_folds}")
    if unlabelled_counts := {
        fold: row.n_unlabelled for fold, row in fold_stats.items() if row.n_unlabelled
    }:
        raise DataError(
            f"Rows whose labels are not finite, by fold: {unlabelled_counts}"
        )
    return fold_stats


def _compute_bin_edges(
    train_df: DataFrame, folds: Sequence[str], inputs: Sequence[str], max_bin: int
) -> dict[str, list]:
    """Compute quantile bin edges per fold and feature. Low-cardinality features get one bin per value.

    Values are first rounded down to 13 significant bits. This bounds the number of distinct values to rank
    and, unlike a quantile sketch, gives the same edges regardless of row order.
    """
    value = F.col("value")
    step = F.pow(2, F.floor(F.log2(F.abs(value))) - 12)
    quantized = F.coalesce(F.floor(F.try_divide(value, step)) * step, F.lit(0.0))
    feature_window = Window.partitionBy("fold", "feature")
    ordered_window = feature_window.orderBy(value)
    quantile = (F.sum("count").over(ordered_window) - F.col("count")) / F.sum(
        "count"
    ).over(feature_window)
    is_low_cardinality = F.count("*").over(feature_window) <= max_bin
    bin_id = F.when(
        is_low_cardinality, F.row_number().over(ordered_window) - 1
    ).otherwise(F.floor(quantile * max_bin))
    edges_df = (
        train_df.select(
            "fold", F.posexplode(F.array(*inputs)).alias("feature", "value")
        )
        .where(value.isNotNull())
        .groupBy("fold", "feature", quantized.alias("value"))
        .count()
        .withColumn("bin", bin_id)
        .where(F.col("bin") > 0)
        .groupBy("fold", "feature", "bin")
        .agg(F.min(value).alias("edge"))
        .groupBy("fold", "feature")
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    )
    edges = {(row.fold, row.feature): row.edges for row in edges_df.collect()}
    return {
        fold: [np.array(edges.get((fold, index), [])) for index in range(len(inputs))]
        for fold in folds
    }


def _n_shards(n_rows: int, n_columns: int, n_cores: int) -> int:
    return max(
        math.ceil(n_rows * n_columns / MAX_CELLS_PER_TASK),
        min(n_cores, math.ceil(n_rows / MIN_ROWS_PER_TASK)),
    )


def _bin_and_shard(
    df: DataFrame,
    n_shards: Mapping[str, int],
    edges: Mapping,
    inputs: list[str],
    labels: list[str],
) -> RDD:
    """Bin rows before the shuffle, then hash-partition each fold evenly across its shards."""
    shard_offsets = dict(zip(n_shards, accumulate(n_shards.values(), initial=0)))

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in gathered(bin_batches(batches, edges, inputs, labels)):
            row_shards = block.row_hashes % np.uint64(n_shards[block.fold])
            order = np.argsort(row_shards)
            shard_ids, starts = np.unique(row_shards[order], return_index=True)
            pieces = [
                pickle.dumps(block.rows(indices))
                for indices in np.split(order, starts[1:])
            ]
            yield pa.record_batch(
                {
                    "shard": shard_ids.astype(np.int32) + shard_offsets[block.fold],
                    "piece": pieces,
                }
            )

    sharded_df = df.mapInArrow(
        assign_shards, "shard int, piece binary"
    ).repartitionById(sum(n_shards.values()), "shard")
    return sharded_df.rdd.map(lambda row: pickle.loads(row.piece)).mapPartitions(
        gathered
    )


def bin_batches(
    batches: Iterable[pa.RecordBatch],
    edges: Mapping,
    inputs: list[str],
    labels: list[str],
) -> Iterator[Block]:
    """Yield a binned block per batch, fold and split. Only one batch at a time is held in memory as doubles."""
    for batch in batches:
        features, targets = (
            to_matrix(batch.select(names).columns) for names in (inputs, labels)
        )
        hashes = batch["row_hash"].to_numpy().view(np.uint64)
        val_mask = batch["is_val"].to_numpy(zero_copy_only=False)
        for fold in pc.unique(batch["fold"]).to_pylist():
            fold_mask = pc.equal(batch["fold"], fold).to_numpy(zero_copy_only=False)
            for is_val in (False, True):
                if (indices := np.flatnonzero(fold_mask & (val_mask == is_val))).size:
                    bins = to_bins(features.take(indices, axis=1), edges[fold])
                    yield Block(
                        fold,
                        is_val,
                        bins,
                        targets.take(indices, axis=1),
                        hashes[indices],
                        {},
                    )
