"""One boosting pass: a Spark job that computes the best splits of all growing trees from row blocks.

Each task aggregates its rows' residuals. Narrow trees use dense histograms of bounded size, which are collected.
Wide trees use sparse histograms: a shuffle merges them by node range, the reducers find the best splits,
and only the splits are collected. Once a tree's leaves are small, a single shuffle of their rows completes it.
Passes read only the data sampled for the current round's trees. Validation rows are scored in separate jobs.
"""

from __future__ import annotations

import gc
import math
import operator
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark import RDD

from gapcast.models import histograms
from gapcast.models.blocks import Block
from gapcast.models.histograms import (
    SubtreeRows,
    GrowingTree,
    Histogram,
    ActiveRows,
    Splits,
)
from gapcast.models.params import BoostingParams

NODES_PER_KEY = 512
NODE_HISTOGRAMS_PER_REDUCER = 1_000
SUBTREE_CELLS_PER_REDUCER = 2_000_000
MAX_FAN_IN = 256
PILE_SIZE = 8
# Dense histograms totaling at most this many cells (64 MB) across all tasks are summed on the driver, without a shuffle.
MAX_COLLECTED_CELLS = 4_000_000


@dataclass
class Grower:
    """Training state of one model.

    Training blocks hold the output of ``n_stored`` trees, and validation blocks that of ``n_scored`` trees.
    Residuals are quantized to multiples of ``quantum``, a power of two. This makes their sums exact, and
    therefore independent of summation order, for at least 100 million rows.
    """

    key: int
    fold: str
    label: int
    columns: np.ndarray
    params: BoostingParams
    base_score: float
    quantum: float
    trees: list[np.ndarray] = field(default_factory=list)
    growing: GrowingTree | None = None
    val_mse: list[float] = field(default_factory=list)
    n_scored: int = 0
    n_stored: int = 0

    @classmethod
    def starting(
        cls,
        key: int,
        fold: str,
        label: int,
        columns: np.ndarray,
        params: BoostingParams,
        mean: float,
        span: float,
    ) -> Grower:
        """Create a grower with no trees from the ``mean`` and range (``span``) of the training labels."""
        quantum = 2.0 ** (math.frexp(span or mean)[1] - 26)
        return cls(
            key, fold, label, columns, params, round(mean / quantum) * quantum, quantum
        )

    def n_sent_nodes(self) -> int:
        """Return the maximum number of nodes that a job has to send to its tasks."""
        pending_trees = self.trees[min(self.n_stored, self.n_scored) :]
        return sum(map(len, pending_trees)) + (
            len(self.growing.nodes) if self.growing else 0
        )

    def plant(self) -> GrowingTree | None:
        """Start the next round's tree, unless one is in progress or no rounds remain."""
        if self.growing is None and len(self.trees) < self.params.n_rounds:
            self.growing = GrowingTree(len(self.trees), self.columns, self.params)
        return self.growing

    def quanta(self, block: Block, output: np.ndarray) -> np.ndarray:
        """Return the quantized residuals, in units of ``quantum``."""
        return np.rint((block.labels[self.label] - output) / self.quantum)

    def open_rows(self, block: Block, output: np.ndarray) -> ActiveRows:
        is_sampled = self.growing.draws(block.row_hashes)
        return ActiveRows(
            self.growing,
            block.bins,
            is_sampled,
            self.quanta(block, output),
            self.quantum,
        )

    def deepen(self, pass_result: Splits | np.ndarray | list[list[Splits]]) -> None:
        """Grow the current tree by one level from splits or a dense histogram, or by all levels of its subtrees.

        A tree is complete when it reaches the maximum depth or no leaf gains from a split.
        """
        if isinstance(pass_result, Splits):
            self.growing.deepen(pass_result)
        elif isinstance(pass_result, list):
            self.growing.deepen_by_groves(pass_result)
        else:
            self.growing.deepen_by_grid(pass_result)
        if not self.growing.n_open:
            self.trees.append(self.growing.nodes)
            self.growing = None

    def squared_error(self, block: Block, output: np.ndarray) -> float:
        return np.square(block.labels[self.label] - output).sum()

    def scored(self, errors: Sequence[float]) -> None:
        """Record the validation error after each unscored tree, if there are validation rows, and mark all as scored."""
        self.val_mse.extend(errors)
        self.n_scored = len(self.trees)


class SampledBlock(NamedTuple):
    """The rows and ``columns`` of a block sampled by any tree in a round, at a fraction of the block's size.

    ``quanta`` (quantized residuals) and ``draws`` (a bitmask of the rows its tree sampled) are keyed by grower.
    """

    fold: str
    columns: np.ndarray
    bins: np.ndarray
    quanta: dict[int, np.ndarray]
    draws: dict[int, np.ndarray]


AnyBlock = TypeVar("AnyBlock", Block, SampledBlock)


def sample_blocks(blocks: RDD, growers: Sequence[Grower]) -> RDD:
    """Subsample the training ``blocks`` to the data needed by the passes for the growers' new trees."""
    payloads = _serialize_by_fold(growers, lambda grower: grower.n_stored)
    return blocks.mapPartitions(
        lambda part: (
            _sample_block(block, group)
            for block, group in _pair_with_growers(part, payloads)
            if group
        )
    )


def _sample_block(block: Block, growers: Sequence[Grower]) -> SampledBlock:
    sample_masks = {
        grower.key: grower.growing.draws(block.row_hashes) for grower in growers
    }
    rows = np.flatnonzero(np.any(list(sample_masks.values()), axis=0))
    columns = np.unique(np.concatenate([grower.growing.columns for grower in growers]))
    sampled = SampledBlock(
        block.fold, columns, block.bins[columns].take(rows, axis=1, mode="wrap"), {}, {}
    )
    for grower in growers:
        tree_outputs = (
            histograms.predict_binned(tree, block.bins) for tree in grower.trees
        )
        output = sum(tree_outputs, block.outputs.get(grower.key, grower.base_score))
        residuals = grower.quanta(block, output).take(rows, mode="wrap")
        sampled.quanta[grower.key] = (
            residuals.astype(np.int32)
            if np.abs(residuals).max(initial=0) < 2**31
            else residuals
        )
        sampled.draws[grower.key] = np.packbits(
            sample_masks[grower.key].take(rows, mode="wrap")
        )
    return sampled


def run_pass(blocks: RDD, growers: Sequence[Grower]) -> None:
    """Grow each grower's current tree by at least one level using the sampled ``blocks``."""
    growers_by_job = defaultdict(list)
    for grower in growers:
        tree = grower.growing
        growers_by_job[
            (
                _compute_dense_histograms
                if tree.gridded is not None
                else (
                    _compute_subtree_splits
                    if tree.has_small_leaves
                    else _compute_splits
                )
            )
        ].append(grower)
    for job, job_growers in growers_by_job.items():
        results = job(blocks, job_growers)
        for grower in job_growers:
            grower.deepen(results[grower.key])


def _compute_dense_histograms(
    blocks: RDD, growers: Sequence[Grower]
) -> dict[int, np.ndarray]:
    payloads = _serialize_by_fold(growers, lambda grower: len(grower.trees))

    def aggregate_partition(
        partition: Iterator[SampledBlock],
    ) -> Iterable[tuple[int, np.ndarray]]:
        partials = {}
        for key, rows in _iter_active_rows(partition, payloads):
            partials[key] = rows.add_to(
                partials[key] if key in partials else rows.tree.empty_grid()
            )
        return partials.items()

    histogram_rdd = blocks.mapPartitions(aggregate_partition)
    tasks_per_fold = blocks.getNumPartitions() / len(payloads)
    if (
        tasks_per_fold * sum(grower.growing.n_gridded_cells for grower in growers)
        <= MAX_COLLECTED_CELLS
    ):
        return histogram_rdd.reduceByKeyLocally(operator.add)
    histogram_rdd = _merge_partials(
        histogram_rdd,
        lambda rdd: rdd.reduceByKey(operator.add, blocks.context.defaultParallelism),
    )
    results = histogram_rdd.collectAsMap()
    histogram_rdd.cleanShuffleDependencies()
    return results


def _compute_splits(blocks: RDD, growers: Sequence[Grower]) -> dict[int, Splits]:
    payloads = _serialize_by_fold(growers, lambda grower: len(grower.trees))
    split_args = {
        grower.key: (len(grower.growing.columns), grower.params) for grower in growers
    }

    def aggregate_partition(
        partition: Iterator[SampledBlock],
    ) -> Iterator[tuple[tuple, Histogram]]:
        for key, rows in _iter_active_rows(partition, payloads):
            chunk_size = NODES_PER_KEY * len(rows.tree.columns) * rows.tree.n_bins
            for chunk_id, chunk in histograms.chunk_histogram(
                rows.histogram(), chunk_size
            ):
                yield (key, chunk_id), chunk

    n_nodes = blocks.getNumPartitions() * sum(
        grower.growing.n_open for grower in growers
    )
    n_reducers = min(
        1 + n_nodes // NODE_HISTOGRAMS_PER_REDUCER, blocks.context.defaultParallelism
    )
    merged_rdd = _merge_partials(
        blocks.mapPartitions(aggregate_partition),
        lambda rdd: _merge_by_key(rdd, n_reducers),
    )
    splits_rdd = merged_rdd.map(
        lambda kv: (kv[0], histograms.find_best_splits(kv[1], *split_args[kv[0][0]]))
    )
    return {
        key: Splits(*map(np.concatenate, zip(*chunks)))
        for key, chunks in _collect_by_grower(splits_rdd).items()
    }


def _compute_subtree_splits(
    blocks: RDD, growers: Sequence[Grower]
) -> dict[int, list[list[Splits]]]:
    payloads = _serialize_by_fold(growers, lambda grower: len(grower.trees))
    split_args = {
        grower.key: (grower.params.max_depth - grower.growing.depth, grower.params)
        for grower in growers
    }

    def key_by_node_range(
        partition: Iterator[SampledBlock],
    ) -> Iterator[tuple[tuple, SubtreeRows]]:
        return (
            ((key, start), chunk)
            for key, rows in _iter_active_rows(partition, payloads)
            for start, chunk in rows.groves()
        )

    n_cells = sum(
        grower.growing.nodes["cover"][0] * len(grower.growing.columns)
        for grower in growers
    )
    subtree_rdd = blocks.mapPartitions(key_by_node_range).groupByKey(
        math.ceil(n_cells / SUBTREE_CELLS_PER_REDUCER)
    )
    return _collect_by_grower(
        subtree_rdd.map(
            lambda kv: (
                kv[0],
                histograms.grow_subtree_levels(kv[1], *split_args[kv[0][0]]),
            )
        )
    )


def _collect_by_grower(rdd: RDD) -> dict[int, list]:
    """Collect the shuffle results, grouped by grower and ordered by node range."""
    by_grower = defaultdict(list)
    for (key, _), result in sorted(rdd.collect(), key=lambda kv: kv[0]):
        by_grower[key].append(result)
    rdd.cleanShuffleDependencies()
    return by_grower


def with_outputs(
    blocks: RDD,
    growers: Sequence[Grower],
    n_applied: Callable[[Grower], int],
    retained_keys: set[int],
) -> RDD:
    """Add the growers' pending trees to the block outputs. Validation blocks record their error after each tree.

    Existing outputs are retained only if their key is in ``retained_keys``.
    """
    broadcast_payloads = blocks.context.broadcast(
        _serialize_by_fold(growers, n_applied)
    )

    def update_outputs(partition: Iterator[Block]) -> Iterator[Block]:
        for block, fold_growers in _pair_with_growers(
            partition, broadcast_payloads.value
        ):
            outputs = {
                key: output
                for key, output in block.outputs.items()
                if key in retained_keys
            }
            errors = defaultdict(list)
            for grower in fold_growers:
                for tree in grower.trees:
                    output = outputs.get(
                        grower.key, grower.base_score
                    ) + histograms.predict_binned(tree, block.bins)
                    outputs[grower.key] = output
                    if block.is_val:
                        errors[grower.key].append(grower.squared_error(block, output))
            yield block._replace(outputs=outputs, errors=errors)

    return blocks.mapPartitions(update_outputs)


def collect_validation_errors(blocks: RDD) -> dict[int, list[float]]:
    """Return, per grower, the mean squared error after each tree most recently applied to the validation ``blocks``."""

    def append_row_count(block: Block) -> list[tuple[int, np.ndarray]]:
        return [
            (key, np.array([*errors, len(block.row_hashes)]))
            for key, errors in block.errors.items()
        ]

    totals = blocks.flatMap(append_row_count).reduceByKeyLocally(operator.add)
    return {key: (sums[:-1] / sums[-1]).tolist() for key, sums in totals.items()}


def _serialize_by_fold(
    growers: Sequence[Grower], n_applied: Callable[[Grower], int]
) -> dict[str, bytes]:
    """Pickle the growers without their already applied trees, per fold so that a task deserializes only what it needs."""
    by_fold = defaultdict(list)
    for grower in growers:
        by_fold[grower.fold].append(
            replace(grower, trees=grower.trees[n_applied(grower) :], val_mse=[])
        )
    return {fold: pickle.dumps(fold_growers) for fold, fold_growers in by_fold.items()}


@cache
def _freeze_modules() -> None:
    """Exclude all objects loaded so far from garbage collection, once per Python worker.

    Workers run the garbage collector after every task, and scanning all modules takes about as long as a pass.
    """
    gc.collect()
    gc.freeze()


def _pair_with_growers(
    blocks: Iterator[AnyBlock], payloads: Mapping[str, bytes]
) -> Iterator[tuple[AnyBlock, list[Grower]]]:
    _freeze_modules()
    deserialize = cache(pickle.loads)
    return (
        (block, deserialize(payloads[block.fold]) if block.fold in payloads else [])
        for block in blocks
    )


def _iter_active_rows(
    partition: Iterator[SampledBlock], payloads: Mapping[str, bytes]
) -> Iterator[tuple[int, ActiveRows]]:
    """Yield the rows that the current tree has yet to split, for each block and each grower in its fold."""
    for block, fold_growers in _pair_with_growers(partition, payloads):
        bins = np.zeros((block.columns[-1] + 1, block.bins.shape[1]), block.bins.dtype)
        bins[block.columns] = block.bins
        for grower in fold_growers:
            is_sampled = np.unpackbits(
                block.draws[grower.key], count=bins.shape[1]
            ).view(bool)
            yield grower.key, ActiveRows(
                grower.growing,
                bins,
                is_sampled,
                block.quanta[grower.key],
                grower.quantum,
            )


def _merge_partials(partials: RDD, merge_by_key: Callable[[RDD], RDD]) -> RDD:
    """Merge partial aggregates. Every task emits one per root, so high fan-in uses a salted two-stage aggregation."""
    if partials.getNumPartitions() > MAX_FAN_IN:
        n_salts = math.isqrt(partials.getNumPartitions())
        salted = partials.mapPartitionsWithIndex(
            lambda index, pairs: (((k, index % n_salts), h) for k, h in pairs)
        )
        partials = merge_by_key(salted).map(lambda kv: (kv[0][0], kv[1]))
    return merge_by_key(partials)


def _merge_by_key(partials: RDD, n_reducers: int) -> RDD:
    """Merge histograms by key. Each task emits one per key; reducers buffer them because batch merges are cheaper."""
    return partials.combineByKey(
        lambda histogram: [histogram],
        lambda acc, histogram: [histograms.merge(*acc, histogram)],
        lambda acc, other: (
            acc + other if len(acc) < PILE_SIZE else [histograms.merge(*acc, *other)]
        ),
        n_reducers,
    ).mapValues(lambda acc: histograms.merge(*acc))
