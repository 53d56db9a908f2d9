"""Exact gradient boosting: every split of every tree is chosen from the residuals of all previous trees.

A tree grows one level per pass over the rows. Two execution strategies produce the same trees:

* Data-parallel: rows stay distributed, and all fits (folds, targets, trials) share each pass.
* Task-parallel: a small fold costs less to scan than a Spark job does to start, so its fits are
  distributed instead, and each makes its passes over a copy of the binned rows.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache, reduce
from itertools import count, zip_longest

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from gapcast.models.blocks import Block, IncrementalBlocks, TrainingBlocks, gathered
from gapcast.models.histograms import (
    GrowingTree,
    ActiveRows,
    Splits,
    find_best_splits,
    predict_binned,
    grow_subtree_levels,
    merge,
    with_real_thresholds,
)
from gapcast.models.params import FitSpec, FitResult, Fitter, TrainingHistory
from gapcast.models.passes import (
    Grower,
    sample_blocks,
    collect_validation_errors,
    run_pass,
    with_outputs,
)
from gapcast.models.predict import (
    MAX_NODES_PER_TASK,
    check_broadcast_size,
    sendable_batches,
)
from gapcast.models.trees import LEAF, TreeModel

# Up to this many feature values, a local pass over a fold is faster than a distributed Spark job.
MAX_CELLS_PER_COPY = 8_000_000
# Below this row count, aggregating into one histogram is faster than filling a grid feature by feature.
MIN_ROWS_PER_GRID = 2_000
# Whenever tasks sample rows, they traverse the trees not yet included in the blocks' outputs. Updating the
# outputs costs about as much as traversing this many trees, plus a fixed overhead of this many single-row traversals.
TREES_PER_CHECKPOINT = 10
WALKS_PER_CHECKPOINT = 400_000
# For up to this many passes, recomputing a round's row sample in each pass is faster than caching it.
MAX_DRAWS_PER_ROUND = 2

#: The growers of one fit (a ``team``), one per label.
GrowerGroup = Sequence[Grower]


@contextmanager
def boosted_trees(rows: DataFrame) -> Iterator[Fitter]:
    """Yield a function that fits models on ``rows``, which have ``fold``, ``split_name``, ``row_id``, inputs and labels.

    The ``train`` split is fitted, ``val`` drives early stopping, and other splits are never read. Every tree split
    learns a default direction for missing values. Binned rows are cached and reused across calls.
    Binning takes three scans, each over different columns, so ``rows`` should come from a stored table.
    """
    with ExitStack() as stack:

        @cache
        def get_blocks(*args: object) -> TrainingBlocks:
            return stack.enter_context(TrainingBlocks(rows, *args))

        def run_fits(fits: Sequence[FitSpec]) -> list[FitResult]:
            folds = tuple(sorted({fit.fold for fit in fits}))
            inputs = tuple(dict.fromkeys(name for fit in fits for name in fit.inputs))
            labels = tuple(dict.fromkeys(name for fit in fits for name in fit.labels))
            results = {}
            for max_bin in sorted({fit.params.max_bin for fit in fits}):
                fit_group = [
                    fit for fit in dict.fromkeys(fits) if fit.params.max_bin == max_bin
                ]
                # Tasks start in this order, so schedule the most expensive fits first to avoid stragglers.
                fit_group.sort(key=_estimate_max_cost, reverse=True)
                results.update(
                    zip(
                        fit_group,
                        _fit_all(get_blocks(folds, inputs, labels, max_bin), fit_group),
                    )
                )
            return [results[fit] for fit in fits]

        yield run_fits


def fit_boosted_trees(rows: DataFrame, fits: Sequence[FitSpec]) -> list[FitResult]:
    with boosted_trees(rows) as run_fits:
        return run_fits(fits)


def _estimate_max_cost(fit: FitSpec) -> float:
    """Estimate how many feature values a fit reads per row, assuming no early stopping."""
    params = fit.params
    n_levels = len(fit.labels) * params.n_rounds * params.max_depth
    return n_levels * len(fit.inputs) * params.colsample_bytree * params.subsample


def _fit_all(blocks: TrainingBlocks, fits: Sequence[FitSpec]) -> list[FitResult]:
    keys = count()
    teams = [
        [_create_grower(next(keys), fit, label, blocks) for label in fit.labels]
        for fit in fits
    ]
    if (
        max(stats.n_rows for stats in blocks.facts.values()) * len(blocks.inputs)
        <= MAX_CELLS_PER_COPY
    ):
        teams = _grow_task_parallel(blocks, teams)
    else:
        _grow_in_shared_passes(blocks, teams)
    return [_build_fit_result(fit, team, blocks) for fit, team in zip(fits, teams)]


def _create_grower(
    key: int, fit: FitSpec, label: str, blocks: TrainingBlocks
) -> Grower:
    index = blocks.labels.index(label)
    stats = blocks.facts[fit.fold]
    feature_indices = np.array([blocks.inputs.index(name) for name in fit.inputs])
    return Grower.starting(
        key,
        fit.fold,
        index,
        feature_indices,
        fit.params,
        stats.means[index],
        stats.ranges[index],
    )


def _grow_in_shared_passes(
    blocks: TrainingBlocks, teams: Sequence[GrowerGroup]
) -> None:
    """Run data-parallel boosting rounds until every fit reaches its round limit or stops early."""
    with (
        IncrementalBlocks(
            blocks.spark, blocks.rdd.filter(lambda block: not block.is_val)
        ) as train,
        IncrementalBlocks(
            blocks.spark, blocks.rdd.filter(lambda block: block.is_val)
        ) as val,
    ):
        while teams := [team for team in teams if not _is_done(team)]:
            growers = [grower for team in teams for grower in team]
            near_node_limit = (
                sum(map(Grower.n_sent_nodes, growers)) > MAX_NODES_PER_TASK / 2
            )
            unscored = [
                grower for grower in growers if grower.n_scored < len(grower.trees)
            ]
            if unscored and (near_node_limit or any(map(_needs_stopping_check, teams))):
                _score(val, unscored, {grower.key for grower in growers})
                continue
            growers = [grower for grower in growers if grower.plant()]
            cache_sample = (
                max(grower.params.max_depth for grower in growers) > MAX_DRAWS_PER_ROUND
            )
            traversals_by_fold = Counter()
            for grower in growers:
                n_sampling_passes = 1 if cache_sample else grower.params.max_depth
                traversals_by_fold[grower.fold] += (
                    len(grower.trees) - grower.n_stored
                ) * n_sampling_passes
            max_traversals = (
                0
                if near_node_limit
                else TREES_PER_CHECKPOINT + WALKS_PER_CHECKPOINT / blocks.rows_per_task
            )
            if max(traversals_by_fold.values()) > max_traversals:
                _update_train_outputs(train, growers)
            _grow_round(train, growers, cache_sample)


def _grow_round(
    train: IncrementalBlocks, growers: Sequence[Grower], cache_sample: bool
) -> None:
    """Run passes until this round's trees are complete, batching trees to stay within the per-task node limit."""
    sampled_rdd = sample_blocks(train.rdd, growers)
    if cache_sample:
        sampled_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        while growers := [grower for grower in growers if grower.growing]:
            for batch in sendable_batches(
                growers, lambda grower: len(grower.growing.nodes)
            ):
                run_pass(sampled_rdd, batch)
            train.release()
    finally:
        if cache_sample:
            sampled_rdd.unpersist()


def _update_train_outputs(train: IncrementalBlocks, growers: Sequence[Grower]) -> None:
    active_keys = {grower.key for grower in growers}
    for batch in sendable_batches(growers, Grower.n_sent_nodes):
        train.update(
            with_outputs(train.rdd, batch, lambda grower: grower.n_stored, active_keys)
        )
    for grower in growers:
        grower.n_stored = len(grower.trees)


def _score(val: IncrementalBlocks, growers: Sequence[Grower], keep: set[int]) -> None:
    for batch in sendable_batches(growers, Grower.n_sent_nodes):
        val.update(with_outputs(val.rdd, batch, lambda grower: grower.n_scored, keep))
        errors = collect_validation_errors(val.rdd)
        val.release()
        for grower in batch:
            grower.scored(errors.get(grower.key, []))


def _grow_task_parallel(
    blocks: TrainingBlocks, teams: Sequence[GrowerGroup]
) -> list[GrowerGroup]:
    """Run each fit in its own task, then check the result sizes and fetch them to the driver one at a time."""

    def replicate_block(block: Block) -> list[tuple[int, Block]]:
        return [
            (partition_id, block)
            for partition_id, team in enumerate(teams)
            if team[0].fold == block.fold
        ]

    def fit_partition(
        partition_id: int, records: Iterable[tuple[int, Block]]
    ) -> list[GrowerGroup]:
        return [
            grow_in_task(
                teams[partition_id], list(gathered(block for _, block in records))
            )
        ]

    partitioned_rdd = blocks.rdd.flatMap(replicate_block).partitionBy(len(teams), int)
    fitted_rdd = partitioned_rdd.mapPartitionsWithIndex(fit_partition).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        check_broadcast_size(
            fitted_rdd.map(lambda team: sum(map(Grower.n_sent_nodes, team))).max()
        )
        return list(fitted_rdd.toLocalIterator(prefetchPartitions=True))
    finally:
        fitted_rdd.unpersist()


def grow_in_task(team: GrowerGroup, blocks: Sequence[Block]) -> GrowerGroup:
    """Train one fit's growers to completion on local, in-memory blocks."""
    blocks = sorted(blocks, key=lambda block: block.is_val)
    outputs = [
        [np.full(block.labels.shape[1], grower.base_score) for block in blocks]
        for grower in team
    ]
    n_val = sum(block.labels.shape[1] for block in blocks if block.is_val)
    n_train = sum(block.labels.shape[1] for block in blocks) - n_val
    while not _is_done(team):
        for grower, block_outputs in zip(team, outputs):
            tree = grower.plant()
            parts = [
                grower.open_rows(block, output)
                for block, output in zip(blocks, block_outputs)
                if not block.is_val
            ]
            while grower.growing:
                if tree.gridded is None and tree.has_small_leaves:
                    grower.deepen(_grow_subtrees(tree, parts))
                elif tree.gridded is None or n_train < MIN_ROWS_PER_GRID:
                    histogram = merge(*map(ActiveRows.histogram, parts))
                    grower.deepen(
                        find_best_splits(histogram, len(tree.columns), grower.params)
                    )
                else:
                    grower.deepen(
                        reduce(
                            lambda grid, part: part.add_to(grid),
                            parts,
                            tree.empty_grid(),
                        )
                    )
            for output, block, reached_nodes in zip_longest(
                block_outputs, blocks, (part.reached for part in parts)
            ):
                output += predict_binned(grower.trees[-1], block.bins, reached_nodes)
            errors = [
                grower.squared_error(block, output)
                for block, output in zip(blocks, block_outputs)
                if block.is_val
            ]
            grower.scored([math.fsum(errors) / n_val] if errors else [])
    for grower in team:
        del grower.trees[_get_progress(team).best_round :]
    return team


def _grow_subtrees(
    tree: GrowingTree, parts: Sequence[ActiveRows]
) -> list[list[Splits]]:
    batches = defaultdict(list)
    for part in parts:
        for start, piece in part.groves():
            batches[start].append(piece)
    return [
        grow_subtree_levels(
            batches[start], tree.params.max_depth - tree.depth, tree.params
        )
        for start in sorted(batches)
    ]


def _get_progress(team: GrowerGroup) -> TrainingHistory:
    """Return the validation RMSE history over the rounds scored for every grower in ``team``."""
    val_rmse = [
        math.sqrt(sum(errors) / len(team))
        for errors in zip(*(grower.val_mse for grower in team))
    ]
    return TrainingHistory.of(val_rmse, team[0].params)


def _is_done(team: GrowerGroup) -> bool:
    return (
        all(grower.n_scored == grower.params.n_rounds for grower in team)
        or _get_progress(team).stopped_early
    )


def _needs_stopping_check(team: GrowerGroup) -> bool:
    """Return whether a fit has reached its earliest possible stopping round. Scoring can be deferred until then."""
    params = team[0].params
    best_round = min(
        _get_progress(team).best_round, *(grower.n_scored for grower in team)
    )
    earliest_stop_round = min(
        params.n_rounds,
        max(best_round, 1) + (params.early_stopping_rounds or params.n_rounds),
    )
    return all(len(grower.trees) >= earliest_stop_round for grower in team)


def _build_fit_result(
    fit: FitSpec, team: GrowerGroup, blocks: TrainingBlocks
) -> FitResult:
    history = _get_progress(team)
    feature_index_map = np.array(
        [
            fit.inputs.index(name) if name in fit.inputs else LEAF
            for name in blocks.inputs
        ]
    )

    def finalize_tree(tree: np.ndarray) -> np.ndarray:
        final_tree = with_real_thresholds(tree, blocks.edges[fit.fold])
        final_tree["feature"] = np.where(
            tree["feature"] == LEAF, LEAF, feature_index_map[tree["feature"]]
        )
        return final_tree

    models = {
        label: TreeModel(
            fit.inputs,
            grower.base_score,
            tuple(map(finalize_tree, grower.trees[: history.best_round])),
        )
        for label, grower in zip(fit.labels, team)
    }
    return FitResult(models, history)
