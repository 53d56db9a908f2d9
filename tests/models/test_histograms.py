from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

from gapcast.models import histograms
from gapcast.models.blocks import Block, bin_batches, gathered
from gapcast.models.boosting import grow_in_task
from gapcast.models.histograms import GrowingTree, ActiveRows
from gapcast.models.params import BoostingParams
from gapcast.models.passes import Grower
from gapcast.models.trees import find_leaf_indices

N_ROWS = 40_000


def random_block(max_bin: int) -> Block:
    rng = np.random.default_rng(3)
    bins = rng.integers(1, max_bin + 1, (4, N_ROWS)) * (rng.random((4, N_ROWS)) < 0.7)
    labels = np.sin(9 * bins[:1] / max_bin) + (bins[1] == 0) + rng.normal(size=N_ROWS)
    hashes = rng.integers(2**64, size=N_ROWS, dtype=np.uint64)
    return Block(
        "f", False, bins.astype(np.min_scalar_type(max_bin)), labels, hashes, {}
    )


def fit_trees(block: Block, params: BoostingParams) -> list[np.ndarray]:
    grower = Grower.starting(
        0, "f", 0, np.arange(4), params, block.labels.mean(), np.ptp(block.labels)
    )
    return grow_in_task([grower], [block])[0].trees


def test_levels_below_root_aggregate_at_most_half_of_rows(monkeypatch):
    row_counts = []
    original_deepen = GrowingTree.deepen_by_grid

    def deepen_spy(tree: GrowingTree, grid: np.ndarray) -> None:
        row_counts.append(grid[0].imag.sum())
        original_deepen(tree, grid)

    monkeypatch.setattr(GrowingTree, "deepen_by_grid", deepen_spy)
    fit_trees(random_block(63), BoostingParams(1, 6))
    assert (
        len(row_counts) == 6
        and row_counts[0] == N_ROWS
        and max(row_counts[1:]) <= N_ROWS / 2
    )


@pytest.mark.parametrize("max_bin", [63, 255, 300])
def test_histogram_grids_and_per_leaf_aggregation_build_identical_trees(
    monkeypatch, max_bin
):
    block = random_block(max_bin)
    params = BoostingParams(3, 13, subsample=0.8, colsample_bytree=0.8, max_bin=max_bin)
    trees = fit_trees(block, params)
    monkeypatch.setattr(histograms, "MAX_CELLS_PER_GRID", 0)
    for tree, expected in zip(trees, fit_trees(block, params), strict=True):
        np.testing.assert_array_equal(tree, expected)
        leaves = find_leaf_indices(tree, np.where(block.bins == 0, np.nan, block.bins))
        np.testing.assert_array_equal(
            histograms.predict_binned_leaves(tree, block.bins), leaves
        )


@pytest.mark.parametrize("largest", [3, 2**26, 2**36])
def test_histogram_sums_and_counts_are_exact_across_residual_magnitudes(largest):
    bins = random_block(63).bins[:3]
    tree = GrowingTree(0, np.arange(3), BoostingParams())
    quantized_residuals = np.random.default_rng(4).integers(
        -largest, largest // 3, N_ROWS
    )
    grid = ActiveRows(
        tree, bins, np.ones(N_ROWS, bool), quantized_residuals, 0.25
    ).add_to(tree.empty_grid())
    for (histogram,), feature_bins in zip(grid, bins, strict=True):
        assert (4 * histogram.real).tolist() == [
            quantized_residuals[feature_bins == bin_index].sum()
            for bin_index in range(tree.n_bins)
        ]
        assert histogram.imag.tolist() == np.bincount(feature_bins).tolist()


def test_blocks_are_merged_only_within_same_split():
    train_block = random_block(63)
    merged_blocks = gathered(
        [train_block, train_block._replace(is_val=True), train_block, train_block]
    )
    assert sorted(
        (block.is_val, block.bins.shape[1] / N_ROWS) for block in merged_blocks
    ) == [(0, 1), (0, 2), (1, 1)]


def test_batches_are_binned_lazily():
    columns = {
        "fold": ["f", "g", "f"],
        "is_val": [False, True, False],
        "row_hash": [1, 2, 3],
    }
    batches = iter(
        [pa.record_batch(columns | {"x": [0.5, 0.5, None], "y": [7.0, 8.0, 9.0]})] * 3
    )
    blocks = bin_batches(
        batches, {"f": [np.array([0.0])], "g": [np.array([1.0])]}, ["x"], ["y"]
    )
    actual = [
        (block.fold, block.is_val, block.bins.tolist(), block.labels.tolist())
        for block in islice(blocks, 2)
    ]
    assert actual == [("f", False, [[2, 0]], [[7.0, 9.0]]), ("g", True, [[1]], [[8.0]])]
    assert len(list(batches)) == 2
