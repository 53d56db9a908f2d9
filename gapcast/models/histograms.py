"""Task-side tree building: computing residual histograms, merging them, and finding the best splits.

Features are binned: bin 0 holds missing values and the others are in ascending order. Histograms are
sparse (non-empty cells only), so their size is bounded by both the tree size and the row count.

While a tree has few open leaves, a dense *grid* of shape (features, leaves, bins) is used instead.
Only the smaller child of each split is then aggregated; its sibling is derived by histogram subtraction.
Grids are complex-valued, with sums in the real and counts in the imaginary part, so one addition updates both.

Once all open leaves of a wide tree are small, their rows are partitioned into *groves* (groups of adjacent
leaves). A subtree depends only on its own rows, so each grove builds its remaining levels independently.

All indices here are in range; ``mode="wrap"`` is used only because it is faster than bounds checking.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from gapcast.models.params import BoostingParams
from gapcast.models.trees import LEAF, MISSING, NODE, create_leaves

MAX_CELLS_PER_GRID = 600_000
MAX_CELLS_PER_GATHERED_LEAF = 4_000_000
CELLS_PER_GROVE = 400_000
_EPSILON = 1e-12
_MAX_PAIRED_BINS = 2**13
_MIN_ROWS_PER_CELL = 4
_EXACT_DOUBLE_LIMIT = 2**52
_TOP_NODES = 31
_ROWS_PER_CALL = 256


class Histogram(NamedTuple):
    """Sums and counts sorted by cell index, which is ``(node * n_features + feature) * n_bins + bin``."""

    cells: np.ndarray
    sums: np.ndarray
    counts: np.ndarray


class Splits(NamedTuple):
    """Each node's totals, best split (gain 0 if there is none), and totals for the left (``below``) child."""

    nodes: np.ndarray
    sums: np.ndarray
    counts: np.ndarray
    gains: np.ndarray
    features: np.ndarray
    last_bins: np.ndarray
    missing_below: np.ndarray
    below_sums: np.ndarray
    below_counts: np.ndarray


class SubtreeRows(NamedTuple):
    """Rows in a set of open leaves: bins of the tree's sampled features, residuals, and leaf indices."""

    bins: np.ndarray
    residuals: np.ndarray
    leaves: np.ndarray


def to_bins(matrix: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Convert feature values to bin indices. Bin ``b`` of a feature starts at its ``edges[b - 2]``."""
    bins = np.stack(
        [
            np.searchsorted(cuts, values, side="right") + 1
            for values, cuts in zip(matrix, edges)
        ]
    )
    return _downcast_integers(np.where(np.isnan(matrix), 0, bins))


def predict_binned_leaves(
    tree: np.ndarray, bins: np.ndarray, start_nodes: np.ndarray | None = None
) -> np.ndarray:
    """Return each row's leaf in a tree with bin-index thresholds, resuming from ``start_nodes`` if given."""
    n_rows = bins.shape[1]
    n_top = min(_TOP_NODES, 1 + n_rows // _ROWS_PER_CALL)
    if len(tree) <= n_top:
        return _traverse_top_nodes(tree, bins).astype(np.intp)
    nodes = (
        _traverse_top_nodes(tree[:n_top], bins) if start_nodes is None else start_nodes
    ).astype(np.intp, copy=False)
    offsets = tree["feature"].clip(0).astype(np.intp) * n_rows
    children = tree["children"].astype(np.intp)
    thresholds = tree["threshold"].clip(1).astype(np.int32)
    is_split = tree["feature"] != LEAF
    rows = np.arange(n_rows)

    def get_next_nodes(current: np.ndarray, values: np.ndarray) -> np.ndarray:
        branches = (values >= thresholds.take(current)) + (values == 0) * np.uint8(
            MISSING
        )
        return children.take(children.shape[1] * current + branches)

    bits = int(bins.max(initial=0)).bit_length()
    if len(tree) << bits > n_rows:
        while is_split.take(nodes).any():
            nodes = get_next_nodes(nodes, bins.take(offsets.take(nodes) + rows))
        return nodes
    # When rows outnumber (node, bin) pairs, precompute all transitions in a lookup table.
    transitions = get_next_nodes(np.arange(len(tree))[:, None], np.arange(1 << bits))
    while is_split.take(nodes, mode="wrap").any():
        values = bins.take(offsets.take(nodes, mode="wrap") + rows, mode="wrap")
        nodes = transitions.take((nodes << bits) + values, mode="wrap")
    return nodes


def _traverse_top_nodes(top_nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Route rows through a tree's first nodes. Evaluating each split on all rows is faster than per-row lookups."""
    features, children, thresholds = (
        top_nodes[name].tolist() for name in ("feature", "children", "threshold")
    )
    dtype_max = np.iinfo(bins.dtype).max
    destinations = {}
    for node in reversed(range(len(top_nodes))):
        left, right, missing_child = children[node]
        if features[node] == LEAF or right >= len(top_nodes):
            destinations[node] = np.uint8(node)
            continue
        values = bins[features[node]]
        threshold = int(thresholds[node])
        # Subtracting one underflows the missing-value bin (0), so it compares above all other bins.
        is_right = (
            values - 1 >= min(threshold - 1, dtype_max)
            if missing_child == right
            else values >= threshold
        )
        left_nodes = destinations.pop(left)
        destinations[node] = left_nodes ^ is_right.view(np.uint8) * (
            left_nodes ^ destinations.pop(right)
        )
    return np.full(bins.shape[1], destinations[0])


def predict_binned(
    tree: np.ndarray, bins: np.ndarray, start_nodes: np.ndarray | None = None
) -> np.ndarray:
    return tree["value"].take(
        predict_binned_leaves(tree, bins, start_nodes), mode="wrap"
    )


def with_real_thresholds(tree: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Convert bin thresholds to feature values. Splits outside the edges separate missing from non-missing values."""
    lower_bounds = np.full((len(edges), max(map(len, edges)) + 3), np.finfo(float).max)
    lower_bounds[:, :2] = np.finfo(float).min
    for row, cuts in zip(lower_bounds, edges):
        row[2 : 2 + len(cuts)] = cuts
    converted = tree.copy()
    is_split = tree["feature"] != LEAF
    converted["threshold"][is_split] = lower_bounds[
        tree["feature"][is_split], tree["threshold"][is_split].astype(int)
    ]
    return converted


def aggregate_by_cell(
    cells: np.ndarray, sums: np.ndarray, counts: np.ndarray | None = None
) -> Histogram:
    """Aggregate entries by cell, using ``bincount`` for dense cell indices and sorting for sparse ones."""
    if cells.max(initial=0) <= 4 * cells.size:
        totals = np.bincount(cells, counts)
        non_empty = np.flatnonzero(totals > 0)
        return Histogram(
            _downcast_integers(non_empty),
            np.bincount(cells, sums)[non_empty],
            _downcast_integers(totals[non_empty]),
        )
    # Sorting cells with their position packed into the low bits is several times faster than an argsort.
    bits = cells.size.bit_length()
    packed = np.sort(cells.astype(np.int64) << bits | np.arange(cells.size))
    sorted_cells = packed >> bits
    order = packed & (2**bits - 1)
    starts, lengths = _find_runs(sorted_cells)
    group_ids = np.arange(starts.size).repeat(lengths)
    totals = lengths if counts is None else np.bincount(group_ids, counts[order])
    return Histogram(
        _downcast_integers(sorted_cells[starts]),
        np.bincount(group_ids, sums[order]),
        _downcast_integers(totals),
    )


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    bounds = np.flatnonzero(
        np.concatenate([[values.size > 0], values[1:] != values[:-1], [True]])
    )
    return bounds[:-1], bounds[1:] - bounds[:-1]


def merge(*histograms: Histogram) -> Histogram:
    return (
        histograms[0]
        if len(histograms) == 1
        else aggregate_by_cell(*map(np.concatenate, zip(*histograms)))
    )


def chunk_histogram(
    histogram: Histogram, width: int
) -> Iterator[tuple[int, Histogram]]:
    """Partition a histogram into ranges of ``width`` cells, so that wide trees can be merged in parallel."""
    n_chunks = int(histogram.cells.max(initial=0)) // width + 1
    bounds = np.searchsorted(histogram.cells, np.arange(n_chunks + 1) * width)
    for chunk_id, (start, stop) in enumerate(pairwise(bounds)):
        yield chunk_id, Histogram(*(values[start:stop] for values in histogram))


def _soft_threshold(sums: np.ndarray, params: BoostingParams) -> np.ndarray:
    return (
        sums - sums.clip(-params.reg_alpha, params.reg_alpha)
        if params.reg_alpha
        else sums
    )


def _leaf_gain(
    sums: np.ndarray, counts: np.ndarray, params: BoostingParams
) -> np.ndarray:
    """Return the reduction in regularised squared error for a leaf with these totals."""
    return np.square(_soft_threshold(sums, params)) / (
        counts + max(params.reg_lambda, _EPSILON)
    )


def find_best_splits(
    histogram: Histogram, n_features: int, params: BoostingParams
) -> Splits:
    """Find each node's best split by trying a threshold after every bin, with missing values on either side."""
    cells = histogram.cells.astype(np.int64)
    n_bins = params.max_bin + 1
    starts, lengths = _find_runs(cells // n_bins)
    starts_with_missing = cells[starts] % n_bins == 0

    def compute_prefix_sums(
        entries: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per cell its feature's prefix sum without and with missing values, and the feature's total."""
        cumulative = entries.cumsum(dtype=float)
        with_missing = cumulative - (cumulative[starts] - entries[starts]).repeat(
            lengths
        )
        without_missing = with_missing - (entries[starts] * starts_with_missing).repeat(
            lengths
        )
        return (
            without_missing,
            with_missing,
            with_missing[starts + lengths - 1].repeat(lengths),
        )

    (*left_sums, sums), (*left_counts, counts) = compute_prefix_sums(
        histogram.sums
    ), compute_prefix_sums(histogram.counts)

    def score_splits(left_sum: np.ndarray, n_left: np.ndarray) -> np.ndarray:
        n_right = counts - n_left
        is_valid = np.minimum(n_left, n_right) >= max(params.min_child_weight, 1)
        return (
            _leaf_gain(left_sum, n_left, params)
            + _leaf_gain(sums - left_sum, n_right, params)
        ) * is_valid

    missing_right_scores, missing_left_scores = map(
        score_splits, left_sums, left_counts
    )
    scores = np.maximum(missing_right_scores, missing_left_scores)
    nodes = cells // (n_features * n_bins)
    node_starts, node_lengths = _find_runs(nodes)
    best_candidates = np.flatnonzero(
        scores == np.maximum.reduceat(scores, node_starts).repeat(node_lengths)
    )
    best = best_candidates[_find_runs(nodes[best_candidates])[0]]

    # If a node had no missing values in training, they default to its larger child.
    has_missing = left_counts[1][best] > left_counts[0][best]
    missing_left = np.where(
        has_missing,
        missing_left_scores[best] > missing_right_scores[best],
        2 * left_counts[0][best] >= counts[best],
    )
    left_totals = (
        np.where(missing_left, totals[1][best], totals[0][best])
        for totals in (left_sums, left_counts)
    )
    gain = scores[best] - _leaf_gain(sums[best], counts[best], params)
    gain *= gain > params.gamma + _EPSILON * scores[best]
    node_feature_ids, last_bins = np.divmod(cells[best], n_bins)
    return Splits(
        nodes[best],
        sums[best],
        counts[best],
        gain,
        node_feature_ids % n_features,
        last_bins,
        missing_left,
        *left_totals,
    )


def _build_histogram(rows: SubtreeRows, n_bins: int) -> Histogram:
    n_features = len(rows.bins)
    cells = rows.leaves.astype(np.intp) * (n_features * n_bins) + rows.bins
    cells += np.arange(n_features)[:, None] * n_bins
    return aggregate_by_cell(cells.ravel(), np.tile(rows.residuals, n_features))


def grow_subtree_levels(
    batches: Iterable[SubtreeRows], n_levels: int, params: BoostingParams
) -> list[Splits]:
    """Compute splits for up to ``n_levels`` more levels from all rows of a grove. Node indices are grove-local."""
    rows = SubtreeRows(*(np.concatenate(parts, axis=-1) for parts in zip(*batches)))
    levels = []
    while rows.leaves.size and len(levels) < n_levels:
        levels.append(
            splits := find_best_splits(
                _build_histogram(rows, params.max_bin + 1), len(rows.bins), params
            )
        )
        is_split = splits.gains > 0
        active_rows = np.flatnonzero(is_split[rows.leaves])
        parents = rows.leaves[active_rows]
        values = rows.bins[splits.features[parents], active_rows]
        is_right = np.where(
            values == 0,
            ~splits.missing_below[parents],
            values > splits.last_bins[parents],
        )
        children = (is_split.cumsum() - 1)[parents] + is_split.sum() * is_right
        rows = SubtreeRows(
            rows.bins.take(active_rows, axis=1), rows.residuals[active_rows], children
        )
    return levels


class GrowingTree:
    """The tree being built in one boosting round. Histogram feature indices refer to the sampled ``columns``.

    Nodes from ``first_open`` onwards are leaves that may still split; histogram node indices are relative to it.
    ``gridded`` holds the leaves to aggregate in the next grid, or None once the tree is too wide for grids.
    """

    def __init__(
        self, round_no: int, columns: np.ndarray, params: BoostingParams
    ) -> None:
        rng = np.random.default_rng([params.seed, round_no])
        self.params = params
        self.n_bins = params.max_bin + 1
        self._cells_per_grove = CELLS_PER_GROVE
        self.columns = np.sort(
            rng.permutation(columns)[
                : max(1, int(params.colsample_bytree * len(columns)))
            ]
        )
        self.salt = np.uint64(rng.bit_generator.random_raw() | 1)
        self.nodes = create_leaves(0, 1)
        self.first_open = self.depth = 0
        self.gridded = np.arange(1) if self.n_open_cells <= MAX_CELLS_PER_GRID else None
        self._parent_grid: np.ndarray | None = None

    def __getstate__(self) -> dict:
        """Omit the parent grid when pickling; tasks only aggregate rows and do not need it."""
        return vars(self) | {"_parent_grid": None}

    @property
    def n_open(self) -> int:
        return (
            0
            if self.depth == self.params.max_depth
            else len(self.nodes) - self.first_open
        )

    @property
    def n_open_cells(self) -> int:
        return self.n_open * len(self.columns) * self.n_bins

    @property
    def n_gridded_cells(self) -> int:
        return len(self.gridded) * len(self.columns) * self.n_bins

    @property
    def has_small_leaves(self) -> bool:
        max_cover = self.nodes["cover"][self.first_open :].max()
        return (
            self.depth > 0
            and max_cover * len(self.columns) <= MAX_CELLS_PER_GATHERED_LEAF
        )

    def draws(self, hashes: np.ndarray) -> np.ndarray:
        """Return the tree's row subsampling mask. Multiply-shift hashing keeps it consistent across tasks."""
        fraction = self.params.subsample
        return (
            np.ones(len(hashes), bool)
            if fraction == 1
            else hashes * self.salt < int(fraction * 2**32) << 32
        )

    def grove_starts(self) -> np.ndarray:
        """Return the index of each grove's first leaf among the open leaves."""
        covers = self.nodes["cover"][self.first_open :]
        return _find_runs(
            (covers.cumsum() - covers) * len(self.columns) // self._cells_per_grove
        )[0]

    def deepen_by_groves(self, groves: Sequence[Sequence[Splits]]) -> None:
        """Add all remaining levels from each grove's per-level splits, given in grove order."""
        leaf_indices = np.split(np.arange(self.n_open), self.grove_starts()[1:])
        for level in range(max(map(len, groves))):
            splits_by_grove = {
                grove_id: levels[level]
                for grove_id, levels in enumerate(groves)
                if level < len(levels)
            }
            order = np.argsort(
                np.concatenate([leaf_indices[grove_id] for grove_id in splits_by_grove])
            )
            splits = Splits(
                *(
                    np.concatenate(parts)[order]
                    for parts in zip(*splits_by_grove.values())
                )
            )
            self.deepen(splits._replace(nodes=np.arange(len(order))))
            n_split = (splits.gains > 0).cumsum()
            for grove_id, grove_splits in splits_by_grove.items():
                left = n_split[leaf_indices[grove_id][grove_splits.gains > 0]] - 1
                leaf_indices[grove_id] = np.concatenate([left, left + n_split[-1]])

    def empty_grid(self) -> np.ndarray:
        return np.zeros((len(self.columns), len(self.gridded), self.n_bins), complex)

    def deepen_by_grid(self, grid: np.ndarray) -> None:
        """Add one level from the grid of the ``gridded`` leaves, aggregated over all rows."""
        level_grid = aggregated = grid.swapaxes(0, 1)
        if self.depth:
            level_grid = np.empty((self.n_open, *aggregated.shape[1:]), complex)
            indices = self.gridded - self.first_open
            level_grid[indices], level_grid[(indices + len(indices)) % self.n_open] = (
                aggregated,
                self._parent_grid - aggregated,
            )
        cells = np.flatnonzero(level_grid.imag > 0)
        totals = level_grid.take(cells)
        self.deepen(
            splits := find_best_splits(
                Histogram(cells, totals.real, totals.imag),
                len(self.columns),
                self.params,
            )
        )

        n_left, n_right = covers = self.nodes["cover"][self.first_open :].reshape(2, -1)
        if self.n_open and self.n_open_cells <= min(
            MAX_CELLS_PER_GRID, covers.sum() * len(self.columns)
        ):
            self.gridded = (
                self.first_open
                + np.arange(len(n_left))
                + len(n_left) * (n_right < n_left)
            )
            self._parent_grid = level_grid[splits.nodes[splits.gains > 0]]

    def deepen(self, splits: Splits) -> None:
        """Set the values of the open leaves and split those with positive gain."""
        self.gridded = self._parent_grid = None
        selected = np.flatnonzero(splits.gains > 0)
        open_leaves = self.first_open + splits.nodes
        parents, self.first_open, self.depth = (
            open_leaves[selected],
            len(self.nodes),
            self.depth + 1,
        )
        left, right = self.first_open + np.arange(2 * len(selected)).reshape(2, -1)
        self.nodes = nodes = np.concatenate(
            [self.nodes, create_leaves(self.first_open, 2 * len(selected))], dtype=NODE
        )
        nodes["feature"][parents] = self.columns[splits.features[selected]]
        nodes["threshold"][parents] = splits.last_bins[selected] + 1
        nodes["children"][parents] = np.transpose(
            [left, right, np.where(splits.missing_below[selected], left, right)]
        )

        def append_child_totals(
            totals: np.ndarray, left_totals: np.ndarray
        ) -> np.ndarray:
            return np.concatenate(
                [totals, left_totals[selected], (totals - left_totals)[selected]]
            )

        updated_nodes = np.concatenate([open_leaves, left, right])
        sums = append_child_totals(splits.sums, splits.below_sums)
        counts = append_child_totals(splits.counts, splits.below_counts)
        leaf_weights = _soft_threshold(sums, self.params) / (
            counts + self.params.reg_lambda
        )
        nodes["value"][updated_nodes], nodes["cover"][updated_nodes] = (
            self.params.learning_rate * leaf_weights,
            counts,
        )


class ActiveRows:
    """The rows of a block that are sampled for a tree and fall in its open leaves.

    Residuals are quantized to integer multiples of ``scale``.
    """

    def __init__(
        self,
        tree: GrowingTree,
        bins: np.ndarray,
        is_sampled: np.ndarray,
        quantized_residuals: np.ndarray,
        scale: float,
    ) -> None:
        self.tree = tree
        self._bins = bins
        self._is_drawn = is_sampled
        self.reached = None
        self._quanta = quantized_residuals
        self._quantum = scale

    def histogram(self) -> Histogram:
        """Aggregate the residuals by open leaf, feature and bin."""
        return _build_histogram(self._in_open_leaves(), self.tree.n_bins)

    def groves(self) -> Iterator[tuple[int, SubtreeRows]]:
        """Yield each grove's rows keyed by its first leaf, with leaf indices relative to that leaf."""
        rows = self._in_open_leaves()
        starts = self.tree.grove_starts()
        order = np.argsort(_downcast_integers(rows.leaves), kind="stable")
        for start, indices in zip(
            starts.tolist(),
            np.split(order, np.searchsorted(rows.leaves[order], starts[1:])),
        ):
            if indices.size:
                leaves = _downcast_integers(rows.leaves[indices] - start)
                yield start, SubtreeRows(
                    rows.bins.take(indices, axis=1), rows.residuals[indices], leaves
                )

    def _in_open_leaves(self) -> SubtreeRows:
        rows, leaf_indices = self._rows_in(
            np.arange(self.tree.first_open, len(self.tree.nodes))
        )
        return SubtreeRows(
            self._own_bins(rows), self._quanta.take(rows) * self._quantum, leaf_indices
        )

    def add_to(self, grid: np.ndarray) -> np.ndarray:
        """Accumulate the rows in the tree's ``gridded`` leaves into ``grid`` in place, and return it."""
        if not self.tree.depth and self._is_drawn.all():
            bins = self._bins[self.tree.columns]
            quantized = self._quanta
            leaf_indices = np.zeros(len(self._quanta), np.intp)
        else:
            rows, leaf_indices = self._rows_in(self.tree.gridded)
            bins = self._own_bins(rows)
            quantized = self._quanta.take(rows, mode="wrap")
        _add_rows(grid, bins, quantized.astype(float), leaf_indices, self._quantum)
        return grid

    def _own_bins(self, rows: np.ndarray) -> np.ndarray:
        return self._bins[self.tree.columns].take(rows, axis=1, mode="wrap")

    def _rows_in(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the sampled rows in ``leaves``, and each row's index into ``leaves``."""
        self.reached = predict_binned_leaves(self.tree.nodes, self._bins, self.reached)
        leaf_indices = np.full(len(self.tree.nodes), -1)
        leaf_indices[leaves] = np.arange(len(leaves))
        rows = np.flatnonzero(
            (leaf_indices >= 0).take(self.reached, mode="wrap") & self._is_drawn
        )
        return rows, leaf_indices.take(
            self.reached.take(rows, mode="wrap"), mode="wrap"
        )


def _add_rows(
    grid: np.ndarray,
    bins: np.ndarray,
    quantized: np.ndarray,
    leaf_indices: np.ndarray,
    scale: float,
) -> None:
    """Add rows to a grid. With many rows per cell, one double packs the sum (integer part) and count (fraction)."""
    n_rows, n_bins = len(quantized), grid.shape[2]
    count_increment = 0.5 ** n_rows.bit_length()
    if n_rows < _MIN_ROWS_PER_CELL * grid[0].size:
        entries = quantized * scale + 1j
        offsets = leaf_indices * n_bins
        for totals, values in zip(grid, bins):
            np.add.at(totals.reshape(-1), offsets + values, entries)
    elif np.abs(quantized).sum() >= _EXACT_DOUBLE_LIMIT * count_increment:
        for half in (slice(n_rows // 2), slice(n_rows // 2, None)):
            _add_rows(grid, bins[:, half], quantized[half], leaf_indices[half], scale)
    else:
        packed = np.reshape(
            list(
                _sums_by_cell(
                    bins, quantized + count_increment, leaf_indices, *grid.shape[1:]
                )
            ),
            grid.shape,
        )
        sums = np.floor(packed)
        grid.real += sums * scale
        grid.imag += (packed - sums) / count_increment


def _sums_by_cell(
    bins: np.ndarray,
    entries: np.ndarray,
    leaf_indices: np.ndarray,
    n_leaves: int,
    n_bins: int,
) -> Iterator[np.ndarray]:
    """Yield each feature's cell sums. For a single leaf, features may be paired to halve the number of additions."""
    is_paired = n_leaves == 1 and n_bins**2 <= min(
        _MAX_PAIRED_BINS, len(entries) // _MIN_ROWS_PER_CELL
    )
    n_paired = len(bins) // 2 * 2 * is_paired
    for first, second in zip(bins[:n_paired:2], bins[1:n_paired:2]):
        joint_histogram = np.bincount(
            first * np.uint16(n_bins) + second, entries, n_bins**2
        ).reshape(n_bins, n_bins)
        yield from (joint_histogram.sum(1), joint_histogram.sum(0))
    offsets = (leaf_indices * n_bins).astype(np.min_scalar_type(n_leaves * n_bins))
    for values in bins[n_paired:]:
        yield np.bincount(offsets + values, entries, n_leaves * n_bins)
