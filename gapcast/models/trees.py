"""Array-based boosted tree models and their evaluation on a batch of rows within a task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BELOW, NOT_BELOW, MISSING = range(3)
LEAF = -1
# Below this row count, direct tree traversal is faster than building bitmaps.
_MIN_ROWS_PER_BITMAP = 3_000
_SMALL_TREE_MAX_NODES = 255
_ROWS_PER_CALL = 64
_FEW_NODES = 15
_LEVELS_PER_BYTE = 8
_MAX_BITMAPS = 4_096
_BRANCHES = ("if_below", "if_not_below", "if_missing")

# A tree is an array of these nodes, with the root first. All child indices of a leaf point to the leaf itself.
NODE = np.dtype(
    [
        ("feature", "i4"),
        ("children", "i4", 3),
        ("threshold", "f8"),
        ("value", "f8"),
        ("cover", "f8"),
    ]
)


def create_leaves(first: int, count: int) -> np.ndarray:
    nodes = np.zeros(count, NODE)
    nodes["feature"] = LEAF
    nodes["children"] = np.arange(first, first + count)[:, None]
    return nodes


def to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack columns of doubles into a matrix of shape (n_features, n_rows), converting nulls to NaN."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


def find_leaf_indices(tree: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return the leaf index for each row."""
    if len(tree) > min(_SMALL_TREE_MAX_NODES, matrix.shape[1] // _ROWS_PER_CALL):
        return _traverse_levels(tree, matrix)
    features, children, thresholds = (
        tree[name].tolist() for name in ("feature", "children", "threshold")
    )

    # For a small tree and many rows, evaluating every split on all rows and selecting uint8 leaf indices
    # with branchless arithmetic is several times faster than looking up each row's current node.
    def evaluate_subtree(node: int) -> np.ndarray:
        if features[node] == LEAF:
            return np.uint8(node)
        *split_children, missing_child = children[node]
        leaves = evaluate_subtree(missing_child)
        for child, compare in zip(split_children, (np.less, np.greater_equal)):
            if child != missing_child:
                branch_mask = compare(matrix[features[node]], thresholds[node]).view(
                    np.uint8
                )
                leaves = leaves ^ branch_mask * (leaves ^ evaluate_subtree(child))
        return leaves

    return np.full(matrix.shape[1], evaluate_subtree(0), np.intp)


def _traverse_levels(
    tree: np.ndarray, matrix: np.ndarray, start_nodes: np.ndarray | None = None
) -> np.ndarray:
    """Traverse the tree level by level for all rows at once, starting from the root or from ``start_nodes``."""
    n_rows = matrix.shape[1]
    feature_offsets = np.maximum(tree["feature"], 0).astype(np.intp) * n_rows
    children = tree["children"].astype(np.intp).ravel()
    thresholds = tree["threshold"].copy()
    is_split = tree["feature"] != LEAF
    rows = np.arange(n_rows)
    nodes = np.zeros(n_rows, np.intp) if start_nodes is None else start_nodes
    while is_split[nodes].any():
        values = matrix.take(feature_offsets[nodes] + rows)
        branches = (values >= thresholds[nodes]) + np.isnan(values) * np.uint8(MISSING)
        nodes = children[len(_BRANCHES) * nodes + branches]
    return nodes


def predict_tree(tree: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return tree["value"].take(find_leaf_indices(tree, matrix))


class _BitmapEvaluator:
    """Evaluates the top levels of any number of trees on one batch of rows, using one bit per row and node.

    Trees often split on the same few thresholds, so the bitmap of rows above each threshold is cached.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        self._n_rows = matrix.shape[1]
        self._n_levels = min(
            _LEVELS_PER_BYTE, (self._n_rows // _ROWS_PER_CALL).bit_length()
        )
        self._everyone = all_rows = ~np.zeros((1, (self._n_rows + 63) // 64), np.uint64)

        @lru_cache(_MAX_BITMAPS)
        def get_bitmap(feature: int, threshold: float, missing_above: bool) -> bytes:
            if feature == LEAF:
                return all_rows.tobytes()
            return (
                np.packbits(_is_above(matrix[feature], threshold, missing_above))
                .tobytes()
                .ljust(all_rows.nbytes)
            )

        self._bitmap = get_bitmap

    def top_paths(self, tree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end node of each path through the top levels, and the path index of each row."""
        end_nodes = np.zeros(1, np.intp)
        node_masks = self._everyone
        paths = np.zeros(self._n_rows, np.uint8)
        for _ in range(self._n_levels):
            level = tree.take(end_nodes)
            features, (below, above, if_missing) = (
                level["feature"].tolist(),
                level["children"].T,
            )
            missing_above = if_missing == above
            if (
                max(features) == LEAF
                or not (missing_above | (if_missing == below)).all()
            ):
                break
            split_bitmaps = b"".join(
                map(
                    self._bitmap,
                    features,
                    level["threshold"].tolist(),
                    missing_above.tolist(),
                )
            )
            above_masks = node_masks & np.frombuffer(split_bitmaps, np.uint64).reshape(
                node_masks.shape
            )
            branch_bits = np.unpackbits(
                np.bitwise_or.reduce(above_masks).view(np.uint8), count=self._n_rows
            )
            paths += branch_bits * np.uint8(len(end_nodes))
            node_masks = np.concatenate([node_masks ^ above_masks, above_masks])
            end_nodes = np.concatenate([below, above], dtype=np.intp)
        return end_nodes, paths.astype(np.intp)


def _is_above(values: np.ndarray, threshold: float, missing_above: bool) -> np.ndarray:
    return ~(values < threshold) if missing_above else values >= threshold


def predict_trees(
    trees: Iterable[np.ndarray], matrix: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the output of each tree. Splits shared by several trees near their roots are evaluated once."""
    evaluator = _BitmapEvaluator(matrix)
    for tree in trees:
        if len(tree) <= _FEW_NODES or matrix.shape[1] < _MIN_ROWS_PER_BITMAP:
            yield predict_tree(tree, matrix)
            continue
        end_nodes, paths = evaluator.top_paths(tree)
        if (tree["feature"][end_nodes] == LEAF).all():
            yield tree["value"][end_nodes].take(paths, mode="wrap")
        else:
            yield tree["value"].take(
                _traverse_levels(tree, matrix, end_nodes.take(paths))
            )


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A model that predicts ``base_score`` plus one leaf value per tree. Features are indices into ``inputs``."""

    inputs: tuple[str, ...]
    base_score: float
    trees: tuple[np.ndarray, ...]

    def own_rows(self, matrix: np.ndarray, names: Sequence[str]) -> np.ndarray:
        """Select this model's input features from a matrix whose features are ``names``."""
        return (
            matrix
            if tuple(names) == self.inputs
            else matrix[[names.index(name) for name in self.inputs]]
        )

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        return sum(
            predict_trees(self.trees, matrix), np.full(matrix.shape[1], self.base_score)
        )

    def predict_by_round(self, matrix: np.ndarray) -> np.ndarray:
        """Return the cumulative prediction after each boosting round, with shape (n_rounds, n_rows)."""
        tree_outputs = np.reshape(
            list(predict_trees(self.trees, matrix)), (len(self.trees), matrix.shape[1])
        )
        return self.base_score + tree_outputs.cumsum(axis=0)

    @classmethod
    def from_record(cls, record: Mapping) -> TreeModel:
        """Deserialize a model from a record with ``input_columns``, ``base_score`` and ``nodes``."""
        inputs = tuple(record["input_columns"])
        by_tree = defaultdict(list)
        for node in sorted(
            record["nodes"],
            key=lambda node: (node["tree"], node["node"] != 0, node["node"]),
        ):
            by_tree[node["tree"]].append(node)
        return cls(
            inputs,
            record["base_score"],
            tuple(_parse_tree(nodes, inputs) for nodes in by_tree.values()),
        )

    def to_record(self) -> dict:
        nodes = []
        for tree_id, tree in enumerate(self.trees):
            for node_id, (feature, children, threshold, value, cover) in enumerate(
                tree.tolist()
            ):
                node = {"tree": tree_id, "node": node_id, "cover": cover}
                if feature == LEAF:
                    node["leaf"] = value
                else:
                    node |= {"feature": self.inputs[feature], "threshold": threshold}
                    node |= zip(_BRANCHES, children.tolist())
                nodes.append(node)
        return {
            "input_columns": list(self.inputs),
            "base_score": self.base_score,
            "nodes": nodes,
        }


def _parse_tree(nodes: Sequence[Mapping], inputs: Sequence[str]) -> np.ndarray:
    index_by_id = {node["node"]: index for index, node in enumerate(nodes)}
    tree = create_leaves(0, len(nodes))
    for index, node in enumerate(nodes):
        if node.get("feature") is None:
            tree["value"][index], tree["cover"][index] = node["leaf"], node["cover"]
        else:
            children = [index_by_id[node[branch]] for branch in _BRANCHES]
            tree[index] = (
                inputs.index(node["feature"]),
                children,
                node["threshold"],
                0.0,
                node["cover"],
            )
    return tree
