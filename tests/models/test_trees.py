import numpy as np
import pytest

from gapcast.models import trees
from gapcast.models.trees import LEAF, MISSING, TreeModel, create_leaves

INPUT_COLUMNS = ("a", "b", "c")


def random_tree(
    seed: int, n_splits: int, own_missing_branch: bool = False
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    n_children = 2 + own_missing_branch
    tree = create_leaves(0, 1 + n_children * n_splits)
    leaves = [0]
    tree["value"] = rng.normal(size=len(tree))
    for first_child in range(1, len(tree), n_children):
        children = (
            first_child,
            first_child + 1,
            first_child + (2 if own_missing_branch else rng.integers(2)),
        )
        node = leaves.pop(rng.integers(min(2, len(leaves))))
        tree[node] = (rng.integers(3), children, rng.integers(-4, 5), 0, 0)
        leaves += range(first_child, first_child + n_children)
    return tree


@pytest.fixture(scope="module")
def matrix() -> np.ndarray:
    rng = np.random.default_rng(1)
    return np.where(
        rng.random((3, 9_001)) < 0.2, np.nan, rng.integers(-5, 6, (3, 9_001))
    )


def traverse_tree(nodes: list[tuple], row: list[float]) -> float:
    feature, children, threshold, value, _ = nodes[0]
    while feature != LEAF:
        branch = MISSING if np.isnan(row[feature]) else int(row[feature] >= threshold)
        feature, children, threshold, value, _ = nodes[children[branch]]
    return value


@pytest.mark.parametrize("own_missing_branch", [False, True])
@pytest.mark.parametrize("n_splits", [0, 9, 60, 700])
def test_batch_prediction_matches_row_wise_traversal(
    matrix, n_splits, own_missing_branch
):
    tree = random_tree(n_splits, n_splits, own_missing_branch)
    nodes = tree.tolist()
    expected = [0.5 + traverse_tree(nodes, row) for row in matrix.T.tolist()]
    assert TreeModel(INPUT_COLUMNS, 0.5, (tree,)).predict(matrix).tolist() == expected


def test_splits_shared_across_trees_are_evaluated_once(matrix, monkeypatch):
    calls, original_is_above = [], trees._is_above
    monkeypatch.setattr(
        trees, "_is_above", lambda *args: calls.append(args) or original_is_above(*args)
    )
    model = TreeModel(
        INPUT_COLUMNS, 0.0, tuple(random_tree(seed, 100) for seed in range(30))
    )
    np.testing.assert_array_equal(
        model.predict(matrix),
        sum(trees.predict_tree(tree, matrix) for tree in model.trees),
    )
    assert len(calls) == len(INPUT_COLUMNS) * 9 * 2
