import numpy as np
import pytest
from gapcast.models.trees import TreeModel
from tests.builders import table

INPUT_COLUMNS = ["a", "b", "c", "unused"]
SCHEMA = "row_id int, a double, b double, c double, unused double, y double"


@pytest.fixture(scope="module")
def record() -> dict:
    """Return a model record with a single-leaf tree and three random depth-4 trees that repeat features along a path."""
    rng = np.random.default_rng(2)
    nodes = [{"tree": 3, "node": 0, "leaf": 0.25, "cover": 1.0}]
    for tree_id in range(3):
        for node_id in range(31):
            left_child = 2 * node_id + 1
            split = {
                "feature": INPUT_COLUMNS[rng.integers(3)],
                "threshold": float(rng.integers(3)),
            }
            split |= {
                "if_below": left_child,
                "if_not_below": left_child + 1,
                "if_missing": left_child + int(rng.integers(2)),
            }
            node = split if node_id < 15 else {"leaf": rng.normal()}
            nodes.append(
                node | {"tree": tree_id, "node": node_id, "cover": rng.uniform(1, 9)}
            )
    return {"input_columns": INPUT_COLUMNS, "base_score": 1.5, "nodes": nodes[::-1]}


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    values = [None, 0.0, 1.0, 2.0]
    return table(
        spark, SCHEMA, *((i, *rng.choice(values, 4), rng.normal()) for i in range(25))
    )


def coalition_value(record: dict, row: dict, known_features) -> float:
    """Return the expected prediction given ``known_features``, using a cover-weighted average at other splits."""
    nodes = {(node["tree"], node["node"]): node for node in record["nodes"]}

    def evaluate_node(tree_id: int, node_id: int) -> float:
        node = nodes[tree_id, node_id]
        if "leaf" in node:
            return node["leaf"]
        if node["feature"] not in known_features:
            children = (node["if_below"], node["if_not_below"])
            return np.average(
                [evaluate_node(tree_id, c) for c in children],
                weights=[nodes[tree_id, c]["cover"] for c in children],
            )
        value = row[node["feature"]]
        branch = (
            "if_missing"
            if value is None
            else "if_below" if value < node["threshold"] else "if_not_below"
        )
        return evaluate_node(tree_id, node[branch])

    return record["base_score"] + sum(
        evaluate_node(tree_id, 0) for tree_id, node_id in nodes if node_id == 0
    )


@pytest.mark.parametrize("copies", [1, 200])
def test_predictions_match_reference_for_small_and_large_batches(record, rows, copies):
    collected_rows = rows.collect()
    matrix = np.tile(
        np.array(
            [[row[name] for row in collected_rows] for name in INPUT_COLUMNS],
            dtype=float,
        ),
        copies,
    )
    expected = [
        coalition_value(record, row, INPUT_COLUMNS) for row in collected_rows
    ] * copies
    np.testing.assert_allclose(TreeModel.from_record(record).predict(matrix), expected)


@pytest.fixture(scope="module")
def shallow(record) -> TreeModel:
    """Return the model from ``record`` with its trees truncated to depth 2."""
    nodes = [node for node in record["nodes"] if node["node"] < 7]
    truncated_nodes = [
        (
            node | {"feature": None, "leaf": node["cover"] - 5}
            if node["node"] > 2
            else node
        )
        for node in nodes
    ]
    return TreeModel.from_record(record | {"nodes": truncated_nodes})
