"""Batch inference for tree models, using Arrow UDFs and no shuffle.

Only tree traversal runs in Python. In SQL, a few hundred trees would exceed the JVM's method size
limit for compilation. Transforms and ensembles are ordinary column expressions.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.errors import DataError, require_columns
from gapcast.functions.columns import ColumnOrName, lookup
from gapcast.functions.numbers import finite_or_null
from gapcast.models.trees import TreeModel, to_matrix
from gapcast.operators.targets import TargetTransform
from gapcast.session import ship_package

# Models are sent to every executor, so their size is checked first. Each node takes 40 bytes of executor memory.
MAX_NODES_PER_TASK = 15_000_000

#: One model per target.
ModelSet = Mapping[str, TreeModel]
Item = TypeVar("Item")


def count_nodes(models: Iterable[TreeModel]) -> int:
    return sum(len(tree) for model in models for tree in model.trees)


def check_broadcast_size(n_nodes: int) -> None:
    if n_nodes > MAX_NODES_PER_TASK:
        raise DataError(
            f"The models have {n_nodes} tree nodes; at most {MAX_NODES_PER_TASK} can be sent to tasks"
        )


def sendable_batches(
    items: Iterable[Item], get_node_count: Callable[[Item], int]
) -> list[list[Item]]:
    """Group consecutive items into batches of at most ``MAX_NODES_PER_TASK`` tree nodes."""
    batches, remaining_capacity = [], -1
    for item in items:
        check_broadcast_size(size := get_node_count(item))
        if size > remaining_capacity:
            batches.append([])
            remaining_capacity = MAX_NODES_PER_TASK
        batches[-1].append(item)
        remaining_capacity -= size
    return batches


def get_input_columns(models: Iterable[TreeModel]) -> list[str]:
    return list(dict.fromkeys(name for model in models for name in model.inputs))


def apply_matrix_udf(
    func: Callable[[np.ndarray], Sequence[np.ndarray]],
    columns: Sequence[ColumnOrName],
    models: Iterable[TreeModel],
) -> Column:
    """Apply ``func`` to ``columns`` in an Arrow UDF and return the results as an array column.

    ``func`` uses ``models`` to map a matrix of shape (n_columns, n_rows) to one of shape (n_results, n_rows).
    """
    check_broadcast_size(count_nodes(models))
    ship_package(SparkSession.active())

    @F.arrow_udf("array<double>")
    def evaluate_trees(*batch: pa.Array) -> pa.Array:
        n_rows = len(batch[0])
        results = np.asarray(func(to_matrix(batch)), dtype=float)
        offsets = np.arange(n_rows + 1, dtype=np.int32) * len(results)
        return pa.ListArray.from_arrays(offsets, results.T.ravel())

    return evaluate_trees(
        *(finite_or_null(column).cast("double") for column in columns)
    )


def predict_outputs(models: Sequence[TreeModel]) -> Column:
    """Return an array column with the output of each model."""
    input_cols = get_input_columns(models)
    return apply_matrix_udf(
        lambda matrix: [
            model.predict(model.own_rows(matrix, input_cols)) for model in models
        ],
        input_cols,
        models,
    )


def predict_by_key(
    df: DataFrame,
    key: str,
    model_sets: Mapping[object, ModelSet],
    transform: TargetTransform,
) -> DataFrame:
    """Add ``<target>_pred`` and raw ``<target>_output`` columns, using the model set selected by each row's ``key``.

    Targets without a model in that set are null. Sets that together exceed the node limit run in separate tasks.
    """
    batches = sendable_batches(
        model_sets, lambda name: count_nodes(model_sets[name].values())
    )
    if len(batches) > 1:
        batch_inputs = (
            (
                df.where(F.col(key).isin(batch)),
                {name: model_sets[name] for name in batch},
            )
            for batch in batches
        )
        return reduce(
            DataFrame.union,
            (
                predict_by_key(batch_df, key, batch_sets, transform)
                for batch_df, batch_sets in batch_inputs
            ),
        )
    targets = transform.targets
    ordered_sets = list(model_sets.values())
    all_models = [model for models in ordered_sets for model in models.values()]
    input_cols = get_input_columns(all_models)
    require_columns(
        df.columns, [*input_cols, *transform.references.values()], "the rows to predict"
    )

    def predict_batch(matrix: np.ndarray) -> np.ndarray:
        outputs = np.full((len(targets), matrix.shape[1]), np.nan)
        for set_index, models in enumerate(ordered_sets):
            if (row_indices := np.flatnonzero(matrix[0] == set_index)).size:
                features = matrix[1:].take(row_indices, axis=1)
                for target, model in models.items():
                    outputs[targets.index(target), row_indices] = model.predict(
                        model.own_rows(features, input_cols)
                    )
        return outputs

    set_index_col = lookup(key, {name: index for index, name in enumerate(model_sets)})
    outputs = {
        target: finite_or_null(F.col("outputs")[index])
        for index, target in enumerate(targets)
    }
    return (
        df.withColumn(
            "outputs",
            apply_matrix_udf(predict_batch, [set_index_col, *input_cols], all_models),
        )
        .withColumns(
            {f"{target}_pred": transform.restore(target, outputs) for target in targets}
        )
        .withColumns({f"{target}_output": output for target, output in outputs.items()})
        .drop("outputs")
    )
