"""Train MLlib gradient-boosted trees and convert them to the common TreeModel format.

MLlib fits one model at a time, runs a Spark job for every level of every tree, and initializes
boosting with a full-weight tree instead of the mean. It also has no early stopping patience, so all
rounds are trained and early stopping is applied to the validation curve afterwards.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.functions.numbers import finite_or_null
from gapcast.models.params import FitSpec, FitResult, Fitter, TrainingHistory
from gapcast.models.predict import check_broadcast_size
from gapcast.models.trees import TreeModel
from gapcast.session import run_concurrently, materialize, new_work_folder
from gapcast.sources.files import Location

UNSUPPORTED = ("reg_lambda", "reg_alpha", "gamma")
CONCURRENT_FITS = 8
_EXTREME_VALUE = 1e300


@contextmanager
def mllib_trees(rows: DataFrame) -> Iterator[Fitter]:
    train_val_df = materialize(rows.where(F.col("split_name").isin("train", "val")))

    def fit_fold(spec: FitSpec) -> FitResult:
        return _fit(train_val_df.where(F.col("fold") == spec.fold), spec)

    yield lambda specs: run_concurrently(
        rows.sparkSession, fit_fold, specs, CONCURRENT_FITS
    )


def _fit(rows: DataFrame, spec: FitSpec) -> FitResult:
    # Include each feature twice, with missing values imputed very low and very high, so a split can send them either way.
    features = [
        F.coalesce(finite_or_null(name), F.lit(fill_value))
        for fill_value in (-_EXTREME_VALUE, _EXTREME_VALUE)
        for name in spec.inputs
    ]
    features_df = rows.withColumn("features", array_to_vector(F.array(*features)))
    train_df, val_df = (
        features_df.where(F.col("split_name") == split) for split in ("train", "val")
    )
    params = spec.params
    estimator = GBTRegressor(
        maxIter=params.n_rounds,
        maxDepth=params.max_depth,
        # MLlib's gradient of the squared error is twice the residual.
        stepSize=params.learning_rate / 2,
        subsamplingRate=params.subsample,
        featureSubsetStrategy=str(float(params.colsample_bytree)),
        minInstancesPerNode=max(1, math.ceil(params.min_child_weight)),
        maxBins=params.max_bin + 1,
        seed=params.seed,
    )
    models = {
        label: estimator.fit(train_df, {estimator.labelCol: label})
        for label in spec.labels
    }
    val_losses = [
        [] if val_df.isEmpty() else model.evaluateEachIteration(val_df, "squared")
        for model in models.values()
    ]
    history = TrainingHistory.of(np.sqrt(np.mean(val_losses, axis=0)).tolist(), params)
    work_dir = new_work_folder(rows.sparkSession, "mllib")
    return FitResult(
        {
            label: _exported(model, spec.inputs, history.best_round, work_dir / label)
            for label, model in models.items()
        },
        history,
    )


def _exported(
    model: GBTRegressionModel,
    input_columns: Sequence[str],
    n_trees: int,
    model_dir: Location,
) -> TreeModel:
    check_broadcast_size(model.totalNumNodes)
    model.save(model_dir.path)
    nodes_df = model_dir.spark.read.parquet((model_dir / "data").path).where(
        F.col("treeID") < n_trees
    )
    tree_weights, nodes = model.treeWeights, []
    for tree_id, node_data in nodes_df.select("treeID", "nodeData").collect():
        node = {
            "tree": tree_id,
            "node": node_data.id,
            "cover": node_data.rawCount,
            "leaf": tree_weights[tree_id] * node_data.prediction,
        }
        if node_data.leftChild >= 0:
            is_imputed_high, feature_index = divmod(
                node_data.split.featureIndex, len(input_columns)
            )
            node |= {
                "feature": input_columns[feature_index],
                # MLlib sends values <= threshold left, so use the next float up for a strict comparison.
                "threshold": math.nextafter(
                    node_data.split.leftCategoriesOrThreshold[0], math.inf
                ),
                "if_below": node_data.leftChild,
                "if_not_below": node_data.rightChild,
                "if_missing": (
                    node_data.rightChild if is_imputed_high else node_data.leftChild
                ),
            }
        nodes.append(node)
    return TreeModel.from_record(
        {"input_columns": input_columns, "base_score": 0.0, "nodes": nodes}
    )
