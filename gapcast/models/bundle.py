"""Model bundles: the models of all folds, their target transform, and fold selection and ensembling strategies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcast.errors import DataError, require_choice, require_columns
from gapcast.functions.columns import stack_rows
from gapcast.functions.numbers import row_sum
from gapcast.layout import PanelLayout
from gapcast.models.predict import (
    ModelSet,
    count_nodes,
    get_input_columns,
    predict_outputs,
    sendable_batches,
)
from gapcast.models.trees import TreeModel
from gapcast.operators.ensembles import STRATEGIES
from gapcast.operators.selection import MIN_SCORE
from gapcast.operators.targets import TargetTransform
from gapcast.session import materialize

#: Ensemble weights, keyed by target and then by fold.
BlendWeights = Mapping[str, Mapping[str, float]]


@dataclass(frozen=True)
class Selection:
    """The best folds and the fold weights, both overall and per target."""

    best_overall: str
    best_per_target: dict[str, str]
    global_weights: dict[str, float]
    target_weights: dict[str, dict[str, float]]

    @classmethod
    def from_errors(
        cls, errors: Mapping[str, Mapping[str, float]], targets: Sequence[str]
    ) -> Selection:
        """Build a selection from validation errors keyed by fold and then by target."""

        def select_best_fold(by_fold: Mapping[str, float]) -> str:
            return min(sorted(by_fold), key=by_fold.get)

        def compute_weights(by_fold: Mapping[str, float]) -> dict[str, float]:
            return {fold: 1 / max(error, MIN_SCORE) for fold, error in by_fold.items()}

        mean_errors = {
            fold: sum(scores[target] for target in targets) / len(targets)
            for fold, scores in errors.items()
        }
        errors_by_target = {
            target: {fold: scores[target] for fold, scores in errors.items()}
            for target in targets
        }
        return cls(
            select_best_fold(mean_errors),
            {
                target: select_best_fold(by_fold)
                for target, by_fold in errors_by_target.items()
            },
            compute_weights(mean_errors),
            {
                target: compute_weights(by_fold)
                for target, by_fold in errors_by_target.items()
            },
        )

    def weights(self, strategy: str, target: str) -> dict[str, float]:
        """Return the fold weights that ``strategy`` uses to predict ``target``."""
        require_choice("strategy", strategy, STRATEGIES)
        return {
            "best_overall": {self.best_overall: 1.0},
            "best_per_target": {self.best_per_target[target]: 1.0},
            "ensemble_simple": dict.fromkeys(self.global_weights, 1.0),
            "ensemble_weighted": self.global_weights,
            "ensemble_weighted_per_target": self.target_weights[target],
        }[strategy]


def require_target_models(
    models: Mapping[str, Mapping], targets: Sequence[str]
) -> None:
    if not models:
        raise DataError("The bundle has no folds")
    missing = {
        fold: sorted(set(targets) - set(fitted))
        for fold, fitted in models.items()
        if set(targets) - set(fitted)
    }
    if missing:
        raise DataError(f"Folds of the bundle lack the models of targets: {missing}")


@dataclass(frozen=True)
class ModelBundle:
    models: dict[str, ModelSet]
    transform: TargetTransform
    selection: Selection
    layout: PanelLayout

    def __post_init__(self) -> None:
        require_target_models(self.models, self.layout.targets)

    @property
    def inputs(self) -> list[str]:
        """All feature columns required for scoring."""
        model_inputs = get_input_columns(
            model
            for fold_models in self.models.values()
            for model in fold_models.values()
        )
        return list(dict.fromkeys([*model_inputs, *self.transform.references.values()]))

    @property
    def best_models(self) -> ModelSet:
        return self.models[self.selection.best_overall]

    def weights(self, strategy: str) -> BlendWeights:
        return {
            target: self.selection.weights(strategy, target)
            for target in self.layout.targets
        }

    def score(self, df: DataFrame, strategy: str) -> DataFrame:
        """Add a ``<target>_pred`` column for each target."""
        return self.score_each(df, [strategy]).drop("strategy")

    def score_each(self, df: DataFrame, strategies: Sequence[str]) -> DataFrame:
        """Return one row of predictions per input row and ``strategy``."""
        return self._blend(
            df,
            "strategy",
            {strategy: self.weights(strategy) for strategy in strategies},
        )

    def with_best_outputs(self, df: DataFrame) -> DataFrame:
        """Add ``<target>_output`` columns with the best fold's raw model outputs, before the inverse transform."""
        outputs = {
            f"{target}_output": F.col("outputs")[index]
            for index, target in enumerate(self.best_models)
        }
        return (
            _with_outputs(df, list(self.best_models.values()))
            .withColumns(outputs)
            .drop("outputs")
        )

    def score_folds(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and ``fold``, with that fold's predictions."""
        single_fold_blends = {
            fold: dict.fromkeys(self.layout.targets, {fold: 1.0})
            for fold in self.models
        }
        return self._blend(df, "fold", single_fold_blends)

    def _blend(
        self, df: DataFrame, blend_col: str, blends: Mapping[str, BlendWeights]
    ) -> DataFrame:
        """Return one row per input row and blend, named in ``blend_col``. Each required model runs once.

        Folds are averaged after their outputs have been inverse-transformed to concentrations.
        """
        require_columns(df.columns, self.inputs, "the rows to score")
        used_keys = {
            (fold, target)
            for blend in blends.values()
            for target, folds in blend.items()
            for fold in folds
        }
        all_target_keys = {
            (fold, target) for fold, _ in used_keys for target in self.layout.targets
        }
        required_keys = sorted(
            all_target_keys if self.transform.is_joint else used_keys
        )

        outputs: dict[str, dict[str, Column]] = {fold: {} for fold, _ in required_keys}
        for index, (fold, target) in enumerate(required_keys):
            outputs[fold][target] = F.col("outputs")[index]
        temp_cols = {
            key: f"_restored_{index}" for index, key in enumerate(sorted(used_keys))
        }
        restored = {
            name: self.transform.restore(target, outputs[fold])
            for (fold, target), name in temp_cols.items()
        }

        def weighted_mean(target: str, weights: Mapping[str, float]) -> Column:
            return row_sum(
                F.col(temp_cols[fold, target]) * w for fold, w in weights.items()
            ) / sum(weights.values())

        predictions = {
            name: {f"{t}_pred": weighted_mean(t, w) for t, w in blend.items()}
            for name, blend in blends.items()
        }
        scored_df = _with_outputs(
            df, [self.models[fold][target] for fold, target in required_keys]
        )
        return (
            scored_df.withColumns(restored)
            .select("*", stack_rows(blend_col, predictions))
            .drop("outputs", *restored)
        )


def _with_outputs(df: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Add the ``outputs`` array column. Models that together exceed the per-task node limit run in sequential jobs."""
    first_batch, *remaining_batches = sendable_batches(
        models, lambda model: count_nodes([model])
    )
    df = df.withColumn("outputs", predict_outputs(first_batch))
    for batch in remaining_batches:
        df = materialize(df).withColumn(
            "outputs", F.concat("outputs", predict_outputs(batch))
        )
    return df
