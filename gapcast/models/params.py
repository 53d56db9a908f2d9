"""Boosting hyperparameters, and the specification and result of a single fit."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from gapcast.errors import SettingsError
from gapcast.models.trees import TreeModel

# Common aliases for parameter names.
PARAM_ALIASES = {
    "n_estimators": "n_rounds",
    "eta": "learning_rate",
    "random_state": "seed",
    "min_split_loss": "gamma",
}
# Non-configurable parameters, each with its only supported value.
FIXED_PARAMS = {
    "objective": "reg:squarederror",
    "eval_metric": "rmse",
    "tree_method": "hist",
}


@dataclass(frozen=True)
class BoostingParams:
    """Squared-error boosting parameters. ``gamma`` is the minimum split gain; ``reg_`` terms shrink leaf weights.

    Split candidates come from at most ``max_bin`` quantile bins per input.
    """

    n_rounds: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    reg_lambda: float = 1.0
    reg_alpha: float = 0.0
    gamma: float = 0.0
    min_child_weight: float = 1.0
    early_stopping_rounds: int | None = None
    seed: int = 42
    max_bin: int = 63

    def __post_init__(self) -> None:
        patience = (
            1 if self.early_stopping_rounds is None else self.early_stopping_rounds
        )
        counts = (self.n_rounds, self.max_depth, self.max_bin, patience)
        rates = (self.learning_rate, self.subsample, self.colsample_bytree)
        penalties = (self.reg_lambda, self.reg_alpha, self.gamma, self.min_child_weight)
        if not all(isinstance(count, int) and count > 0 for count in counts):
            raise SettingsError(
                f"Rounds, depth, bins and patience must be positive integers: {self}"
            )
        if not all(0 < rate <= 1 for rate in rates) or not all(
            penalty >= 0 for penalty in penalties
        ):
            raise SettingsError(
                f"Rates and shares must lie in (0, 1], and penalties not be negative: {self}"
            )

    @classmethod
    def of(cls, *param_maps: Mapping[str, Any]) -> BoostingParams:
        """Build parameters by merging mappings; later mappings override earlier ones."""
        merged = {
            PARAM_ALIASES.get(name, name): value
            for params in param_maps
            for name, value in params.items()
        }
        return cls(
            **{name: value for name, value in merged.items() if name in _PARAM_NAMES}
        )


_PARAM_NAMES = {field.name for field in dataclasses.fields(BoostingParams)}


def unhonoured(params: Mapping[str, Any], unsupported: Sequence[str]) -> dict[str, Any]:
    """Return the parameters that have no effect, so that a job can report them."""
    return {
        name: value
        for name, value in params.items()
        if PARAM_ALIASES.get(name, name) not in _PARAM_NAMES.difference(unsupported)
        and (name, value) not in FIXED_PARAMS.items()
    }


@dataclass(frozen=True)
class FitSpec:
    """Specification for fitting one model per label on a fold. The models share parameters and stop together."""

    fold: str
    inputs: tuple[str, ...]
    labels: tuple[str, ...]
    params: BoostingParams


@dataclass(frozen=True)
class TrainingHistory:
    """The validation RMSE per round up to the stopping point, and the round to use for prediction."""

    val_curve: tuple[float, ...]
    best_round: int
    stopped_early: bool = False

    @classmethod
    def of(cls, curve: Sequence[float], params: BoostingParams) -> TrainingHistory:
        """Apply early stopping to a validation curve. Keep all rounds if it is disabled or the curve is empty."""
        if not curve or params.early_stopping_rounds is None:
            return cls(tuple(curve), params.n_rounds)
        best_round = 1
        for round_no, score in enumerate(curve, start=1):
            if score < curve[best_round - 1]:
                best_round = round_no
            elif round_no - best_round >= params.early_stopping_rounds:
                return cls(tuple(curve[:round_no]), best_round, stopped_early=True)
        return cls(tuple(curve), best_round)

    @property
    def best_score(self) -> float | None:
        return self.val_curve[self.best_round - 1] if self.val_curve else None


@dataclass(frozen=True)
class FitResult:
    """One model per label, truncated at the best round."""

    models: dict[str, TreeModel]
    progress: TrainingHistory


#: Runs a batch of fits on the data that a backend was opened with.
Fitter = Callable[[Sequence[FitSpec]], list[FitResult]]
