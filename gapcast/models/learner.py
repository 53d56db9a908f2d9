"""Model training setup: combines inputs and targets with a target transform, settings and a backend."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.errors import SettingsError, require_choice, require_columns
from gapcast.functions.columns import stack_rows
from gapcast.models import mllib
from gapcast.models.boosting import boosted_trees
from gapcast.models.params import BoostingParams, FitSpec, FitResult, Fitter, unhonoured
from gapcast.models.predict import ModelSet
from gapcast.operators.targets import TargetSettings, TargetTransform

log = logging.getLogger(__name__)


class Backend(NamedTuple):
    """A training backend: a context manager that prepares data and yields a fitter, and the parameters it ignores."""

    open: Callable[[DataFrame], AbstractContextManager[Fitter]]
    unsupported: tuple[str, ...] = ()


# Backends registered here can be selected by name in the model settings.
BACKENDS = {
    "histogram": Backend(boosted_trees),
    "mllib": Backend(mllib.mllib_trees, mllib.UNSUPPORTED),
}

#: Targets that are fitted and tuned together: either all targets or a single one.
TargetGroup = tuple[str, ...]


@dataclass(frozen=True)
class ModelSettings:
    """Model training settings.

    In ``multi_target`` mode, all targets share ``params`` and stop at the same round. In ``per_target``
    mode, each target stops independently and overrides ``params`` with its entry in ``params_by_target``.
    """

    mode: str = "multi_target"
    params: dict[str, Any] = field(default_factory=dict)
    params_by_target: dict[str, dict[str, Any]] = field(default_factory=dict)
    targets: TargetSettings = field(default_factory=TargetSettings)
    backend: str = "histogram"
    seed: int = 42

    def __post_init__(self) -> None:
        require_choice("model mode", self.mode, ("multi_target", "per_target"))
        require_choice("backend", self.backend, BACKENDS)
        if (self.mode == "per_target") != bool(self.params_by_target):
            raise SettingsError(
                "params_by_target belongs to mode 'per_target', and that mode needs it"
            )
        if self.mode == "per_target" and self.targets.remainder is not None:
            raise SettingsError(
                "Log fractions tie the targets together, so they need mode 'multi_target'"
            )
        for target_params in self.params_by_target.values() or [{}]:
            BoostingParams.of(self.params, target_params)


@dataclass(frozen=True)
class FoldResult:
    """One fold's models and training summaries, keyed by target."""

    models: ModelSet
    fits: dict[str, dict]


@dataclass(frozen=True)
class Learner:
    targets: tuple[str, ...]
    inputs: tuple[str, ...]
    settings: ModelSettings

    def __post_init__(self) -> None:
        configured_targets = set(self.settings.params_by_target)
        targets = set(self.transform.targets)
        if configured_targets and configured_targets != targets:
            raise SettingsError(
                f"params_by_target must name exactly the targets; it lacks {sorted(targets - configured_targets)} "
                f"and has {sorted(configured_targets - targets)} too many"
            )
        if leaked_targets := sorted(targets.intersection(self.inputs)):
            raise SettingsError(f"Targets cannot be model inputs: {leaked_targets}")
        if self.unhonoured:
            log.warning("These model settings have no effect: %s", self.unhonoured)

    @cached_property
    def transform(self) -> TargetTransform:
        return self.settings.targets.transform(self.targets)

    @property
    def backend(self) -> Backend:
        return BACKENDS[self.settings.backend]

    @property
    def unhonoured(self) -> dict[str, Any]:
        param_maps = [self.settings.params, *self.settings.params_by_target.values()]
        return dict(
            item
            for params in param_maps
            for item in unhonoured(params, self.backend.unsupported).items()
        )

    @property
    def units(self) -> list[TargetGroup]:
        return (
            [self.targets]
            if self.settings.mode == "multi_target"
            else [(target,) for target in self.targets]
        )

    @property
    def io_schema(self) -> dict[str, list[str]]:
        outputs = [self.transform.output_name(target) for target in self.targets]
        return {"input_columns": list(self.inputs), "output_columns": outputs}

    @property
    def features(self) -> list[str]:
        """The model inputs plus the reference columns required by the target transform."""
        return list(dict.fromkeys([*self.inputs, *self.transform.references.values()]))

    def labelled(
        self, samples: DataFrame, metadata_columns: Sequence[str]
    ) -> DataFrame:
        """Select metadata, features and targets; add each ``<target>_label`` and a ``reason`` for invalid labels."""
        required_columns = dict.fromkeys(
            [*metadata_columns, *self.features, *self.targets]
        )
        require_columns(samples.columns, required_columns, "the samples")
        labels = {
            f"{target}_label": self.transform.label(target) for target in self.targets
        }
        return samples.select(*required_columns).withColumns(
            labels | {"reason": self.transform.label_problem()}
        )

    def plan_fit(
        self,
        fold: str,
        target_group: TargetGroup,
        overrides: Mapping[str, Any] | None = None,
    ) -> FitSpec:
        target_params = self.settings.params_by_target.get(target_group[0], {})
        params = BoostingParams.of(
            {"seed": self.settings.seed},
            self.settings.params,
            target_params,
            overrides or {},
        )
        return FitSpec(
            fold,
            self.inputs,
            tuple(f"{target}_label" for target in target_group),
            params,
        )

    @contextmanager
    def fitting(self, df: DataFrame) -> Iterator[Fitter]:
        """Yield a fitter for labelled rows with ``fold`` and ``split_name`` columns. Its models are keyed by target."""

        def key_by_target(result: FitResult) -> FitResult:
            return FitResult(
                {
                    label.removesuffix("_label"): model
                    for label, model in result.models.items()
                },
                result.progress,
            )

        with self.backend.open(df) as fitter:
            yield lambda specs: [key_by_target(result) for result in fitter(specs)]

    def fit_folds(
        self,
        fitter: Fitter,
        folds: Sequence[str],
        tuned_params: Mapping[tuple[str, TargetGroup], Mapping] | None = None,
    ) -> dict[str, FoldResult]:
        """Fit all ``folds`` in one batch, applying any ``tuned_params`` for each fold and target group."""
        specs = [
            self.plan_fit(fold, group, (tuned_params or {}).get((fold, group)))
            for fold in folds
            for group in self.units
        ]
        fold_results = {fold: FoldResult({}, {}) for fold in folds}
        for spec, result in zip(specs, fitter(specs)):
            summary = {
                "params": asdict(spec.params),
                "best_score": result.progress.best_score,
                **asdict(result.progress),
            }
            fold_results[spec.fold].models.update(result.models)
            fold_results[spec.fold].fits.update(dict.fromkeys(result.models, summary))
        return fold_results


def mean_baselines(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return the split sizes and the validation RMSE of predicting the training mean, per fold and target."""
    train, val = (
        F.when(F.col("split_name") == split, F.col("actual"))
        for split in ("train", "val")
    )
    return (
        df.select(
            "fold",
            "split_name",
            stack_rows(
                "target_name", {target: {"actual": target} for target in targets}
            ),
        )
        .groupBy("fold", "target_name")
        .agg(
            F.count(train).alias("n_train"),
            F.count(val).alias("n_val"),
            F.hypot(F.stddev_pop(val), F.avg(val) - F.avg(train)).alias(
                "baseline_rmse"
            ),
        )
    )
