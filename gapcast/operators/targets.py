"""Target transforms: convert concentrations to training labels, and model outputs back to concentrations.

Every transform has one model output per target, so labels, models and predictions are all keyed by
the target's name.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapcast.errors import SettingsError, require_choice
from gapcast.functions.columns import all_of, first_match
from gapcast.functions.numbers import (
    floor_at_zero,
    is_concentration,
    is_finite,
    row_sum,
)
from gapcast.layout import PanelLayout
from gapcast.operators.features import last_observed_names

TOTAL_OUTPUT = "total_ug_per_l"


class TargetTransform(ABC):
    """Base class for target transforms. Register a subclass in ``JOINT_TRANSFORMS`` to select it in the settings."""

    #: Whether restoring one target requires the model outputs of all targets.
    is_joint = False

    def __init__(
        self, targets: Sequence[str], references: Mapping[str, str] | None = None
    ) -> None:
        if not targets or len(set(targets)) != len(targets):
            raise SettingsError(f"Targets must be named once each: {list(targets)}")
        self.targets = tuple(targets)
        self.references = dict(references or {})
        for target in self.references:
            require_choice("target", target, self.targets)

    @abstractmethod
    def output_name(self, target: str) -> str:
        """Return the name of the model output keyed by ``target``."""

    @abstractmethod
    def label(self, target: str) -> Column:
        """Compute the training label for ``target`` from a row's targets and features."""

    @abstractmethod
    def restore(self, target: str, outputs: Mapping[str, Column]) -> Column:
        """Inverse-transform model outputs, keyed by target, into the concentration of ``target``."""

    def has_references(self) -> Column:
        """Check that all reference features needed for the inverse transform are valid concentrations."""
        return all_of(map(is_concentration, self.references.values()))

    def label_problem(self) -> Column:
        """Return the reason a row is invalid for training, or null if it is valid."""
        return first_match(
            {
                "bad_target": ~all_of(map(is_concentration, self.targets)),
                "bad_reference": ~self.has_references(),
                "non_finite_label": ~all_of(
                    is_finite(self.label(target)) for target in self.targets
                ),
            }
        )


class Scale(NamedTuple):
    """A single-target transform: ``forward(target)`` and ``inverse(output)``.

    If ``needs_reference`` is set, both take the target's reference feature as a second argument.
    """

    forward: Callable[..., Column]
    inverse: Callable[..., Column]
    needs_reference: bool = False


# Registry of scales selectable in the settings. Training and scoring must use the same entry.
SCALES = {
    "absolute": Scale(lambda value: value, lambda output: output),
    "log_delta": Scale(
        lambda value, reference: F.log1p(value) - F.log1p(reference),
        lambda output, reference: floor_at_zero(F.expm1(F.log1p(reference) + output)),
        needs_reference=True,
    ),
}


class PerTarget(TargetTransform):
    """Transforms each target independently according to ``scales``; unlisted targets are unchanged."""

    def __init__(
        self,
        targets: Sequence[str],
        scales: Mapping[str, str] | None = None,
        references: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(targets, references)
        self._names = dict.fromkeys(targets, "absolute") | dict(scales or {})
        self._scales = {target: SCALES[name] for target, name in self._names.items()}

    def output_name(self, target: str) -> str:
        return (
            target
            if self._names[target] == "absolute"
            else f"{target}_{self._names[target]}"
        )

    def label(self, target: str) -> Column:
        return self._scales[target].forward(F.col(target), *self._reference(target))

    def restore(self, target: str, outputs: Mapping[str, Column]) -> Column:
        return self._scales[target].inverse(outputs[target], *self._reference(target))

    def _reference(self, target: str) -> list[Column]:
        return [F.col(self.references[target])] if target in self.references else []


class LogFractions(TargetTransform):
    """Models the sum of all targets, keyed by ``remainder``, and each other target's log fraction of that sum."""

    is_joint = True

    def __init__(self, targets: Sequence[str], remainder: str, offset: float) -> None:
        super().__init__(targets)
        require_choice("remainder", remainder, self.targets)
        if not 0 < offset < math.inf:
            raise SettingsError(f"The offset must be positive and finite, not {offset}")
        self.remainder = remainder
        self.offset = offset

    def output_name(self, target: str) -> str:
        return TOTAL_OUTPUT if target == self.remainder else f"log_fractions_{target}"

    def label(self, target: str) -> Column:
        total = row_sum(self.targets)
        if target == self.remainder:
            return total
        return F.ln(F.try_divide(F.col(target) + self.offset, total + self.offset))

    def restore(self, target: str, outputs: Mapping[str, Column]) -> Column:
        total = floor_at_zero(outputs[self.remainder])
        if target != self.remainder:
            return floor_at_zero(
                (total + self.offset) * F.exp(outputs[target]) - self.offset
            )
        other_concentrations = [
            self.restore(other, outputs) for other in self.targets if other != target
        ]
        return floor_at_zero(total - row_sum([F.lit(0.0), *other_concentrations]))


# Registry of transforms applied jointly to all targets, selectable by name in the settings.
JOINT_TRANSFORMS: dict[
    str, Callable[[Sequence[str], TargetSettings], TargetTransform]
] = {
    "log_fractions": lambda targets, settings: LogFractions(
        targets, settings.remainder, settings.offset
    ),
}


@dataclass(frozen=True)
class TargetSettings:
    """Settings that select the target transform.

    ``scales`` maps targets to names in ``SCALES``: ``absolute`` (the default), or ``log_delta``, which
    requires an entry in ``references``. ``joint`` selects one of the ``JOINT_TRANSFORMS`` instead; setting
    ``remainder`` implies ``log_fractions``.
    """

    scales: dict[str, str] = field(default_factory=dict)
    references: dict[str, str] = field(default_factory=dict)
    remainder: str | None = None
    offset: float = 0.01
    joint: str | None = None

    def __post_init__(self) -> None:
        for scale in self.scales.values():
            require_choice("target scale", scale, SCALES)
        relative_targets = {
            target
            for target, scale in self.scales.items()
            if SCALES[scale].needs_reference
        }
        if missing := sorted(
            target for target in relative_targets if not self.references.get(target)
        ):
            raise SettingsError(
                f"A relative target needs a reference feature: {missing}"
            )
        if unexpected := sorted(set(self.references) - relative_targets):
            raise SettingsError(
                f"An absolute target takes no reference feature: {unexpected}"
            )
        if self._joint_name:
            require_choice("joint transform", self._joint_name, JOINT_TRANSFORMS)
            if scaled_targets := sorted(
                target for target, scale in self.scales.items() if scale != "absolute"
            ):
                raise SettingsError(
                    f"Joint transforms rule out log changes and other scales: {scaled_targets}"
                )

    @property
    def _joint_name(self) -> str | None:
        return self.joint or (None if self.remainder is None else "log_fractions")

    @classmethod
    def change_from_last_reading(
        cls, layout: PanelLayout, targets: Sequence[str] = ()
    ) -> TargetSettings:
        """Model ``targets`` (all by default) as the log change from their gap sensor's last reading."""
        selected_targets = targets or layout.targets
        features = last_observed_names(
            layout.sensor_of_target[target] for target in selected_targets
        )
        return cls(
            dict.fromkeys(selected_targets, "log_delta"),
            dict(zip(selected_targets, features)),
        )

    def transform(self, targets: Sequence[str]) -> TargetTransform:
        for target in self.scales:
            require_choice("target", target, targets)
        if self._joint_name:
            return JOINT_TRANSFORMS[self._joint_name](targets, self)
        return PerTarget(targets, self.scales, self.references)
