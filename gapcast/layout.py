"""Column roles for the daily panel.

Within the library, a panel is always keyed by ``site`` and ``obs_date``, and ``row_id`` records the
ingestion order. A :class:`PanelLayout` defines its sensor and target columns.
"""

from dataclasses import dataclass, field

from gapcast.errors import SettingsError, require_choice

SITE_DAY_KEY = ("site", "obs_date")
ROW_COLUMNS = ("row_id", *SITE_DAY_KEY)
COORDINATE_COLUMNS = ("site_lat", "site_lon")

# Sensor columns of the standard algae panel, grouped by instrument, and the targets measured in situ.
SENSOR_GROUPS = {
    "chime": (
        "chime_diatoms_ug_per_l",
        "chime_cyanobacteria_ug_per_l",
        "chime_others_ug_per_l",
    ),
    "lstm": ("lstm_lswt_c",),
    "s2": ("s2_chl_ug_per_l", "s2_tur_mg_per_l", "s2_cdom_1_per_m"),
    "s3": ("s3_chl_ug_per_l", "s3_tur_mg_per_l", "s3_cdom_1_per_m"),
}
TARGETS = ("diatoms_ug_per_l", "cyanobacterial_ug_per_l", "others_ug_per_l")


@dataclass(frozen=True)
class PanelLayout:
    """Sensor columns grouped by instrument, target columns, and the instrument whose gaps the models fill."""

    sensor_groups: dict[str, tuple[str, ...]] = field(
        default_factory=SENSOR_GROUPS.copy
    )
    targets: tuple[str, ...] = TARGETS
    gap_group: str = "chime"

    def __post_init__(self) -> None:
        require_choice("gap_group", self.gap_group, self.sensor_groups)
        if not self.targets or not self.gap_sensors:
            raise SettingsError(
                "A panel needs at least one target and one sensor in its gap group"
            )
        duplicates = sorted(
            {name for name in self.values if self.values.count(name) > 1}
        )
        if duplicates:
            raise SettingsError(f"Columns with more than one role: {duplicates}")

    @property
    def sensors(self) -> tuple[str, ...]:
        return tuple(name for group in self.sensor_groups.values() for name in group)

    @property
    def gap_sensors(self) -> tuple[str, ...]:
        return tuple(self.sensor_groups[self.gap_group])

    @property
    def other_sensors(self) -> tuple[str, ...]:
        return tuple(name for name in self.sensors if name not in self.gap_sensors)

    @property
    def values(self) -> tuple[str, ...]:
        return (*self.sensors, *self.targets)

    @property
    def sensor_of_target(self) -> dict[str, str]:
        """Map each target to the satellite gap sensor that measures it, pairing them by position."""
        if len(self.targets) != len(self.gap_sensors):
            raise SettingsError(
                "Targets can only be paired with gap sensors when there are equally many"
            )
        return dict(zip(self.targets, self.gap_sensors))


ALGAE_PANEL = PanelLayout()
