"""Per-site time series features: rolling statistics, staleness, last observed values and seasonality.

All window features share the same partitioning and ordering, so any number of them costs a single
shuffle and sort. Rolling windows use range frames over calendar days, so missing days need no filling.
The input must come from ``deduplicate_site_days``, which limits each site's partition to one row per day.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcast.errors import SettingsError, require_choice, require_columns
from gapcast.functions.columns import quoted
from gapcast.functions.names import clean_name
from gapcast.functions.times import encode_day_of_year
from gapcast.layout import PanelLayout
from gapcast.operators.wide_windows import MIN_READINGS, with_rolling_statistics
from gapcast.session import get_shuffle_partitions

SEASONAL_FEATURES = ("doy_sin", "doy_cos")

_MEDIAN_LAMBDA_SQL = (
    "v -> (get(v, int((size(v) - 1) div 2)) + get(v, int(size(v) div 2))) / 2"
)

# SQL templates that aggregate a sensor over a window frame. New entries become available in the feature settings.
ROLLING_STATISTICS = {
    "mean": "avg({sensor}) OVER {frame}",
    # Sorting a frame's few values is faster than the hash map that ``percentile`` builds for every row.
    "median": "transform(array(sort_array(collect_list({sensor}) OVER {frame})), "
    + _MEDIAN_LAMBDA_SQL
    + ")[0]",
    "max": "max({sensor}) OVER {frame}",
    "std": "stddev_samp({sensor}) OVER {frame}",
    "count": "count({sensor}) OVER {frame}",
    # The slope is independent of the reference date; a recent one keeps day offsets and rounding error small.
    "slope": "regr_slope({sensor}, datediff(obs_date, DATE '2023-01-01')) OVER {frame}",
}
_SITE_WINDOW_SQL = "PARTITION BY site ORDER BY obs_date"
# Thresholds on total days across all frames: repartition above the first; above the second, Arrow is worth its cost.
_WIDE_WINDOW_DAYS = 100
_VECTORISED_FRAME_DAYS = 2_000


@dataclass(frozen=True)
class RollingSettings:
    """Rolling statistics to compute for every sensor, and their trailing window sizes in days."""

    windows: tuple[int, ...] = (3,)
    statistics: tuple[str, ...] = ("mean",)

    def __post_init__(self) -> None:
        if any(days < 1 for days in self.windows):
            raise SettingsError(
                f"Windows must be at least one day long: {list(self.windows)}"
            )
        for statistic in self.statistics:
            require_choice("rolling statistic", statistic, ROLLING_STATISTICS)

    def names(self, sensors: Iterable[str]) -> list[str]:
        return [
            f"{sensor}_{stat}_{days}"
            for sensor in sensors
            for days in self.windows
            for stat in self.statistics
        ]


@dataclass(frozen=True)
class FeatureSelection:
    """Features that an experiment adds to or removes from the default model inputs. ``exclude`` takes precedence."""

    include: tuple[str, ...] = ()
    exclude: tuple[str, ...] = ()

    def inputs(self, layout: PanelLayout, rolling: RollingSettings) -> tuple[str, ...]:
        """Return model inputs in order: included features, sensors available on gap days, then rolling features."""
        excluded = set(map(clean_name, self.exclude))
        candidates = [
            *map(clean_name, self.include),
            *layout.other_sensors,
            *rolling.names(layout.sensors),
        ]
        selected = tuple(
            name for name in dict.fromkeys(candidates) if name not in excluded
        )
        if not selected:
            raise SettingsError("The feature selection leaves no model input")
        return selected


def staleness_names(sensors: Iterable[str]) -> list[str]:
    return [f"{sensor}_days_since_obs" for sensor in sensors]


def last_observed_names(sensors: Iterable[str]) -> list[str]:
    return [f"{sensor}_last_observed" for sensor in sensors]


def history_feature_names(layout: PanelLayout, rolling: RollingSettings) -> list[str]:
    """Return the names of all features that depend on a site's history."""
    sensors = layout.sensors
    return [
        *rolling.names(sensors),
        *staleness_names(sensors),
        *last_observed_names(layout.gap_sensors),
    ]


def days_since_observed(sensor: str) -> Column:
    """Return days since the site's last non-null ``sensor`` value: 0 if observed that day, null before the first."""
    observed_on = f"CASE WHEN {quoted(sensor)} IS NOT NULL THEN obs_date END"
    return F.expr(
        f"datediff(obs_date, max({observed_on}) OVER ({_SITE_WINDOW_SQL} ROWS UNBOUNDED PRECEDING))"
    )


def last_observed(sensor: str) -> Column:
    """Return the site's latest non-null ``sensor`` value from a strictly earlier day."""
    preceding_rows = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return F.expr(
        f"last({quoted(sensor)}) IGNORE NULLS OVER ({_SITE_WINDOW_SQL} {preceding_rows})"
    )


def rolling_statistic(sensor: str, statistic: str, days: int) -> Column:
    """Aggregate ``sensor`` per site over a trailing window of ``days`` calendar days, including the current row."""
    frame = f"({_SITE_WINDOW_SQL} RANGE {days - 1} PRECEDING)"
    return F.expr(
        ROLLING_STATISTICS[statistic].format(sensor=quoted(sensor), frame=frame)
    )


@dataclass(frozen=True)
class _HistoryFeature:
    """A parsed feature name: the sensor, the feature type, and the window size in days (None if unbounded)."""

    sensor: str
    kind: str
    days: int | None

    @classmethod
    def parse(cls, name: str, layout: PanelLayout) -> _HistoryFeature | None:
        sensor_pattern = "|".join(map(re.escape, layout.sensors))
        if match := re.fullmatch(
            rf"({sensor_pattern})_({'|'.join(ROLLING_STATISTICS)})_([1-9]\d*)", name
        ):
            return cls(match[1], match[2], int(match[3]))
        if match := re.fullmatch(
            rf"({sensor_pattern})_(days_since_obs|last_observed)", name
        ):
            return cls(match[1], match[2], None)
        return None

    def column(self) -> Column:
        if self.kind == "days_since_obs":
            return days_since_observed(self.sensor)
        if self.kind == "last_observed":
            return last_observed(self.sensor)
        return rolling_statistic(self.sensor, self.kind, self.days)


def lookback_days(feature_names: Iterable[str], layout: PanelLayout) -> int | None:
    """Return the number of preceding days the features require, or None if the lookback is unbounded."""
    window_sizes = [
        feature.days
        for name in feature_names
        if (feature := _HistoryFeature.parse(name, layout))
    ]
    return None if None in window_sizes else max(window_sizes, default=1) - 1


def infer_last_readings(
    feature_names: Sequence[str], layout: PanelLayout
) -> dict[str, tuple[Column, Column]]:
    """Infer the date and value of the last reading before an empty row, for each sensor with unbounded lookback.

    Both are derived from that row's features. For all later days, this reading can replace the full history.
    """
    readings = {}
    for sensor in layout.sensors:
        (staleness_col,), (last_col,) = staleness_names([sensor]), last_observed_names(
            [sensor]
        )
        if staleness_col in feature_names or last_col in feature_names:
            day = F.date_sub(
                "obs_date",
                F.col(staleness_col) if staleness_col in feature_names else 1,
            )
            readings[sensor] = day, (
                F.col(last_col)
                if last_col in feature_names
                else F.when(F.isnotnull(staleness_col), 0.0)
            )
    return readings


def require_derivable(
    columns: Sequence[str], feature_names: Iterable[str], layout: PanelLayout
) -> None:
    """Raise an error listing any features that are neither in ``columns`` nor derivable."""
    non_history_names = [
        name for name in feature_names if not _HistoryFeature.parse(name, layout)
    ]
    require_columns(
        [*columns, *SEASONAL_FEATURES],
        non_history_names,
        "the rows to derive features from",
    )


def with_features(
    df: DataFrame, feature_names: Sequence[str], layout: PanelLayout
) -> DataFrame:
    """Add the requested features that are not already columns of ``df``.

    Each feature is fully defined by its name, which prevents training/serving skew: a model's input
    column names are enough to rebuild its inputs.
    """
    existing_columns = df.columns
    require_derivable(existing_columns, feature_names, layout)
    missing = {
        name: _HistoryFeature.parse(name, layout)
        for name in feature_names
        if name not in existing_columns
    }
    total_frame_days = sum(feature.days or 0 for feature in missing.values() if feature)
    if total_frame_days > _WIDE_WINDOW_DAYS:
        # AQE sizes partitions by bytes, which underestimates the compute cost. This shuffle replaces the window's.
        df = df.repartition(get_shuffle_partitions(df.sparkSession), "site")
    vectorisable = {
        name: astuple(f) for name, f in missing.items() if f and f.kind in MIN_READINGS
    }
    vectorised = vectorisable if total_frame_days > _VECTORISED_FRAME_DAYS else {}
    df = df.withColumns(
        {
            n: f.column() if f else encode_day_of_year("obs_date")[n]
            for n, f in missing.items()
            if n not in vectorised
        }
    )
    return with_rolling_statistics(df, vectorised) if vectorised else df
