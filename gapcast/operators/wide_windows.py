"""Compute many rolling statistics in one vectorised pass over each site's daily series.

Spark recomputes each sliding window frame for every row and statistic. This module builds one matrix
of recent readings per sensor and window length, and computes all statistics from it.
"""

from collections.abc import Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gapcast.session import ship_package

#: Supported statistics and the minimum number of readings each requires.
MIN_READINGS = {"count": 0, "mean": 1, "median": 1, "max": 1, "std": 2, "slope": 2}


def with_rolling_statistics(
    df: DataFrame, specs: Mapping[str, tuple[str, str, int]]
) -> DataFrame:
    """Add a column for each ``(sensor, statistic, days)``. ``df`` must be deduplicated to one row per site and day."""
    ship_package(df.sparkSession)
    schema = StructType(list(df.schema))
    for name, (_, statistic, _) in specs.items():
        schema.add(name, "long" if statistic == "count" else "double")

    def add_site_statistics(table: pa.Table) -> pa.Table:
        table = table.sort_by("obs_date")
        days = table["obs_date"].cast(pa.int32()).to_numpy()
        get_statistics = cache(
            lambda sensor, window_days: _compute_rolling_statistics(
                days, table[sensor].cast(pa.float64()).to_numpy(), window_days
            )
        )
        new_columns = [
            get_statistics(sensor, window_days)[statistic]
            for sensor, statistic, window_days in specs.values()
        ]
        return pa.table([*table.columns, *new_columns], names=schema.names)

    return df.groupBy("site").applyInArrow(add_site_statistics, schema)


def _compute_rolling_statistics(
    days: np.ndarray, values: np.ndarray, window_days: int
) -> dict[str, pa.Array]:
    """Compute all statistics over the ``window_days`` calendar days ending on each day. ``days`` must be ascending."""
    valid_indices = np.flatnonzero(~np.isnan(values))
    start, stop = (
        np.searchsorted(days[valid_indices], bound, "right")
        for bound in (days - window_days, days)
    )
    count = stop - start
    offsets = np.arange(max(count.max(), 1))
    in_window = offsets < count[:, None]
    window_indices = np.append(valid_indices, 0).take(
        start[:, None] + offsets, mode="clip"
    )

    def compute_mean_and_deviations(
        matrix: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        mean = np.where(in_window, matrix, 0).sum(axis=1) / np.maximum(count, 1)
        return mean, np.where(in_window, matrix - mean[:, None], 0)

    readings = values[window_indices]
    (mean, deviations), (_, centered_days) = map(
        compute_mean_and_deviations, (readings, days[window_indices] - days[:, None])
    )
    sorted_readings = np.sort(np.where(in_window, readings, np.inf), axis=1)
    row_indices = np.arange(len(days))
    statistics = {
        "count": count,
        "mean": mean,
        "median": (
            sorted_readings[row_indices, (count - 1) // 2]
            + sorted_readings[row_indices, count // 2]
        )
        / 2,
        "max": sorted_readings[row_indices, count - 1],
        "std": np.sqrt(np.vecdot(deviations, deviations) / np.maximum(count - 1, 1)),
        "slope": np.vecdot(centered_days, deviations)
        / np.where(count > 1, np.vecdot(centered_days, centered_days), 1),
    }
    return {
        name: pa.array(column, mask=count < MIN_READINGS[name])
        for name, column in statistics.items()
    }
