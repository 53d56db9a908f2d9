"""DuckDB reference SQL for the queries on the daily panel."""

from collections.abc import Sequence

from gapcast.operators.degrade import STANDARD_INSTRUMENTS
from gapcast.queries.defaults import LAYOUT
from gapcast.queries.shared_sql import (
    CALENDAR_FEATURES_SQL,
    CLEAN_CTE,
    CURRENT_CTE,
    FEATURES_CTE,
    IS_GAP,
    IS_SAMPLE,
    LAST_OBSERVED_COLUMNS_SQL,
    STALENESS_COLUMNS_SQL,
    TARGET_COLUMNS_SQL,
    VALUE_COLUMNS_SQL,
    CYCLICAL_FEATURES_SQL,
    format_each,
    trailing_window,
)

_STATISTICS = {
    "mean": "avg({0}) OVER {1}",
    "median": "median({0}) OVER {1}",
    "max": "max({0}) OVER {1}",
    "count": "count({0}) OVER {1}",
    "std": "stddev_samp({0}) OVER {1}",
    "slope": "CASE WHEN count({0}) OVER {1} > 1 THEN regr_slope({0}, obs_date - DATE '2020-01-01') OVER {1} END",
}
_GAP_SENSORS = format_each("{0}", LAYOUT.gap_sensors)


def _rolling_sql(windows: Sequence[int], statistics: Sequence[str]) -> str:
    columns = ", ".join(
        f"{_STATISTICS[statistic].format(sensor, trailing_window(days))} AS {sensor}_{statistic}_{days}"
        for sensor in LAYOUT.sensors
        for days in windows
        for statistic in statistics
    )
    return f"WITH {CURRENT_CTE} SELECT row_id, site, obs_date, {columns} FROM current"


ROLLING_MEDIAN_SQL = _rolling_sql((5, 30), ["median"])
ROLLING_MAX_AND_COUNT_SQL = _rolling_sql((10, 60), ["max", "count"])
ROLLING_STD_SQL = _rolling_sql((3, 15), ["std"])
ROLLING_SLOPE_SQL = _rolling_sql((5, 30), ["slope"])
FULL_ROLLING_SQL = _rolling_sql(
    (3, 5, 10, 15, 30, 60), ["mean", "median", "max", "std", "count", "slope"]
)

STALENESS_SQL = f"WITH {FEATURES_CTE} SELECT row_id, site, obs_date, {STALENESS_COLUMNS_SQL}, {LAST_OBSERVED_COLUMNS_SQL} FROM features"

DENSE_PANEL_SQL = f"""
WITH {CURRENT_CTE}, days AS (
    SELECT site, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM current GROUP BY site
)
SELECT d.site, d.obs_date, row_id, row_id IS NULL AS is_synthetic, {VALUE_COLUMNS_SQL}
FROM days d LEFT JOIN current c ON c.site IS NOT DISTINCT FROM d.site AND c.obs_date = d.obs_date
"""

DUPLICATE_DAYS_SQL = f"""
WITH {CLEAN_CTE}
SELECT site, obs_date, count(*) AS n_rows, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    count(DISTINCT [{VALUE_COLUMNS_SQL}]) AS n_variants
FROM clean WHERE obs_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

CALENDAR_SQL = f"""
SELECT row_id, site, obs_date AS obs_day, obs_date IS NOT NULL AS has_date, {CALENDAR_FEATURES_SQL},
    CASE WHEN month(obs_date) IN (12, 1, 2) THEN 'winter' WHEN month(obs_date) IN (6, 7, 8) THEN 'summer'
        WHEN obs_date IS NOT NULL THEN 'default' END AS season,
    dayofyear(obs_date)::INT AS day_of_year, {CYCLICAL_FEATURES_SQL}
FROM (SELECT row_id, site, coalesce(obs_date, obs_time::DATE) AS obs_date FROM site_days)
"""

GAP_REPORT_SQL = f"""
SELECT site, year(obs_date)::INT AS obs_year, count(row_id) AS n_rows,
    count(row_id) FILTER (n_values = 0) AS n_gap, count(*) FILTER (n_values = 3) AS n_observed,
    count(*) FILTER (n_values IN (1, 2)) AS n_incomplete, count(*) FILTER (is_synthetic) AS n_missing_days
FROM (SELECT *, list_count([{_GAP_SENSORS}]) AS n_values FROM ({DENSE_PANEL_SQL}))
GROUP BY ALL
"""

TARGET_QUALITY_SQL = f"""
SELECT site, target_name, count(*) AS n_rows, count(*) FILTER (value IS NULL OR isnan(value)) AS n_missing,
    count(*) FILTER (isinf(value)) AS n_infinite, count(*) FILTER (isfinite(value) AND value < 0) AS n_negative,
    n_missing + n_infinite + n_negative = 0 AS passed,
    min(row_id) FILTER (value IS NULL OR NOT isfinite(value) OR value < 0) AS first_bad_row_id
FROM site_days UNPIVOT INCLUDE NULLS (value FOR target_name IN ({TARGET_COLUMNS_SQL}))
GROUP BY site, target_name
"""

SITE_FOLDS_SQL = f"""
WITH {CURRENT_CTE}, sites AS (
    SELECT site, coalesce(list(year(obs_date)::INT) FILTER ({IS_SAMPLE}), []) AS sampled FROM current GROUP BY site
), judged AS (
    SELECT *, list_sort(list_distinct([y FOR y IN sampled IF y <> 2023])) AS years,
        CASE WHEN NOT list_contains(sampled, 2023) THEN 'no_final_year'
            WHEN len(years) < 3 THEN 'too_few_years' ELSE 'ok' END AS status
    FROM sites
), folds AS (
    SELECT *, unnest(years) AS val_year, unnest(years[2:] || years[:1]) AS test_year FROM judged WHERE status = 'ok'
)
SELECT site, 'fold_' || val_year AS fold, status, val_year, test_year,
    [y FOR y IN years IF y NOT IN (val_year, test_year)] AS train_years,
    len([y FOR y IN sampled IF y NOT IN (val_year, test_year, 2023)]) AS n_train,
    len([y FOR y IN sampled IF y = val_year]) AS n_val, len([y FOR y IN sampled IF y = test_year]) AS n_test,
    len([y FOR y IN sampled IF y = 2023]) AS n_final
FROM folds
UNION ALL BY NAME
SELECT site, status FROM judged WHERE status <> 'ok'
"""

_DOWNSAMPLED_SENSORS = ", ".join(
    f"CASE WHEN obs_date IS NOT NULL AND day_number % {spec.revisit_days} = 0 THEN {sensor} END AS {sensor}"
    for group, spec in STANDARD_INSTRUMENTS.items()
    for sensor in LAYOUT.sensor_groups[group]
)
DOWNSAMPLED_PANEL_SQL = f"""
WITH {CLEAN_CTE}
SELECT row_id, site, obs_date, {_DOWNSAMPLED_SENSORS}, {TARGET_COLUMNS_SQL}
FROM (SELECT *, dense_rank() OVER (ORDER BY obs_date NULLS LAST) - 1 AS day_number FROM clean)
"""

REVISIT_COSTS_SQL = f"""
WITH {CURRENT_CTE}, long AS (
    SELECT site, obs_date, dense_rank() OVER (ORDER BY obs_date) - 1 AS day_number,
        unnest({list(LAYOUT.targets)}) AS target_name, unnest([{TARGET_COLUMNS_SQL}]) AS actual,
        unnest([{_GAP_SENSORS}]) AS reading
    FROM current
), thinned AS (
    SELECT *, CASE WHEN day_number % revisit_days = 0 THEN reading END AS seen
    FROM (SELECT *, unnest([1, 2, 5, 11]) AS revisit_days FROM long)
), carried AS (
    SELECT *, seen IS NULL AND actual >= 0 AS is_gap, last_value(seen IGNORE NULLS) OVER so_far AS carried,
        obs_date - max(obs_date) FILTER (seen IS NOT NULL) OVER so_far AS age
    FROM thinned WINDOW so_far AS (PARTITION BY revisit_days, target_name, site ORDER BY obs_date)
)
SELECT revisit_days, target_name, count(*) FILTER (is_gap) AS n_gaps, count(age) FILTER (is_gap) AS n_carried,
    avg(age) FILTER (is_gap) AS mean_age_days, (max(age) FILTER (is_gap))::INT AS max_age_days,
    sqrt(avg((carried - actual) ** 2) FILTER (is_gap)) AS carry_rmse
FROM carried GROUP BY ALL
"""

LOG_DELTA_SQL = f"""
WITH {FEATURES_CTE}, long AS (
    SELECT row_id, unnest({list(LAYOUT.targets)}) AS target_name, unnest([{TARGET_COLUMNS_SQL}]) AS actual,
        unnest([{LAST_OBSERVED_COLUMNS_SQL}]) AS reference_value
    FROM features WHERE {IS_GAP}
)
SELECT *, CASE WHEN coalesce(actual, -1) < 0 THEN 'bad_target'
        WHEN coalesce(reference_value, -1) < 0 THEN 'bad_reference' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN ln(1 + actual) - ln(1 + reference_value) END AS log_delta,
    CASE WHEN status = 'ok' THEN actual END AS restored
FROM long
"""

_LOG_FRACTION = "CASE WHEN is_valid THEN ln(({0} + 0.01) / (total_ug_per_l + 0.01)) END AS log_fractions_{0}"
LOG_FRACTIONS_SQL = f"""
WITH {CLEAN_CTE}
SELECT row_id, coalesce({format_each("{0} >= 0", LAYOUT.targets, " AND ")}, false) AS is_valid,
    CASE WHEN is_valid THEN {format_each("{0}", LAYOUT.targets, " + ")} END AS total_ug_per_l,
    {format_each(_LOG_FRACTION, LAYOUT.targets[:2])}, {format_each("CASE WHEN is_valid THEN {0} END AS {0}_restored", LAYOUT.targets)}
FROM clean
"""
