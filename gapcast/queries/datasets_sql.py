"""DuckDB reference SQL for the datasets built from the daily panel."""

from gapcast.queries.shared_sql import (
    FEATURES_CTE,
    LAST_OBSERVED_COLUMNS_SQL,
    ROLLING_MEAN_COLUMNS_SQL,
    OTHER_SENSOR_COLUMNS_SQL,
    SAMPLES_CTE,
    STALENESS_COLUMNS_SQL,
    TARGET_COLUMNS_SQL,
)

SAMPLES_BY_FOLD = f"""{SAMPLES_CTE}, folds AS (
    SELECT 'fold_' || y AS fold, y AS val_year, coalesce(lead(y) OVER (ORDER BY y), min(y) OVER ()) AS test_year
    FROM (SELECT DISTINCT year(obs_date) AS y FROM samples) WHERE y <> 2023
), splits AS (
    SELECT fold, CASE year(obs_date) WHEN val_year THEN 'val' WHEN test_year THEN 'test' ELSE 'train' END
        AS split_name, samples.*
    FROM samples JOIN folds ON year(obs_date) <> 2023
)"""

FEATURE_DATASET_SQL = f"""
WITH {SAMPLES_BY_FOLD}
SELECT row_id, site, obs_date, (SELECT fold FROM folds WHERE val_year = year(obs_date)) AS val_fold,
    (SELECT fold FROM folds WHERE test_year = year(obs_date)) AS test_fold,
    {OTHER_SENSOR_COLUMNS_SQL}, {ROLLING_MEAN_COLUMNS_SQL}, {STALENESS_COLUMNS_SQL}, {LAST_OBSERVED_COLUMNS_SQL}, doy_sin, doy_cos, {TARGET_COLUMNS_SQL}
FROM samples
"""

YEAR_FOLDS_SQL = f"""
WITH {SAMPLES_BY_FOLD}
SELECT fold, split_name, row_id, site, obs_date, {TARGET_COLUMNS_SQL} FROM splits
UNION ALL
SELECT 'final_test', 'test', row_id, site, obs_date, {TARGET_COLUMNS_SQL} FROM samples WHERE year(obs_date) = 2023
"""

FOLD_MATRIX_SQL = f"""
WITH {SAMPLES_BY_FOLD}
SELECT * EXCLUDE (s3_cdom_1_per_m) FROM (
    SELECT row_id, split_name, chime_diatoms_ug_per_l_last_observed, doy_sin, {OTHER_SENSOR_COLUMNS_SQL}, {ROLLING_MEAN_COLUMNS_SQL}, {TARGET_COLUMNS_SQL}
    FROM splits WHERE fold = 'fold_2022'
)
"""

FEATURE_TABLE_SQL = f"""
WITH {FEATURES_CTE} SELECT row_id, site, obs_date, {ROLLING_MEAN_COLUMNS_SQL}, {STALENESS_COLUMNS_SQL}, {LAST_OBSERVED_COLUMNS_SQL} FROM features
"""
