"""DuckDB reference SQL that scores packaged bundles by traversing their trees with a recursive CTE."""

from gapcast.queries.defaults import LAYOUT
from gapcast.queries.shared_sql import (
    CALENDAR_FEATURES_SQL,
    ERROR_METRICS_SQL,
    FEATURES_CTE,
    IS_GAP,
    IS_SAMPLE,
    LAST_OBSERVED_COLUMNS_SQL,
    ROLLING_MEAN_COLUMNS_SQL,
    OTHER_SENSOR_COLUMNS_SQL,
    PREDICTION_COLUMNS_SQL,
    TARGET_COLUMNS_SQL,
    format_each,
    r_squared,
)

IS_LATEST = "site IS NOT NULL QUALIFY obs_date = max(obs_date) OVER (PARTITION BY site)"
_GAP_SENSORS = format_each("{0}", LAYOUT.gap_sensors)
_GROUND_TRUTH = f"""truth AS (
    SELECT row_id, year(obs_date)::INT AS obs_year, unnest({list(LAYOUT.targets)}) AS target_name,
        unnest([{TARGET_COLUMNS_SQL}]) AS actual
    FROM chosen
)"""


def scored(bundle_name: str, condition: str) -> str:
    """Build CTEs for ``chosen`` rows, their ``leaves``, model ``outputs`` and per-strategy ``blended`` predictions."""
    return f"""RECURSIVE {FEATURES_CTE}, chosen AS MATERIALIZED (FROM features WHERE {condition}),
models AS (
    SELECT *, avg(val_rmse) OVER (PARTITION BY fold) AS mean_rmse FROM bundle_models WHERE bundle = '{bundle_name}'
), tree_nodes AS MATERIALIZED (
    SELECT model_id, unnest(nodes, recursive := true) FROM models
), inputs AS MATERIALIZED (
    SELECT row_id, feature, value
    FROM chosen UNPIVOT INCLUDE NULLS (value FOR feature IN ({format_each("{0}", LAYOUT.sensors)}, {ROLLING_MEAN_COLUMNS_SQL}, {LAST_OBSERVED_COLUMNS_SQL}))
), walk AS (
    SELECT row_id, model_id, tree, node FROM chosen JOIN tree_nodes ON node = 0
    UNION ALL
    SELECT row_id, model_id, tree,
        CASE WHEN value IS NULL THEN if_missing WHEN value < threshold THEN if_below ELSE if_not_below END
    FROM walk JOIN tree_nodes USING (model_id, tree, node) JOIN inputs USING (row_id, feature)
), leaves AS (
    SELECT row_id, fold, target_name, base_score, tree, leaf
    FROM walk JOIN tree_nodes USING (model_id, tree, node) JOIN models USING (model_id) WHERE feature IS NULL
), outputs AS (
    SELECT row_id, fold, target_name, max(base_score) + sum(leaf) AS predicted FROM leaves GROUP BY ALL
), weights AS (
    SELECT fold, target_name, strategy, weight FROM (
        SELECT fold, target_name, (rank() OVER (ORDER BY mean_rmse, fold) = 1)::DOUBLE AS best_overall,
            (rank() OVER (PARTITION BY target_name ORDER BY val_rmse, fold) = 1)::DOUBLE AS best_per_target,
            1::DOUBLE AS ensemble_simple, 1 / greatest(mean_rmse, 1e-8) AS ensemble_weighted,
            1 / greatest(val_rmse, 1e-8) AS ensemble_weighted_per_target
        FROM models
    ) UNPIVOT (weight FOR strategy IN (COLUMNS(* EXCLUDE (fold, target_name))))
), blended AS (
    SELECT strategy, row_id, max(fold) FILTER (weight > 0) AS fold,
        {format_each("weighted_avg(predicted, weight * (target_name = '{0}')::INT) AS {0}_pred", LAYOUT.targets)}
    FROM outputs JOIN weights USING (fold, target_name) GROUP BY strategy, row_id
)"""


LATEST_NOWCASTS_SQL = f"""
WITH {scored("absolute", IS_LATEST)}
SELECT row_id, site, obs_date, fold, {OTHER_SENSOR_COLUMNS_SQL}, {ROLLING_MEAN_COLUMNS_SQL}, {PREDICTION_COLUMNS_SQL}
FROM chosen JOIN blended USING (row_id) WHERE strategy = 'best_overall'
"""

PREDICTIONS_FROM_DATE_SQL = f"""
WITH {scored("absolute", "obs_date >= DATE '2024-01-01'")}
SELECT row_id, site, obs_date, site_lat, site_lon, {_GAP_SENSORS}, {CALENDAR_FEATURES_SQL}, {PREDICTION_COLUMNS_SQL}
FROM chosen JOIN blended USING (row_id) WHERE strategy = 'ensemble_weighted'
"""

PREDICTIONS_BY_STRATEGY_SQL = f"""
WITH {scored("absolute", IS_GAP)}
SELECT strategy, row_id, site, obs_date, {PREDICTION_COLUMNS_SQL} FROM chosen JOIN blended USING (row_id)
"""

_INVERSE_LOG_DELTAS = ", ".join(
    f"greatest(0, (1 + {sensor}_last_observed) * exp({target}_pred) - 1) AS {target}_pred"
    for target, sensor in LAYOUT.sensor_of_target.items()
)
LOG_DELTA_PREDICTIONS_SQL = f"""
WITH {scored("log_delta", f"{IS_GAP} AND " + format_each("{0}_last_observed >= 0", LAYOUT.gap_sensors, " AND "))}
SELECT row_id, site, obs_date, {LAST_OBSERVED_COLUMNS_SQL}, {_INVERSE_LOG_DELTAS}
FROM chosen JOIN blended USING (row_id) WHERE strategy = 'best_per_target'
"""

_INVERSE_LOG_FRACTION = "greatest(0, (total + 0.01) * exp(max(predicted) FILTER (target_name = '{0}')) - 0.01) AS {0}"
LOG_FRACTION_PREDICTIONS_SQL = f"""
WITH {scored("log_fractions", IS_GAP)}, restored AS (
    SELECT row_id, greatest(0, max(predicted) FILTER (target_name = 'others_ug_per_l')) AS total,
        {format_each(_INVERSE_LOG_FRACTION, LAYOUT.targets[:2])},
        greatest(0, total - diatoms_ug_per_l - cyanobacterial_ug_per_l) AS others_ug_per_l
    FROM outputs GROUP BY row_id, fold
)
SELECT row_id, site, obs_date, {format_each("avg(restored.{0}) AS {0}_pred", LAYOUT.targets)}
FROM chosen JOIN restored USING (row_id) GROUP BY ALL
"""

_FILLED_SENSORS = ", ".join(
    f"coalesce({s}, {t}_pred) AS {s}_filled" for t, s in LAYOUT.sensor_of_target.items()
)
FILLED_SERIES_SQL = f"""
WITH {scored("absolute", IS_GAP)}
SELECT row_id, site, obs_date,
    CASE list_count([{_GAP_SENSORS}]) WHEN 0 THEN 'model' WHEN 3 THEN 'observed' ELSE 'incomplete' END AS origin,
    {_FILLED_SENSORS}
FROM features LEFT JOIN (FROM blended WHERE strategy = 'best_overall') USING (row_id)
"""

BUNDLE_METRICS_SQL = f"""
WITH {scored("absolute", IS_SAMPLE)}, {_GROUND_TRUTH}
SELECT fold, target_name, obs_year, {ERROR_METRICS_SQL}, avg(abs(actual - predicted)) AS mae, {r_squared()} AS r2
FROM outputs JOIN truth USING (row_id, target_name) GROUP BY ALL
"""

EARLY_STOPPING_SQL = f"""
WITH {scored("absolute", IS_SAMPLE)}, {_GROUND_TRUTH}, staged AS (
    SELECT *, base_score + sum(leaf) OVER (PARTITION BY row_id, fold, target_name ORDER BY tree) AS predicted
    FROM leaves JOIN truth USING (row_id, target_name) WHERE fold = 'fold_' || obs_year
), curve AS (
    SELECT fold, target_name, tree + 1 AS round_no, {ERROR_METRICS_SQL} FROM staged GROUP BY ALL
), gains AS (
    SELECT *, round_no = (min([rmse, round_no]) OVER (PARTITION BY fold, target_name ORDER BY round_no))[2] AS gained
    FROM curve
), run AS (
    SELECT * FROM (
        SELECT *, bool_or(gained) OVER (PARTITION BY fold, target_name ORDER BY round_no ROWS 4 PRECEDING) AS goes_on
        FROM gains
    )
    QUALIFY round_no <= coalesce(min(round_no) FILTER (NOT goes_on) OVER (PARTITION BY fold, target_name), round_no)
)
SELECT fold, target_name, round_no, n_rows, rmse,
    round_no = max(round_no) FILTER (gained) OVER (PARTITION BY fold, target_name) AS is_best
FROM run
"""
