"""Shared fragments of the DuckDB reference SQL that computes expected query results for the tests."""

from collections.abc import Iterable

from gapcast.queries.defaults import LAYOUT


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_iso_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string to a UTC timestamp, or null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
    offset = rf"regexp_extract({expr}, '[+-]\d\d:\d\d$')"
    minutes = f"try_cast({offset}[1:3] AS INT) * 60 + try_cast({offset}[1] || {offset}[5:6] AS INT)"
    local_ts = (
        rf"try_cast(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    )
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {local_ts} - to_minutes(coalesce({minutes}, 0)) END"


def clean_name(expr: str) -> str:
    return rf"trim(regexp_replace({expr}, '[^\p{{L}}\p{{N}}_]+', '_', 'g'), '_')"


def trailing_window(days: int) -> str:
    return f"(PARTITION BY site ORDER BY obs_date RANGE BETWEEN INTERVAL {days - 1} DAYS PRECEDING AND CURRENT ROW)"


def r_squared(actual: str = "actual", predicted: str = "predicted") -> str:
    mse = f"avg(({actual} - {predicted}) ** 2)"
    return f"""CASE WHEN count({actual}) < 2 THEN NULL
        WHEN min({actual}) = max({actual}) THEN ({mse} = 0)::DOUBLE
        ELSE 1 - {mse} / var_pop({actual}) END"""


VALUE_COLUMNS_SQL = format_each("{0}", LAYOUT.values)
TARGET_COLUMNS_SQL = format_each("{0}", LAYOUT.targets)
OTHER_SENSOR_COLUMNS_SQL = format_each("{0}", LAYOUT.other_sensors)
ROLLING_MEAN_COLUMNS_SQL = format_each("{0}_mean_3", LAYOUT.sensors)
STALENESS_COLUMNS_SQL = format_each("{0}_days_since_obs", LAYOUT.sensors)
LAST_OBSERVED_COLUMNS_SQL = format_each("{0}_last_observed", LAYOUT.gap_sensors)
PREDICTION_COLUMNS_SQL = format_each("{0}_pred", LAYOUT.targets)
IS_GAP = format_each("{0} IS NULL", LAYOUT.gap_sensors, " AND ")
IS_SAMPLE = f"{IS_GAP} AND " + format_each("{0} >= 0", LAYOUT.targets, " AND ")
CALENDAR_FEATURES_SQL = """year(obs_date)::INT AS obs_year, month(obs_date)::INT AS obs_month,
    strftime(obs_date, '%b') AS month_name, week(obs_date)::INT AS iso_week"""
CYCLICAL_FEATURES_SQL = format_each(
    "{0}(2 * pi() * dayofyear(obs_date) / 365.25) AS doy_{0}", ("sin", "cos")
)
ERROR_METRICS_SQL = """count(*) AS n_rows, avg((actual - predicted) ** 2) AS mse,
    sqrt(avg((actual - predicted) ** 2)) AS rmse"""

CLEAN_CTE = f"""clean AS (
    SELECT * REPLACE ({format_each(finite_or_null("{0}") + " AS {0}", ("site_lat", "site_lon", *LAYOUT.values))}) FROM site_days
)"""
CURRENT_CTE = f"""{CLEAN_CTE}, current AS (
    SELECT * FROM clean WHERE obs_date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY site, obs_date)
)"""
_DAYS_SINCE_OBS_TEMPLATE = "(obs_date - max(obs_date) FILTER ({0} IS NOT NULL) OVER so_far)::INT AS {0}_days_since_obs"
_LAST_OBSERVED_TEMPLATE = (
    "last_value({0} IGNORE NULLS) OVER earlier AS {0}_last_observed"
)
FEATURES_CTE = f"""{CURRENT_CTE}, features AS (
    SELECT *, {format_each("avg({0}) OVER three_days AS {0}_mean_3", LAYOUT.sensors)},
        {format_each(_DAYS_SINCE_OBS_TEMPLATE, LAYOUT.sensors)}, {format_each(_LAST_OBSERVED_TEMPLATE, LAYOUT.gap_sensors)}, {CYCLICAL_FEATURES_SQL}
    FROM current
    WINDOW three_days AS {trailing_window(3)}, so_far AS (PARTITION BY site ORDER BY obs_date),
        earlier AS (PARTITION BY site ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""
SAMPLES_CTE = f"{FEATURES_CTE}, samples AS (SELECT * FROM features WHERE {IS_SAMPLE})"
