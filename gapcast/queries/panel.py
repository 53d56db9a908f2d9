"""Queries on the daily panel: data quality checks, features and target transformations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.functions.columns import alias_columns, stack_rows
from gapcast.layout import ROW_COLUMNS, SITE_DAY_KEY
from gapcast.operators import panel
from gapcast.operators.degrade import (
    STANDARD_INSTRUMENTS,
    revisit_costs,
    thin_to_revisits,
)
from gapcast.operators.features import (
    RollingSettings,
    last_observed_names,
    staleness_names,
    with_features,
)
from gapcast.operators.folds import plan_site_folds
from gapcast.operators.targets import TargetSettings
from gapcast.queries.defaults import LAYOUT
from gapcast.sources.tables import load_table


def _load_raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "site_days")


def _load_deduplicated_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.deduplicate_site_days(_load_raw_panel(spark, data_dir), LAYOUT)


def _compute_features(
    spark: SparkSession, data_dir: str, feature_names: list[str]
) -> DataFrame:
    return with_features(
        _load_deduplicated_panel(spark, data_dir), feature_names, LAYOUT
    ).select(*ROW_COLUMNS, *feature_names)


def rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's 5- and 30-day rolling median, which is robust to outliers."""
    return _compute_features(
        spark, data_dir, RollingSettings((5, 30), ("median",)).names(LAYOUT.sensors)
    )


def rolling_max_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's 10- and 60-day rolling maximum and reading count."""
    return _compute_features(
        spark,
        data_dir,
        RollingSettings((10, 60), ("max", "count")).names(LAYOUT.sensors),
    )


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's 3- and 15-day rolling sample standard deviation."""
    return _compute_features(
        spark, data_dir, RollingSettings((3, 15), ("std",)).names(LAYOUT.sensors)
    )


def rolling_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's 5- and 30-day rolling regression slope, in units per day."""
    return _compute_features(
        spark, data_dir, RollingSettings((5, 30), ("slope",)).names(LAYOUT.sensors)
    )


def full_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all six statistics per sensor over six window sizes (360 features) with a single shuffle and sort."""
    rolling = RollingSettings(
        (3, 5, 10, 15, 30, 60), ("mean", "median", "max", "std", "count", "slope")
    )
    return _compute_features(spark, data_dir, rolling.names(LAYOUT.sensors))


def sensor_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of each sensor's latest reading and the last algae readings before each day."""
    return _compute_features(
        spark,
        data_dir,
        staleness_names(LAYOUT.sensors) + last_observed_names(LAYOUT.gap_sensors),
    )


def densify_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day in each site's date range, flagging added rows as synthetic."""
    return panel.densify(_load_deduplicated_panel(spark, data_dir)).select(
        *SITE_DAY_KEY, "row_id", "is_synthetic", *LAYOUT.values
    )


def duplicate_site_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate site-days and report whether their values conflict."""
    return panel.find_duplicate_days(_load_raw_panel(spark, data_dir), LAYOUT)


def calendar_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar and seasonal columns for each row."""
    return panel.derive_calendar_columns(_load_raw_panel(spark, data_dir))


def gap_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gap days, fully and partially observed days, and days with no row, per site and year."""
    return panel.gap_report(_load_deduplicated_panel(spark, data_dir), LAYOUT)


def target_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, infinite and negative labels per site and target."""
    return panel.target_quality(_load_raw_panel(spark, data_dir), LAYOUT.targets)


def site_fold_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan year-based folds for each site independently, or report why the site is ineligible."""
    return plan_site_folds(_load_deduplicated_panel(spark, data_dir), LAYOUT)


def thin_revisit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each sensor in the panel to its satellite's revisit interval."""
    return thin_to_revisits(
        _load_raw_panel(spark, data_dir).select(*ROW_COLUMNS, *LAYOUT.values),
        STANDARD_INSTRUMENTS,
        LAYOUT,
    )


def revisit_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gap days, staleness and forward-fill error for revisit intervals of 1, 2, 5 and 11 days."""
    return revisit_costs(_load_raw_panel(spark, data_dir), (1, 2, 5, 11), LAYOUT)


def log_delta_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform gap-day targets to log deltas from the last satellite reading and include the inverse transform."""
    references = TargetSettings.change_from_last_reading(LAYOUT).references
    columns_by_target = {
        target: {"actual": target, "reference_value": feature}
        for target, feature in references.items()
    }
    transform = TargetSettings(
        {"actual": "log_delta"}, {"actual": "reference_value"}
    ).transform(["actual"])
    return (
        with_features(
            _load_deduplicated_panel(spark, data_dir), list(references.values()), LAYOUT
        )
        .where(panel.is_gap(LAYOUT))
        .select("row_id", stack_rows("target_name", columns_by_target))
        .withColumn("status", F.coalesce(transform.label_problem(), F.lit("ok")))
        .withColumn(
            "log_delta", F.when(F.col("status") == "ok", transform.label("actual"))
        )
        .withColumn(
            "restored", transform.restore("actual", {"actual": F.col("log_delta")})
        )
    )


def log_fraction_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each row's targets to a total and two log fractions and include the inverse transform."""
    *fraction_targets, remainder = LAYOUT.targets
    transform = TargetSettings(remainder=remainder).transform(LAYOUT.targets)
    is_valid = panel.has_valid_targets(LAYOUT)
    labels = {
        transform.output_name(t): F.when(is_valid, transform.label(t))
        for t in (remainder, *fraction_targets)
    }
    outputs = {
        target: F.col(transform.output_name(target)) for target in LAYOUT.targets
    }
    return (
        _load_raw_panel(spark, data_dir)
        .select("row_id", is_valid.alias("is_valid"), *alias_columns(labels))
        .withColumns(
            {
                f"{target}_restored": transform.restore(target, outputs)
                for target in LAYOUT.targets
            }
        )
    )
