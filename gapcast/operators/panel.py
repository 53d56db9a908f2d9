"""Daily panel operations: deduplication by site and day, gap detection, and data quality reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapcast.errors import DataError, require_columns
from gapcast.functions.columns import (
    all_of,
    first_match,
    alias_columns,
    transform_columns,
    stack_rows,
)
from gapcast.functions.numbers import FINITE_SQL, is_concentration, is_finite
from gapcast.functions.times import calendar_parts, season, encode_day_of_year, to_day
from gapcast.layout import COORDINATE_COLUMNS, ROW_COLUMNS, SITE_DAY_KEY, PanelLayout
from gapcast.operators.skew import join_by_group, latest_per_key


def nullify_non_finite(panel: DataFrame, layout: PanelLayout) -> DataFrame:
    """Replace NaN and infinite values with null in any sensor, target and coordinate columns present."""
    return transform_columns(panel, (*layout.values, *COORDINATE_COLUMNS), FINITE_SQL)


def drop_undated_rows(panel: DataFrame) -> DataFrame:
    return panel.where(F.col("obs_date").isNotNull())


def deduplicate_site_days(
    panel: DataFrame, layout: PanelLayout, ranked: bool = False
) -> DataFrame:
    """Keep the most recently ingested row for each site and day, replacing non-finite values with null.

    This limits each site to 366 rows per year regardless of input size. That bound makes per-site windows safe
    from skew, so always deduplicate before applying one. For ``ranked``, see ``latest_per_key``.
    """
    require_columns(panel.columns, (*ROW_COLUMNS, *layout.sensors), "the panel")
    return latest_per_key(
        nullify_non_finite(drop_undated_rows(panel), layout),
        SITE_DAY_KEY,
        "row_id",
        ranked,
    )


def is_gap(layout: PanelLayout) -> Column:
    """Return true for gap days, on which all gap sensors are null."""
    return all_of(F.col(name).isNull() for name in layout.gap_sensors)


def coverage_status(layout: PanelLayout) -> Column:
    """Classify a row as ``gap``, ``observed``, or ``incomplete`` (only some gap sensors have values)."""
    is_observed = all_of(F.col(name).isNotNull() for name in layout.gap_sensors)
    return first_match({"gap": is_gap(layout), "observed": is_observed}, "incomplete")


def has_valid_targets(layout: PanelLayout) -> Column:
    return all_of(map(is_concentration, layout.targets))


def is_sample(layout: PanelLayout) -> Column:
    """Return true for gap days with valid targets, which can be used as training samples."""
    return is_gap(layout) & has_valid_targets(layout)


def get_rejected_rows(
    panel: DataFrame, layout: PanelLayout, needs_targets: Column
) -> DataFrame:
    """Return rows that are undated, superseded, or have invalid required targets, with the rejection ``reason``.

    Only key and target columns are selected, and only site-days with duplicates are joined back to them.
    """
    duplicates = (
        drop_undated_rows(panel)
        .groupBy(*SITE_DAY_KEY)
        .agg(F.count("*").alias("n_rows"), F.max("row_id").alias("current_row_id"))
        .where(F.col("n_rows") > 1)
    )
    reject_conditions = {
        "undated": F.col("obs_date").isNull(),
        "superseded": F.col("row_id") < F.col("current_row_id"),
        "bad_target": F.col("needs_targets") & ~has_valid_targets(layout),
    }
    output_cols = [*ROW_COLUMNS, *layout.targets]
    df = transform_columns(panel, layout.sensors, FINITE_SQL).select(
        *output_cols, needs_targets.alias("needs_targets")
    )
    joined = join_by_group(df, duplicates, SITE_DAY_KEY, "left")
    return joined.select(
        *output_cols, first_match(reject_conditions).alias("reason")
    ).where(F.col("reason").isNotNull())


def get_latest_days(deduped: DataFrame, n_rows: int = 1) -> DataFrame:
    """Return the latest ``n_rows`` rows of the deduplicated panel for each non-null site."""
    window = Window.partitionBy("site").orderBy(F.col("obs_date").desc())
    ranked = deduped.where(F.col("site").isNotNull()).withColumn(
        "age", F.row_number().over(window)
    )
    return ranked.where(F.col("age") <= n_rows).drop("age")


def densify(deduped: DataFrame) -> DataFrame:
    """Fill missing dates in each site's date range with null rows by exploding each row up to the next date."""
    next_obs_date = F.lead("obs_date").over(
        Window.partitionBy("site").orderBy("obs_date")
    )
    exploded = deduped.withColumn(
        "until", F.coalesce(F.date_sub(next_obs_date, 1), "obs_date")
    ).withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.datediff("until", "obs_date")))
    )
    is_synthetic = F.col("offset") > 0
    return exploded.select(
        "site",
        F.date_add("obs_date", "offset").alias("obs_date"),
        is_synthetic.alias("is_synthetic"),
        *(
            F.when(~is_synthetic, F.col(name)).alias(name)
            for name in deduped.columns
            if name not in SITE_DAY_KEY
        ),
    )


def find_duplicate_days(panel: DataFrame, layout: PanelLayout) -> DataFrame:
    """Return site-days with multiple rows; ``n_variants`` is 1 if all duplicates have identical values."""
    value_columns = [name for name in panel.columns if name in layout.values]
    variants = (
        nullify_non_finite(drop_undated_rows(panel), layout)
        .groupBy(*SITE_DAY_KEY, *value_columns)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("row_id").alias("first"),
            F.max("row_id").alias("last"),
        )
    )
    site_day_stats = variants.groupBy(*SITE_DAY_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first").alias("first_row_id"),
        F.max("last").alias("last_row_id"),
        F.count("*").alias("n_variants"),
    )
    return site_day_stats.where(F.col("n_rows") > 1)


def derive_calendar_columns(panel: DataFrame) -> DataFrame:
    """Derive calendar columns for each row, falling back to ``obs_time`` if ``obs_date`` is null."""
    day = F.coalesce("obs_date", to_day("obs_time", dict(panel.dtypes)["obs_time"]))
    return panel.select("row_id", "site", day.alias("obs_day")).withColumns(
        {
            "has_date": F.col("obs_day").isNotNull(),
            **calendar_parts("obs_day"),
            "season": season("obs_day"),
            "day_of_year": F.dayofyear("obs_day"),
            **encode_day_of_year("obs_day"),
        }
    )


def gap_report(deduped: DataFrame, layout: PanelLayout) -> DataFrame:
    """Count missing days and rows by coverage status for every year in each site's date range."""
    count_aggs = {"n_rows": F.count("*")} | {
        f"n_{status}": F.count_if(coverage_status(layout) == status)
        for status in ("gap", "observed", "incomplete")
    }
    yearly_stats = deduped.groupBy("site", F.year("obs_date").alias("year")).agg(
        *alias_columns(count_aggs),
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
    )
    site_window = Window.partitionBy("site")
    exploded = yearly_stats.withColumns(
        {
            "first_day": F.min("first_day").over(site_window),
            "last_day": F.max("last_day").over(site_window),
            "until": F.coalesce(
                F.lead("year").over(site_window.orderBy("year")) - 1, "year"
            ),
        }
    ).withColumn("obs_year", F.explode(F.sequence("year", "until")))
    zero_filled = exploded.withColumns(
        {
            name: F.when(F.col("obs_year") == F.col("year"), F.col(name)).otherwise(0)
            for name in count_aggs
        }
    )
    start = F.greatest("first_day", F.make_date("obs_year", F.lit(1), F.lit(1)))
    end = F.least("last_day", F.make_date("obs_year", F.lit(12), F.lit(31)))
    n_missing_days = F.datediff(end, start) + 1 - F.col("n_rows")
    return zero_filled.select(
        "site", "obs_year", *count_aggs, n_missing_days.alias("n_missing_days")
    )


def target_quality(
    panel: DataFrame, targets: Sequence[str], by: Sequence[str] = ("site",)
) -> DataFrame:
    """Count missing, infinite and negative labels per group and target in a single pass."""
    value = F.col("value")
    is_missing = value.isNull() | F.isnan(value)
    first_bad_row_id = F.min(F.when(~is_concentration(value), F.col("row_id")))
    labels = panel.select(
        *by,
        "row_id",
        stack_rows("target_name", {name: {"value": name} for name in targets}),
    )
    return labels.groupBy(*by, "target_name").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_missing).alias("n_missing"),
        F.count_if(~is_missing & ~is_finite(value)).alias("n_infinite"),
        F.count_if(is_finite(value) & (value < 0)).alias("n_negative"),
        first_bad_row_id.isNull().alias("passed"),
        first_bad_row_id.alias("first_bad_row_id"),
    )


def require_valid_targets(panel: DataFrame, targets: Sequence[str]) -> None:
    """Raise a single ``DataError`` listing all targets with missing, infinite or negative labels."""
    failures = (
        target_quality(panel, targets, by=())
        .where(~F.col("passed"))
        .drop("passed")
        .collect()
    )
    if failures:
        raise DataError(
            f"Unusable labels: {[row.asDict() for row in sorted(failures)]}"
        )
