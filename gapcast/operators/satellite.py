"""Summary statistics for typed pixels. All support partial aggregation, so skewed sites are reduced map-side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.functions.columns import all_of, any_of, alias_columns
from gapcast.functions.metrics import bias, mae, rmse
from gapcast.functions.numbers import finite_or_null, is_finite
from gapcast.functions.times import to_utc_date
from gapcast.layout import SITE_DAY_KEY

# Maps each satellite sensor in the panel to the system and pixel measure used for its daily mean.
PANEL_SENSORS = {
    "s2_chl_ug_per_l": ("S2", "conc_chl"),
    "s2_tur_mg_per_l": ("S2", "tur_865"),
    "s2_cdom_1_per_m": ("S2", "iop_agelb"),
    "s3_chl_ug_per_l": ("S3", "conc_chl"),
    "s3_tur_mg_per_l": ("S3", "tur_865"),
    "s3_cdom_1_per_m": ("S3", "iop_agelb"),
}
# Quantiles provided in the area statistics.
AREA_QUANTILES = {
    "p05": 0.05,
    "p25": 0.25,
    "median_value": 0.5,
    "p75": 0.75,
    "p95": 0.95,
}


def _drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    return df.where(all_of(F.col(name).isNotNull() for name in columns))


def series_overview(pixels: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Roll up daily aggregates into the coverage and range of finite values per region, site, system and measure."""
    series_keys = ("region", "site", "sat_system")
    daily_aggs, rollup_aggs = {}, {}
    for name in measures:
        value = finite_or_null(name)
        time = F.when(is_finite(name), F.col("datetime_utc"))
        stats = {
            "n": F.count(value),
            "sum": F.sum(value),
            "min": F.min(value),
            "max": F.max(value),
        }
        daily_aggs[name], daily = F.struct(
            *alias_columns(stats | {"first": F.min(time), "last": F.max(time)})
        ), F.col(name)
        rollup_aggs[name] = F.struct(
            F.lit(name).alias("measure_name"),
            F.sum(daily["n"]).alias("n_values"),
            F.count(daily["first"]).alias("n_days"),
            F.min(daily["first"]).alias("first_time"),
            F.max(daily["last"]).alias("last_time"),
            F.min(daily["min"]).alias("min_value"),
            F.try_divide(F.sum(daily["sum"]), F.sum(daily["n"])).alias("mean_value"),
            F.max(daily["max"]).alias("max_value"),
        )
    return (
        _drop_nulls(pixels, "sat_system", "datetime_utc")
        .groupBy(*series_keys, to_utc_date("datetime_utc"))
        .agg(*alias_columns(daily_aggs))
        .groupBy(*series_keys)
        .agg(F.array(*rollup_aggs.values()).alias("summaries"))
        .select(*series_keys, F.inline("summaries"))
        .where(F.col("n_values") > 0)
    )


def aggregate_daily_sensors(pixels: DataFrame) -> DataFrame:
    """Average the panel's satellite sensors for each site and UTC day with a valid retrieval."""
    systems, measures = (sorted(set(values)) for values in zip(*PANEL_SENSORS.values()))
    means = {
        sensor: F.avg(F.when(F.col("sat_system") == system, finite_or_null(measure)))
        for sensor, (system, measure) in PANEL_SENSORS.items()
    }
    return (
        _drop_nulls(pixels, "site", "datetime_utc")
        .where(F.col("sat_system").isin(*systems) & any_of(map(is_finite, measures)))
        .groupBy("site", to_utc_date("datetime_utc").alias("obs_date"))
        .agg(F.count("*").alias("n_pixels"), *alias_columns(means))
    )


def chlorophyll_matchup(pixels: DataFrame, measurements: DataFrame) -> DataFrame:
    """Compare daily mean satellite and station chlorophyll, excluding interpolated station values."""

    def compute_daily_mean(df: DataFrame, column: str, *keys: str) -> DataFrame:
        valid = _drop_nulls(df, *keys, "datetime_utc").where(is_finite(column))
        return valid.groupBy(*keys, to_utc_date("datetime_utc").alias("obs_date")).agg(
            F.avg(column).alias(column)
        )

    station = compute_daily_mean(
        measurements.where(~F.col("is_interpolated")), "chl_ug_per_l", "site"
    )
    satellite = compute_daily_mean(pixels, "conc_chl", "site", "sat_system")
    pair = F.col("chl_ug_per_l"), F.col("conc_chl")
    metrics = {
        "n_days": F.count("*"),
        "bias": bias(*pair),
        "mae": mae(*pair),
        "rmse": rmse(*pair),
    }
    return (
        satellite.join(station, list(SITE_DAY_KEY))
        .groupBy("site", "sat_system")
        .agg(*alias_columns(metrics))
    )


def yearly_percentiles(
    pixels: DataFrame, measure: str, accuracy: int = 1_000
) -> DataFrame:
    """Compute approximate quantiles per site, system and UTC year; rank error is at most ``1 / accuracy``."""
    summaries = (
        _drop_nulls(pixels, "site", "sat_system", "datetime_utc")
        .where(is_finite(measure))
        .groupBy(
            "site", "sat_system", F.year(to_utc_date("datetime_utc")).alias("obs_year")
        )
        .agg(
            F.count("*").alias("samplesize"),
            F.avg(measure).alias("mean_value"),
            F.percentile_approx(measure, list(AREA_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
    )
    quantile_columns = {
        name: F.col("quantiles")[index] for index, name in enumerate(AREA_QUANTILES)
    }
    return summaries.withColumns(quantile_columns).drop("quantiles")


def estimate_archive_coverage(pixels: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate distinct site-days and overpasses with HyperLogLog (0.6% standard error at the default precision)."""

    def estimate_distinct_count(time_column):
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64("site", time_column), precision)
        )

    return (
        _drop_nulls(pixels, "site", "sat_system", "datetime_utc")
        .groupBy("region", "sat_system")
        .agg(
            F.count("*").alias("n_rows"),
            estimate_distinct_count(to_utc_date("datetime_utc")).alias("n_site_days"),
            estimate_distinct_count("datetime_utc").alias("n_overpasses"),
        )
    )
