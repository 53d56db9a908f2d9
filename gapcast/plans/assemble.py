"""Combine station files and data from both satellite providers into the daily panel used for feature engineering."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.errors import require_columns
from gapcast.functions.columns import any_of, with_pushdown_barrier, alias_columns
from gapcast.functions.numbers import finite_or_null
from gapcast.functions.times import parse_iso_time, to_utc_date
from gapcast.layout import SITE_DAY_KEY, TARGETS
from gapcast.operators.satellite import PANEL_SENSORS
from gapcast.operators.skew import join_by_group
from gapcast.plans.ingest import read_delivery
from gapcast.sources.areas import AREA_FILE_SUFFIX, read_area_files
from gapcast.sources.files import Location
from gapcast.sources.pixels import PIXEL_FILE_ENDING, read_pixel_files, typed_pixels
from gapcast.sources.sinks import observed, write_report, write_table
from gapcast.sources.stations import read_station_files, parse_station_measurements

WATER_TEMPERATURE = "lstm_lswt_c"


@dataclass(frozen=True)
class AssembleSettings:
    stations_path: str
    pixels_path: str
    areas_path: str
    area_sites_path: str
    output_path: str


def assemble_panel(spark: SparkSession, settings: AssembleSettings) -> DataFrame:
    """Write each site's daily means of sensors and measured targets, and report used and skipped rows per source.

    The sources are unioned and aggregated together, so there is a single shuffle of partially aggregated rows.
    """
    output = Location(spark, settings.output_path)
    sources = {
        "area_rows": _read_temperatures(spark, settings),
        "pixels": _read_retrievals(spark, settings),
        "station_rows": _read_measurements(spark, settings),
    }
    tagged_sources = (
        df.withColumn("source", F.lit(name)) for name, df in sources.items()
    )
    df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_sources
    )
    means = {
        name: F.avg(name)
        for name in df.columns
        if name not in (*SITE_DAY_KEY, "source")
    }
    site_days = df.groupBy(*SITE_DAY_KEY).agg(
        *alias_columns(
            means | {name: F.count_if(F.col("source") == name) for name in sources}
        )
    )

    is_valid = F.isnotnull("obs_date")
    counts = {
        f"n_{name}_{outcome}": F.coalesce(
            F.sum(F.when(condition, F.col(name))), F.lit(0)
        )
        for name in sources
        for outcome, condition in (("used", is_valid), ("skipped", ~is_valid))
    }
    site_days, metrics = observed(site_days, **counts)
    panel = write_table(site_days.where(is_valid).drop(*sources), output)
    write_report(output, metrics.get)
    return panel


def _key_by_site_day(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Key rows by site and UTC date.

    Rows with a null site, a null timestamp or all-null ``values`` get a null key so they can be counted as skipped.
    """
    keyed = df.select(
        "site", to_utc_date("datetime_utc").alias("obs_date"), *alias_columns(values)
    )
    is_valid = (
        F.isnotnull("site") & F.isnotnull("obs_date") & any_of(map(F.isnotnull, values))
    )
    return keyed.withColumns(
        {name: F.when(is_valid, F.col(name)) for name in SITE_DAY_KEY}
    )


def _read_temperatures(spark: SparkSession, settings: AssembleSettings) -> DataFrame:
    stats = read_delivery(spark, settings.areas_path, read_area_files)
    sites = spark.read.parquet(settings.area_sites_path)
    required = ("file_name", "region_id", "stat_date", "flag", "param", "median_value")
    require_columns(stats.columns, required, "the area statistics")
    require_columns(sites.columns, ("region_id", "site"), "the sites of the areas")
    site_stats = join_by_group(
        stats.select(*required),
        sites.select("region_id", "site"),
        ["region_id"],
        "left",
    )
    is_valid_sst = (
        F.col("file_name").endswith(AREA_FILE_SUFFIX)
        & (F.col("param") == "sst")
        & (F.col("flag") == "ok")
    )
    timestamped = site_stats.withColumn(
        "datetime_utc",
        with_pushdown_barrier(F.when(is_valid_sst, parse_iso_time("stat_date"))),
    )
    return _key_by_site_day(
        timestamped, {WATER_TEMPERATURE: finite_or_null("median_value")}
    )


def _read_retrievals(spark: SparkSession, settings: AssembleSettings) -> DataFrame:
    pixels = typed_pixels(
        read_delivery(spark, settings.pixels_path, read_pixel_files), "", ["file_name"]
    )
    system = F.when(F.col("file_name").endswith(PIXEL_FILE_ENDING), F.col("sat_system"))
    values = {
        sensor: F.when(system == sensor_system, finite_or_null(measure))
        for sensor, (sensor_system, measure) in PANEL_SENSORS.items()
    }
    return _key_by_site_day(pixels, values)


def _read_measurements(spark: SparkSession, settings: AssembleSettings) -> DataFrame:
    files = read_delivery(spark, settings.stations_path, read_station_files)
    require_columns(files.columns, ("file_name", "file_text"), "the station files")
    return _key_by_site_day(
        parse_station_measurements(files, TARGETS),
        {target: F.col(target) for target in TARGETS},
    )
