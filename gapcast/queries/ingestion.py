"""Queries on the raw source data: station files, pixel extracts and area statistics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gapcast.operators import satellite
from gapcast.operators.harmonise import merge_nets
from gapcast.operators.subset import PixelRequest, check_requests, subset_pixels
from gapcast.plans import ingest
from gapcast.plans.assemble import AssembleSettings, assemble_panel
from gapcast.session import new_work_folder
from gapcast.sources.pixels import KEY_MEASURES, MEASURES, typed_pixels
from gapcast.sources.stations import (
    fingerprint_files,
    parse_header_names,
    parse_station_measurements,
)
from gapcast.sources.tables import load_table, table_path

STUDY_PERIOD = PixelRequest(systems=("S2", "S3"), start="2015-01-01", end="2025-01-01")
STUDY_AREA = replace(STUDY_PERIOD, regions=("ovrenmark", "teskmoor"))


def _pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_pixels(load_table(spark, data_dir, "pixel_extracts"))


def ingest_insitu_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all station measurements into one table, parsing region, site and version from the file names."""
    output_path = new_work_folder(spark, "stations").path
    return ingest.ingest_stations(
        spark, ingest.StationSettings(table_path(data_dir, "insitu_files"), output_path)
    )


def ingest_pixel_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pixel extracts into a typed table with region and UTC overpass time."""
    output_path = new_work_folder(spark, "pixels").path
    return ingest.ingest_pixels(
        spark, ingest.PixelSettings(table_path(data_dir, "pixel_extracts"), output_path)
    )


def ingest_area_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest area statistics, pivoting to one column per parameter and resolving system and site names."""
    input_paths = (table_path(data_dir, name) for name in ("area_stats", "area_sites"))
    return ingest.ingest_areas(
        spark, ingest.AreaSettings(*input_paths, new_work_folder(spark, "areas").path)
    )


def harmonise_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both providers into one satellite table, resolving algorithm conflicts and dropping empty rows."""
    input_paths = (
        table_path(data_dir, name)
        for name in ("pixel_extracts", "net_rules", "area_stats", "area_sites")
    )
    settings = ingest.HarmoniseSettings(
        *input_paths, new_work_folder(spark, "harmonised").path, STUDY_PERIOD
    )
    return ingest.harmonise(spark, settings)


def assemble_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily panel of satellite readings and measured targets directly from the three raw sources."""
    input_paths = (
        table_path(data_dir, name)
        for name in ("insitu_files", "pixel_extracts", "area_stats", "area_sites")
    )
    return assemble_panel(
        spark, AssembleSettings(*input_paths, new_work_folder(spark, "panel").path)
    )


def subset_pixel_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter pixels to the study area and period, failing if a requested region or system has no pixels."""
    pixels = typed_pixels(
        load_table(spark, data_dir, "pixel_extracts"), keep=["file_name"]
    )
    return subset_pixels(pixels, replace(STUDY_AREA, columns=(*MEASURES, "net")))


def check_subset_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each net rule's site and system have pixels in the study area and period."""
    requests = load_table(spark, data_dir, "net_rules").select(
        "rule_id", "site", "sat_system"
    )
    return check_requests(_pixels(spark, data_dir), requests, STUDY_AREA)


def resolve_nets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pixels from all files and apply the net rules to merge overpasses processed by multiple algorithms."""
    pixels = typed_pixels(
        load_table(spark, data_dir, "pixel_extracts"), ending=""
    ).drop("region")
    merged_df = merge_nets(pixels, load_table(spark, data_dir, "net_rules"))
    return merged_df.select(
        "pixel_id", "site", "sat_system", "datetime_utc", "net", "n_merged", *MEASURES
    )


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitise all station file headers into valid feature names and flag collisions."""
    return parse_header_names(load_table(spark, data_dir, "insitu_files"))


def raw_file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station file's content hash, size and column count, and identify duplicate files."""
    return fingerprint_files(load_table(spark, data_dir, "insitu_files"))


def site_series_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the coverage and range of key measures per site and satellite system."""
    return satellite.series_overview(_pixels(spark, data_dir), KEY_MEASURES)


def satellite_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average pixels per site and day to produce the panel's satellite sensor columns."""
    return satellite.aggregate_daily_sensors(_pixels(spark, data_dir))


def insitu_satellite_matchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare satellite chlorophyll with same-day station measurements per site and system."""
    measurements = parse_station_measurements(
        load_table(spark, data_dir, "insitu_files"), ["chl_ug_per_l"]
    )
    return satellite.chlorophyll_matchup(_pixels(spark, data_dir), measurements)


def approx_pixel_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of pixel chlorophyll per site, system and year."""
    return satellite.yearly_percentiles(_pixels(spark, data_dir), "conc_chl")


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct site-day and overpass counts in the pixel archive per region and system."""
    return satellite.estimate_archive_coverage(_pixels(spark, data_dir))
