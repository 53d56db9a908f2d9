"""Ingest raw station and satellite data into typed tables and union the satellite providers."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.errors import DataError
from gapcast.functions.columns import any_of
from gapcast.operators.harmonise import merge_nets, union_providers
from gapcast.operators.subset import (
    PixelRequest,
    require_request_satisfied,
    select_pixels,
)
from gapcast.sources.areas import AREA_FILE_SUFFIX, read_area_files, pivot_area_stats
from gapcast.sources.csv_files import BAD_CELL_COUNT_COLUMN
from gapcast.sources.files import Location
from gapcast.sources.pixels import KEY_MEASURES, read_pixel_files, typed_pixels
from gapcast.sources.sinks import observed, write_report, write_table
from gapcast.sources.stations import (
    STATION_VALUES,
    parse_file_names,
    read_station_files,
    parse_station_measurements,
)


@dataclass(frozen=True)
class StationSettings:
    """Station ingestion settings. Raw inputs, here and below, are CSV folders or Parquet tables of their contents."""

    input_path: str
    output_path: str
    values: tuple[str, ...] = STATION_VALUES


@dataclass(frozen=True)
class PixelSettings:
    input_path: str
    output_path: str


@dataclass(frozen=True)
class AreaSettings:
    input_path: str
    area_sites_path: str
    output_path: str


@dataclass(frozen=True)
class HarmoniseSettings:
    pixels_path: str
    net_rules_path: str
    areas_path: str
    area_sites_path: str
    output_path: str
    request: PixelRequest = field(default_factory=PixelRequest)


def read_delivery(
    spark: SparkSession, path: str, read_files: Callable[[Location], DataFrame]
) -> DataFrame:
    location = Location(spark, path)
    is_parquet = location.name.endswith(".parquet") or location.holds("*.parquet")
    return spark.read.parquet(path) if is_parquet else read_files(location)


def _track_malformed_cells(
    raw_df: DataFrame,
) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Return the DataFrame and a function that reports its malformed CSV cell count once an action has run."""
    if BAD_CELL_COUNT_COLUMN not in raw_df.columns:
        return raw_df, dict
    observed_df, observation = observed(
        raw_df,
        **{BAD_CELL_COUNT_COLUMN: F.coalesce(F.sum(BAD_CELL_COUNT_COLUMN), F.lit(0))},
    )
    return observed_df, lambda: observation.get


def ingest_stations(spark: SparkSession, settings: StationSettings) -> DataFrame:
    """Write all station measurements to one table and quarantine files whose names cannot be fully parsed."""
    output = Location(spark, settings.output_path)
    output.require_empty()
    files = read_delivery(spark, settings.input_path, read_station_files)
    invalid_files = parse_file_names(files).where(F.col("reason").isNotNull())
    write_table(
        invalid_files.select("file_name", "reason", "file_text"), output / "quarantine"
    )
    return write_table(
        parse_station_measurements(files, settings.values), output / "measurements"
    )


def ingest_pixels(spark: SparkSession, settings: PixelSettings) -> DataFrame:
    """Write the typed pixel table and report counts of unparseable timestamps and malformed cells."""
    output = Location(spark, settings.output_path)
    raw_pixels, get_malformed_counts = _track_malformed_cells(
        read_delivery(spark, settings.input_path, read_pixel_files)
    )
    pixels, observation = observed(
        typed_pixels(raw_pixels),
        n_rows=F.count("*"),
        n_unreadable_times=F.count_if(F.col("datetime_utc").isNull()),
    )
    written_df = write_table(pixels, output)
    write_report(output, observation.get | get_malformed_counts())
    return written_df


def ingest_areas(spark: SparkSession, settings: AreaSettings) -> DataFrame:
    """Write area statistics as a wide table. Fail without publishing output if the input has no valid rows."""
    output = Location(spark, settings.output_path)
    output.require_new()
    stats, get_malformed_counts = _track_malformed_cells(
        read_delivery(spark, settings.input_path, read_area_files)
    )
    wide_df, observation = observed(
        pivot_area_stats(stats, spark.read.parquet(settings.area_sites_path)),
        n_rows=F.count("*"),
    )
    with output.drafted() as staging:
        wide_df.write.parquet(staging.path)
        if not observation.get["n_rows"]:
            if stats.where(F.col("file_name").endswith(AREA_FILE_SUFFIX)).isEmpty():
                raise DataError(
                    f"No file in {settings.input_path} ends in {AREA_FILE_SUFFIX!r}"
                )
            raise DataError(
                f"No usable area statistics remain of {settings.input_path}"
            )
        write_report(staging, observation.get | get_malformed_counts())
    return spark.read.schema(wide_df.schema).parquet(output.path)


def harmonise(spark: SparkSession, settings: HarmoniseSettings) -> DataFrame:
    """Write both providers' data to one satellite table and report row counts for each step.

    The request is validated in the same pass over the pixels. If it cannot be satisfied, no output is published.
    """
    output = Location(spark, settings.output_path)
    request = replace(settings.request, columns=("net", *KEY_MEASURES))
    output.require_new()
    pixels = typed_pixels(
        read_delivery(spark, settings.pixels_path, read_pixel_files), keep=["file_name"]
    )
    stats = read_delivery(spark, settings.areas_path, read_area_files)
    areas = pivot_area_stats(stats, spark.read.parquet(settings.area_sites_path))
    selected_pixels, request_observation = observed(
        select_pixels(pixels, request), n_rows=F.count("*"), **request.found_values()
    )
    merged_pixels = merge_nets(
        selected_pixels, spark.read.parquet(settings.net_rules_path), KEY_MEASURES
    )

    is_pixel = F.col("provider") == "pixels"
    has_value = any_of(F.col(name).isNotNull() for name in KEY_MEASURES)
    combined_df, observation = observed(
        union_providers(merged_pixels, areas),
        n_pixels_before_merging=F.sum(F.when(is_pixel, F.col("n_merged")).otherwise(0)),
        n_pixels_after_merging=F.count_if(is_pixel),
        n_area_rows=F.count_if(~is_pixel),
        n_rows_before_dropping=F.count("*"),
        n_rows_after_dropping=F.count_if(has_value),
    )
    output_df = combined_df.where(has_value).drop("n_merged")
    with output.drafted() as staging:
        output_df.write.parquet(staging.path)
        # Spark prunes empty branches from the plan, along with their observations.
        is_empty = not observation.get["n_pixels_after_merging"]
        require_request_satisfied(
            pixels,
            request,
            (
                dict.fromkeys(request.named_values(), ())
                if is_empty
                else request_observation.get
            ),
        )
        write_report(staging, observation.get)
    return spark.read.schema(output_df.schema).parquet(output.path)
