"""Reads and parses station CSV files with varying schemas, loaded as rows of ``file_name`` and ``file_text``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.functions.columns import with_pushdown_barrier, first_match
from gapcast.functions.csv_text import header_fields, non_empty_lines, split_fields
from gapcast.functions.names import clean_name_column
from gapcast.functions.numbers import parse_decimal
from gapcast.functions.times import parse_iso_time
from gapcast.layout import TARGETS
from gapcast.operators.skew import join_by_group
from gapcast.session import materialize
from gapcast.sources.files import Location

STATION_VALUES = (*TARGETS, "chl_ug_per_l", "water_temp_c")
_NAME_PARTS = ("region", "site", "file_version", "is_interpolated")


def read_station_files(folder: Location) -> DataFrame:
    """Read each file in ``folder`` as one row, stripping any leading byte order mark."""
    return folder.spark.read.load(folder.path, format="binaryFile").select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.regexp_replace(F.col("content").cast("string"), "\\A\ufeff", "").alias(
            "file_text"
        ),
    )


def parse_file_names(files: DataFrame) -> DataFrame:
    """Filter to CSV files and parse ``region[_site]_version[_daily].csv``, setting ``reason`` for invalid names."""
    parts = F.split(F.regexp_replace("file_name", r"\.csv\z", ""), "_")
    n_parts = F.size(parts)
    rejection_rules = {
        "too_few_name_parts": n_parts < 2,
        "too_many_name_parts": n_parts > 4,
        "fourth_name_part_is_not_daily": F.get(parts, 3) != "daily",
    }
    return files.where(F.col("file_name").endswith(".csv")).withColumns(
        {
            "region": F.get(parts, 0),
            "site": F.when(n_parts > 2, F.get(parts, 1)),
            "file_version": F.coalesce(F.get(parts, 2), F.get(parts, 1)),
            "is_interpolated": n_parts == 4,
            "reason": first_match(rejection_rules),
        }
    )


def parse_station_measurements(
    files: DataFrame, measures: Sequence[str] = STATION_VALUES
) -> DataFrame:
    """Parse files with valid names into one row per data line, using each file's own header.

    Column positions are resolved once per file, and no shuffle is needed.
    """
    file_columns = ["file_name", *_NAME_PARTS]
    value_headers = F.slice("header", 2, F.size("header"))
    positions = [
        F.nullif(F.array_position(value_headers, name), F.lit(0)).cast("int")
        for name in measures
    ]
    files_with_positions = (
        parse_file_names(files)
        .where(F.col("reason").isNull())
        .withColumn("header", with_pushdown_barrier(header_fields("file_text")))
        .where(F.col("header").isNotNull())
        .withColumn("positions", F.array(*positions))
    )
    lines = (
        files_with_positions.select(
            *file_columns,
            "positions",
            F.posexplode(non_empty_lines("file_text")).alias("line_no", "line"),
        )
        .where(F.col("line_no") > 0)
        .withColumn("fields", with_pushdown_barrier(split_fields("line")))
    )
    return lines.select(
        "file_name",
        "line_no",
        *_NAME_PARTS,
        with_pushdown_barrier(parse_iso_time(F.get("fields", 0))).alias("datetime_utc"),
        *(
            parse_decimal(F.get("fields", F.get("positions", i))).alias(name)
            for i, name in enumerate(measures)
        ),
    )


def parse_header_names(files: DataFrame) -> DataFrame:
    """Return each CSV header field, its normalized name, and whether that name collides within the file."""
    headers = (
        files.where(F.col("file_name").endswith(".csv"))
        .select(
            "file_name", with_pushdown_barrier(header_fields("file_text")).alias("raw")
        )
        .withColumn("clean", F.transform("raw", clean_name_column))
    )
    fields = headers.select(
        "file_name", "clean", F.posexplode("raw").alias("position", "raw_name")
    )
    normalized_name = F.get("clean", F.col("position"))
    return fields.select(
        "file_name",
        (F.col("position") + 1).alias("column_no"),
        "raw_name",
        normalized_name.alias("clean_name"),
        (F.size("clean") - F.size(F.array_remove("clean", normalized_name)) > 1).alias(
            "collides"
        ),
    )


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Compute each file's hash, size and column count, and identify duplicates without shuffling file contents."""
    fingerprints = files.select(
        "file_name",
        F.sha2("file_text", 256).alias("content_hash"),
        F.octet_length("file_text").cast("long").alias("n_bytes"),
        F.coalesce(F.array_size(header_fields("file_text")), F.lit(0)).alias(
            "n_columns"
        ),
    ).transform(materialize)
    duplicate_stats = fingerprints.groupBy("content_hash").agg(
        F.count("*").alias("n_copies"), F.min("file_name").alias("first_copy")
    )
    return join_by_group(fingerprints, duplicate_stats, ["content_hash"])
