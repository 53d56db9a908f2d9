"""Tests for pixel and station file summaries, using hand-computed expected values."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from gapcast.functions.times import parse_iso_time
from gapcast.operators.satellite import (
    chlorophyll_matchup,
    aggregate_daily_sensors,
    series_overview,
)
from gapcast.operators.subset import PixelRequest, check_requests
from gapcast.sources.stations import (
    fingerprint_files,
    parse_header_names,
    parse_station_measurements,
)
from tests.builders import INF, day, collect_sorted_rows, table

FILES_SCHEMA = "file_name string, file_text string"


@pytest.fixture
def pixels(spark):
    schema = "region string, site string, sat_system string, time string, conc_chl double, tur_865 double"
    rows = [
        ("east", "pond", "S2", "2024-01-01T10:00:00", 2.0),
        ("east", "pond", "S2", "2024-01-02T01:00:00+02:00", 4.0, 1.0),
        ("east", "pond", "S2", "2024-01-03", -3.0),
        ("east", "pond", "S2", "2024-01-04", INF),
        ("east", "pond", "S2", "never", 50.0),
        ("west", "pond", "S3", "2024-01-01", None, 8.0),
        ("west", "mere", None, "2024-01-01", 1.0),
        ("west", None, "S2", "2024-01-01", 6.0),
    ]
    return table(spark, f"{schema}, iop_agelb double", *rows).withColumn(
        "datetime_utc", parse_iso_time("time")
    )


def test_series_overview_uses_only_finite_values_with_valid_timestamps(pixels):
    duration_hours = (F.unix_seconds("last_time") - F.unix_seconds("first_time")) / 3600
    columns = (
        "site",
        "n_values",
        "n_days",
        duration_hours,
        "min_value",
        "mean_value",
        "max_value",
    )
    assert collect_sorted_rows(series_overview(pixels, ["conc_chl"]), *columns) == [
        (None, 1, 1, 0, 6.0, 6.0, 6.0),
        ("pond", 3, 2, 38, -3.0, 1.0, 4.0),
    ]


def test_pixels_are_averaged_by_utc_day_and_system(pixels):
    assert collect_sorted_rows(aggregate_daily_sensors(pixels)) == [
        ("pond", day(0), 3, 3.0, 1.0, None, None, 8.0, None),
        ("pond", day(2), 1, -3.0, None, None, None, None, None),
    ]


def test_matchup_joins_daily_means_to_non_interpolated_station_measurements(
    spark, pixels
):
    measured_csv = "t,chl_ug_per_l\n2024-01-01,1\n2024-01-01 09:00:00,3\n2024-01-03,0\n2024-01-04,5\n2024-01-03,n/a"
    interpolated_csv = "t,chl_ug_per_l\n2024-01-01,99"
    files_df = table(
        spark,
        FILES_SCHEMA,
        ("east_pond_v1.csv", measured_csv),
        ("east_pond_v1_daily.csv", interpolated_csv),
    )
    matchup_df = chlorophyll_matchup(pixels, parse_station_measurements(files_df))
    assert collect_sorted_rows(matchup_df) == [
        ("pond", "S2", 2, -1.0, 2.0, pytest.approx(math.sqrt(5)))
    ]


def test_request_gets_first_matching_status(spark, pixels):
    request_keys = [
        ("sea", "S9"),
        ("sea", "S2"),
        ("mere", "S3"),
        ("pond", "S3"),
        ("pond", "S2"),
    ]
    requests_df = table(
        spark,
        "id int, site string, sat_system string",
        *((i, *key) for i, key in enumerate(request_keys)),
    )
    validated_df = check_requests(
        pixels, requests_df, PixelRequest(regions=("east",), end="2024-01-03")
    )
    assert [row[3:] for row in collect_sorted_rows(validated_df)] == [
        ([], 0, "unknown_system"),
        ([], 0, "unknown_site"),
        (["west"], 0, "outside_regions"),
        (["east", "west"], 0, "system_absent"),
        (["east", "west"], 3, "ok"),
    ]


def test_detects_header_collisions_after_normalization(spark):
    files = [
        ("a.csv", '\r\n"chl, µg/l",chl µg l_, Chl,"""",\n1'),
        ("b.CSV", "x"),
        ("c.csv", "\n"),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            parse_header_names(table(spark, FILES_SCHEMA, *files))
        )
    ] == [
        (1, "chl, µg/l", "chl_µg_l", True),
        (2, "chl µg l_", "chl_µg_l", True),
        (3, " Chl", "Chl", False),
        (4, '"', "", True),
        (5, "", "", True),
    ]


def test_only_byte_identical_files_are_duplicates(spark):
    file_contents = {"b": 'å,"b,c"\n', "a": 'å,"b,c"\n', "c": 'å,"b,c"\r\n', "d": ""}
    actual = collect_sorted_rows(
        fingerprint_files(table(spark, FILES_SCHEMA, *file_contents.items()))
    )
    assert all(
        digest == hashlib.sha256(file_contents[name].encode()).hexdigest()
        for name, digest, *_ in actual
    )
    assert [row[2:] for row in actual] == [
        (9, 2, 2, "a"),
        (9, 2, 2, "a"),
        (10, 2, 1, "c"),
        (0, 0, 1, "d"),
    ]
