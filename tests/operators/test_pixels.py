import pytest

from gapcast.errors import DataError
from gapcast.functions.times import parse_iso_time
from gapcast.operators.harmonise import merge_nets
from gapcast.operators.subset import PixelRequest, subset_pixels
from gapcast.plans import ingest
from gapcast.queries import ingestion
from gapcast.sources.tables import table_path
from tests.builders import get_executed_plan, collect_sorted_rows, table

PIXELS_SCHEMA = "pixel_id int, region string, site string, sat_system string, time string, net string, chl double, tur double"
RULES_SCHEMA = (
    "rule_id int, site string, sat_system string, default_net string, "
    "param_nets array<struct<column_name: string, net: string>>"
)


@pytest.fixture
def pixels(spark):
    rows = [
        (1, "east", "pond", "S2", "2020-01-01", "x", 1.0, 10.0),
        (2, "east", "pond", "S2", "2020-01-01", "y", 2.0, 20.0),
        (3, "east", "pond", "S2", "2020-01-01", "y", 3.0, 30.0),
        (4, "east", "pond", "S2", "2020-01-02", "z", 4.0, 40.0),
        (5, "east", "pond", "S2", "2020-01-03", "y", 5.0, 50.0),
        (6, "east", "pond", "S2", "2020-01-03", None, 6.0, 60.0),
        (7, "west", "mere", "S3", "2020-01-01", "x", 7.0, 70.0),
        (8, "west", "mere", "S3", "2020-01-01", "y", 8.0, 80.0),
        (9, "west", None, "S3", "2020-01-01", "y", 9.0, 90.0),
    ]
    return (
        table(spark, PIXELS_SCHEMA, *rows)
        .withColumn("datetime_utc", parse_iso_time("time"))
        .drop("time")
    )


def test_merge_nets_selects_net_per_measure_using_latest_rule(spark, pixels):
    param_nets = [{"column_name": "chl", "net": "y"}]
    rules_df = table(
        spark,
        RULES_SCHEMA,
        (1, "pond", "S2", "z", []),
        (2, "pond", "S2", "x", param_nets),
    )
    assert collect_sorted_rows(
        merge_nets(pixels, rules_df, ["chl", "tur"]),
        "pixel_id",
        "net",
        "n_merged",
        "chl",
        "tur",
    ) == [
        (1, "x", 3, 3.0, 10.0),
        (4, "z", 1, 4.0, 40.0),
        (5, "y", 2, 5.0, None),
        (7, "x", 1, 7.0, 70.0),
        (8, "y", 1, 8.0, 80.0),
        (9, "y", 1, 9.0, 90.0),
    ]


def test_request_without_filters_keeps_all_rows_and_deduplicates_columns(pixels):
    subset_df = subset_pixels(
        pixels, PixelRequest(columns=("tur", "site", "absent", "tur"))
    )
    assert (subset_df.count(), subset_df.columns) == (
        9,
        ["pixel_id", "site", "region", "sat_system", "datetime_utc", "tur"],
    )


def test_time_range_bounds_are_inclusive(pixels):
    request = PixelRequest(
        sites=("pond",), start="2020-01-02", end="2020-01-03T02:00:00+02:00"
    )
    assert collect_sorted_rows(subset_pixels(pixels, request), "pixel_id") == [
        (4,),
        (5,),
        (6,),
    ]


def test_invalid_request_reports_all_validation_errors(pixels):
    request = PixelRequest(
        regions=("east", "north"),
        sites=("pond", "mere", "sea"),
        systems=("S2", "S3", "S9"),
    )
    with pytest.raises(DataError) as exc_info:
        subset_pixels(pixels, request)
    assert str(exc_info.value).split("; ")[1:] == [
        "unknown regions: ['north']",
        "unknown systems: ['S9']",
        "unknown sites: ['sea']",
        "sites outside the regions: ['mere']",
        "systems absent from the selection: ['S3']",
    ]


def test_resolve_nets_scans_pixels_once(spark, data_dir):
    assert (
        get_executed_plan(ingestion.resolve_nets(spark, data_dir)).count(
            "FileScan parquet [pixel_id"
        )
        == 1
    )


def test_region_filter_is_pushed_down_to_scan(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    assert "StringStartsWith(file_name,teskmoor_)" in get_executed_plan(
        ingestion.subset_pixel_extracts(spark, data_dir)
    )


def harmonise(spark, data_dir, folder, request):
    table_paths = (
        table_path(data_dir, name)
        for name in ("pixel_extracts", "net_rules", "area_stats", "area_sites")
    )
    return ingest.harmonise(
        spark, ingest.HarmoniseSettings(*table_paths, (folder / "out").path, request)
    )


def test_harmonise_reads_each_pixel_once(spark, data_dir, folder, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_typed_pixels = ingest.typed_pixels

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        ingest,
        "typed_pixels",
        lambda raw_df, **kwargs: original_typed_pixels(
            raw_df.mapInArrow(count_rows, raw_df.schema), **kwargs
        ),
    )
    harmonise(spark, data_dir, folder, ingestion.STUDY_PERIOD)
    assert (
        rows_read.value
        == spark.read.parquet(table_path(data_dir, "pixel_extracts")).count()
    )


@pytest.mark.parametrize("systems", [("S2", "S9"), ("S9",)])
def test_harmonise_leaves_no_output_for_invalid_request(
    spark, data_dir, folder, systems
):
    with pytest.raises(DataError, match="unknown systems"):
        harmonise(spark, data_dir, folder, PixelRequest(systems=systems))
    assert folder.names(hidden=True) == []
