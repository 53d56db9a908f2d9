import hashlib
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gapcast.errors import DataError
from gapcast.plans import ingest
from gapcast.plans.assemble import AssembleSettings, assemble_panel
from gapcast.sources.csv_files import write_csv
from gapcast.sources.panel import read_panel
from gapcast.sources.pixels import read_pixel_files
from gapcast.sources.tables import table_path
from gapcast.sources.task_files import content_hash
from tests.builders import (
    INF,
    NAN,
    TINY_LAYOUT,
    day,
    collect_sorted_rows,
    table,
    make_tiny_panel,
)

AREA_HEADER = "source_system,param,region_type,region_id,stat_date,flag,median_value\n"


def write_input_files(folder, files: dict[str, str]):
    """Write synthetic input files, which may be deliberately malformed, and return their folder."""
    Path(folder.path).mkdir(parents=True)
    for name, text in files.items():
        Path(folder.path, name).write_bytes(text.encode())
    return folder


def test_csv_and_parquet_return_same_rows(spark, folder):
    panel = make_tiny_panel(
        spark, (1, ' a,"b"\nå\\ ', 0, INF, -INF, 1e-7), (2, "", None, NAN)
    )
    panel.write.parquet((folder / "parquet").path)
    write_csv(
        panel.select(F.lit(0).alias("Unnamed: 0"), *reversed(panel.columns)),
        folder / "csv",
    )
    for file_format in ("csv", "parquet"):
        actual_df = read_panel(
            folder / file_format, TINY_LAYOUT, multi_line=True, blank_as_null=True
        )
        assert sorted(actual_df.dtypes) == sorted(panel.dtypes)
        assert collect_sorted_rows(actual_df, *panel.columns) == [
            (1, ' a,"b"\nå\\ ', day(0), INF, -INF, 1e-7),
            (2, *[None] * 5),
        ]


def test_read_panel_supports_custom_key_columns_and_generates_row_ids(folder):
    text = ",time,station,algae seen,warmth,depth\n0,2024-01-01 12:00:00,x,1.5,inf,3\n1,2024-01-02 12:00:00,x,,nan,\n"
    panel = read_panel(
        write_input_files(folder, {"one.csv": text, "notes.txt": "?"}),
        TINY_LAYOUT,
        "time",
        "station",
    )
    actual = collect_sorted_rows(panel, "site", "obs_date", "algae_seen", "warmth")
    assert actual == [("x", day(0), 1.5, INF), ("x", day(1), None, None)]
    assert panel.select("row_id").distinct().count() == 2

    duplicates_dir = write_input_files(
        folder / "again", {"one.csv": text.replace("01-02", "01-01")}
    )
    with pytest.raises(DataError, match="'x', '2024-01-01'"):
        read_panel(duplicates_dir / "one.csv", TINY_LAYOUT, "time", "station")


@pytest.mark.parametrize(
    ("files", "name", "error", "message"),
    [
        ({}, "absent", FileNotFoundError, "No such dataset"),
        ({"panel.txt": ""}, "panel.txt", DataError, "neither"),
        ({}, "", DataError, "holds none"),
        ({"a.csv": "", "b.parquet": ""}, "", DataError, "exactly one format"),
        ({"a.csv": "site,algae_seen\n"}, "", DataError, r"\['obs_date', 'warmth'\]"),
    ],
)
def test_read_panel_rejects_invalid_input(folder, files, name, error, message):
    with pytest.raises(error, match=message):
        read_panel(write_input_files(folder, files) / name, TINY_LAYOUT)


def test_ingest_stations_reads_folder_and_quarantines_misnamed_files(spark, folder):
    files = {
        "east_big lake_v1.csv": "\ufefft,chl_ug_per_l\n2024-01-01,2\n",
        "export.csv": "t\n",
        "readme.txt": "",
    }
    settings = ingest.StationSettings(
        write_input_files(folder / "in", files).path, (folder / "out").path
    )
    assert collect_sorted_rows(
        ingest.ingest_stations(spark, settings), "site", "chl_ug_per_l"
    ) == [("big lake", 2.0)]
    quarantined = spark.read.parquet((folder / "out/quarantine").path)
    assert collect_sorted_rows(quarantined, "file_name", "reason") == [
        ("export.csv", "too_few_name_parts")
    ]


def test_ingest_pixels_supports_files_with_different_schemas(spark, folder):
    files = {
        "far east+_1_pixels.csv": "conc_chl,site,sat_system,pixel_time,remark\n1.5,pond,S2,2024-01-01,x\n"
        "NaN,pond,S2,n/a,y\n",
        "west_1_pixels.csv": "pixel_time,sat_system,site,tur_865\n2024-01-02,S3,mere,4\n",
        "west_1_other.csv": "unrelated\n1\n",
    }
    settings = ingest.PixelSettings(
        write_input_files(folder / "in", files).path, (folder / "out").path
    )
    pixels = ingest.ingest_pixels(spark, settings)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            pixels, "pixel_id", "region", "site", "conc_chl", "tur_865"
        )
    ] == [
        ("far east+", "pond", 1.5, None),
        ("far east+", "pond", None, None),
        ("west", "mere", None, 4.0),
    ]
    assert (folder / "out/_report.json").read_record() == {
        "n_rows": 3,
        "n_unreadable_times": 1,
        "n_bad_cells": 0,
    }


def test_ingest_pixels_parses_leniently_and_counts_malformed_cells(spark, folder):
    cells = ["n/a,3.0", " 2.5 ,4", "<0.1,3.5", "1,2,overhang", "7"]
    text = "\ufeffpixel_time,site,system,conc_chl,immersed_cyanobacteria_class\r\n"
    text += "".join(f"2024-01-01,pond,S2,{line}\r\n" for line in cells)
    input_dir = write_input_files(
        folder / "in", {"east_pixels.csv": text, "empty_pixels.csv": ""}
    )
    pixels = ingest.ingest_pixels(
        spark, ingest.PixelSettings(input_dir.path, (folder / "out").path)
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            pixels, "pixel_id", "conc_chl", "immersed_cyanobacteria_class"
        )
    ]
    assert actual == [(None, 3), (2.5, 4), (None, None), (1.0, 2), (7.0, None)]
    assert (folder / "out/_report.json").read_record()["n_bad_cells"] == 3


def test_read_panel_accepts_null_markers_but_rejects_malformed_numbers(folder):
    text = "row_id,site,obs_date,algae_seen,warmth\n3.0,x,2024-01-01,n/a,warm\n"
    panel = read_panel(write_input_files(folder, {"one.csv": text}), TINY_LAYOUT)
    assert collect_sorted_rows(panel, "row_id", "algae_seen") == [(3, None)]
    with pytest.raises(
        PySparkException, match="warmth holds a cell that is no double: warm"
    ):
        panel.collect()


@pytest.mark.parametrize(
    ("lengths", "split"),
    [((3, 90, 20), "128m"), ((90, 3, 20), "128m"), ((40, 90, 3), "700")],
)
def test_pixel_ids_follow_file_name_order_regardless_of_file_and_split_size(
    configure, folder, lengths, split
):
    configure({"spark.sql.files.maxPartitionBytes": split})
    names = [f"east_{letter}_pixels.csv" for letter in "abc"]
    lines = [
        "".join(f"2024-01-01,pond,S2,{number}\n" for number in range(length))
        for length in lengths
    ]
    write_input_files(
        folder,
        {
            name: f"pixel_time,site,sat_system,conc_chl\n{text}"
            for name, text in zip(names, lines)
        },
    )
    actual = collect_sorted_rows(
        read_pixel_files(folder), "pixel_id", "file_name", "conc_chl"
    )
    assert [row[1:] for row in actual] == [
        (name, n) for name, length in zip(names, lengths) for n in range(length)
    ]
    assert len({row[0] for row in actual}) == sum(lengths)


def ingest_area_files(spark, data_dir, folder, files):
    paths = (
        write_input_files(folder / "in", files).path,
        table_path(data_dir, "area_sites"),
        (folder / "out").path,
    )
    return ingest.ingest_areas(spark, ingest.AreaSettings(*paths))


@pytest.mark.parametrize(
    "header",
    [AREA_HEADER, "SourceSystem,Parameter,RegionType,RegionID,Date,flag,median\n"],
)
def test_ingest_areas_reads_folder(spark, data_dir, folder, header):
    lines = "EO_HR_WQ_LC8,chla,BAY,1,2024-01-01,ok,1\nEO_HR_WQ_LC8,chla,BAY,1,2024-01-01,ok,4\n"
    wide_df = ingest_area_files(
        spark, data_dir, folder, {"east_[1]_stats.csv": header + lines}
    )
    assert collect_sorted_rows(
        wide_df, "region", "sat_system", "site", "chla", "turb"
    ) == [("east", "LC8", None, 2.5, None)]
    assert wide_df.toArrow()["datetime_utc"][0].as_py().date() == date(2024, 1, 1)


@pytest.mark.parametrize(
    ("files", "error", "message"),
    [
        ({"east.csv": AREA_HEADER}, FileNotFoundError, "No file"),
        (
            {"east_stats.csv": "param,flag,stat_date,region_id,region_type\n"},
            DataError,
            "source_system.*median_value",
        ),
        (
            {"east_stats.csv": AREA_HEADER + "X,chla,BAY,1,2024-01-01,uncertain,1\n"},
            DataError,
            "No usable",
        ),
    ],
)
def test_ingest_areas_rejects_invalid_input_and_leaves_no_output(
    spark, data_dir, folder, files, error, message
):
    with pytest.raises(error, match=message):
        ingest_area_files(spark, data_dir, folder, files)
    assert folder.names(hidden=True) == ["in"]


def test_assemble_panel_combines_station_pixel_and_area_files(spark, folder):
    lines = (
        "t,diatoms_ug_per_l\n2024-01-01,1\n2024-01-01T23:00:00Z,-3\n2024-01-02,n/a\n"
    )
    stations = write_input_files(
        folder / "stations", {"east_pond_v1.csv": lines, "east_v1.csv": lines}
    )
    lines = "pixel_time,site,sat_system,conc_chl\n2024-01-02T01:00:00+02:00,pond,S3,5\n2024-01-05,pond,L8,1\n"
    pixels = write_input_files(folder / "pixels", {"east_pixels.csv": lines})
    lines = "X,sst,BAY,1,2024-01-03,ok,7\nX,sst,BAY,2,2024-01-03,ok,1\nX,chla,BAY,1,2024-01-03,ok,1\n"
    areas = write_input_files(folder / "areas", {"east_stats.csv": AREA_HEADER + lines})
    table(spark, "region_id string, site string", ("1", "pond")).write.parquet(
        f"{folder}/sites"
    )

    settings = AssembleSettings(
        stations.path, pixels.path, areas.path, f"{folder}/sites", f"{folder}/out"
    )
    actual = collect_sorted_rows(
        assemble_panel(spark, settings),
        "obs_date",
        "lstm_lswt_c",
        "s3_chl_ug_per_l",
        "diatoms_ug_per_l",
    )
    assert actual == [(day(0), None, 5.0, -1.0), (day(2), 7.0, None, None)]
    report = (folder / "out/_report.json").read_record()
    sources = ("area_rows", "pixels", "station_rows")
    assert [
        (report[f"n_{name}_used"], report[f"n_{name}_skipped"]) for name in sources
    ] == [(1, 2), (1, 1), (2, 4)]


def test_assemble_panel_returns_no_rows_for_empty_inputs(spark, data_dir, folder):
    names = ("insitu_files", "pixel_extracts", "area_stats", "area_sites")
    for name in names:
        spark.read.parquet(table_path(data_dir, name)).limit(0).write.parquet(
            table_path(folder.path, name)
        )
    settings = AssembleSettings(
        *(table_path(folder.path, name) for name in names), f"{folder}/out"
    )
    assert assemble_panel(spark, settings).collect() == []


def test_content_hash_is_independent_of_file_names_and_read_method(folder):
    first = write_input_files(folder / "first", {"a.csv": "one", "b.csv": "three"})
    second = write_input_files(folder / "second", {"z.csv": "one", "y.csv": "three"})
    assert content_hash(first / "a.csv") == hashlib.sha256(b"one").hexdigest()
    assert (
        content_hash(first)
        == content_hash(second, largest_value_bytes=4)
        != content_hash(first / "b.csv")
    )
