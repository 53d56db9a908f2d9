import csv
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gapcast.errors import DataError
from gapcast.functions.csv_text import header_fields
from gapcast.functions.draws import uniform
from gapcast.functions.names import (
    normalize_column_names,
    clean_name,
    clean_name_column,
    display_name,
    fold_number,
)
from gapcast.functions.numbers import floor_at_zero, is_concentration, parse_decimal
from gapcast.functions.times import calendar_parts, parse_iso_time, to_utc_date
from tests.builders import INF, NAN, collect_sorted_rows, table


def evaluate_expression(spark, build_expr, values, data_type="string") -> list:
    df = table(spark, f"value {data_type}", *((value,) for value in values))
    return df.select(build_expr(F.col("value"))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_equivalent_iso_formats_parse_to_same_timestamp(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    inputs = [
        "2024-03-01",
        "2024-03-01 00:00:00",
        "2024-03-01T00:00:00.000Z",
        "2024-02-29T18:30:00-05:30",
    ]
    assert (
        evaluate_expression(spark, parse_iso_time, inputs)
        == [datetime(2024, 3, 1, tzinfo=UTC)] * 4
    )


def test_parse_iso_time_returns_null_for_invalid_input(spark):
    inputs = [
        None,
        "",
        "NaT",
        "2023-02-29",
        "2024-03",
        "2024-03-01Z",
        "2024-03-01 00:00:00.1234567",
        "today",
    ]
    assert evaluate_expression(spark, parse_iso_time, inputs) == [None] * len(inputs)


def test_dates_are_extracted_in_utc(spark):
    inputs = ["2024-01-01T01:00:00+02:00", "1969-12-31 23:59:59.5"]
    dates = evaluate_expression(
        spark, lambda column: to_utc_date(parse_iso_time(column)), inputs
    )
    assert dates == [date(2023, 12, 31), date(1969, 12, 31)]


def test_week_numbers_follow_iso_8601(spark):
    dates = [date(2021, 1, 1), date(2024, 1, 3), date(2024, 2, 4), date(2024, 12, 30)]
    assert evaluate_expression(
        spark, lambda column: calendar_parts(column)["iso_week"], dates, "date"
    ) == [53, 1, 5, 1]


def test_parse_decimal_accepts_only_finite_decimals(spark):
    inputs = [" 1.5 ", "-2e3", ".5", "1d", "0x1p3", "NaN", "1e999", "<0.1", ""]
    assert evaluate_expression(spark, parse_decimal, inputs) == [
        1.5,
        -2000.0,
        0.5,
        *[None] * 6,
    ]


def test_numeric_checks_handle_nulls(spark):
    values = [0.0, -1.0, None, NAN, INF]
    assert evaluate_expression(spark, is_concentration, values, "double") == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate_expression(spark, floor_at_zero, values[:3], "double") == [
        0.0,
        0.0,
        None,
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    lines=st.lists(st.text('a", ', min_size=1, max_size=12), min_size=100, max_size=200)
)
def test_header_fields_matches_csv_reader(spark, lines):
    assert evaluate_expression(spark, header_fields, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_long_quoted_field_is_not_truncated(spark):
    assert evaluate_expression(
        spark, header_fields, ['"' + 'a""' * 50_000 + '",b']
    ) == [['a"' * 50_000, "b"]]


def test_name_cleaning_matches_in_python_and_spark(spark):
    names = ["sensor-1", " Färg (mg Pt/l) ", "a__b", "_x_", "%%", "m²", "a_-_b"]
    expected = ["sensor_1", "Färg_mg_Pt_l", "a__b", "x", "", "m²", "a___b"]
    assert (
        list(map(clean_name, names))
        == evaluate_expression(spark, clean_name_column, names)
        == expected
    )


def test_name_collision_error_lists_conflicting_columns():
    with pytest.raises(DataError, match=r"\['a-b', 'a_b'\]"):
        normalize_column_names(["a-b", "c", "a_b"])


def test_fold_numbers_and_display_names(spark):
    assert evaluate_expression(
        spark, fold_number, ["fold_2021", "fold_x", "7", "fold_1234567890"]
    ) == [2021, None, None, None]
    assert evaluate_expression(spark, display_name, ["blue_green_ug_per_l"]) == [
        "Blue Green"
    ]


def test_uniform_depends_on_seed_and_key_but_not_on_partitioning(spark):
    def collect_samples(df, seed):
        return collect_sorted_rows(df, "id", uniform(seed, "test", "id"))

    ids_df = spark.range(200)
    assert (
        collect_samples(ids_df, 1)
        == collect_samples(ids_df.repartition(5), 1)
        != collect_samples(ids_df, 2)
    )
