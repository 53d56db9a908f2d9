"""Test panel and prediction reports against hand-calculated expected values."""

import math
from datetime import date

import pytest
from gapcast.operators.evaluation import (
    alignment_report,
    persistence_skill,
    prediction_schema,
    scatter_points,
)
from gapcast.operators.folds import plan_site_folds
from gapcast.operators.panel import deduplicate_site_days, gap_report
from gapcast.plans.scoring import fill_gaps
from tests.builders import (
    INF,
    NAN,
    TWO_TARGET_LAYOUT,
    TINY_LAYOUT,
    TINY_SCHEMA,
    collect_sorted_rows,
    make_step_bundle,
    table,
    make_tiny_panel,
)

PREDICTIONS_SCHEMA = prediction_schema(TINY_LAYOUT.targets)


def test_gap_report_covers_every_year_in_range_including_empty_years(spark):
    schema = "row_id bigint, site string, obs_date date, " + ", ".join(
        f"{name} double" for name in TWO_TARGET_LAYOUT.values
    )
    rows = [
        (1, None, date(2019, 12, 30), 1.0, 1.0),
        (2, None, date(2019, 12, 30), NAN, 1.0),
        (3, None, None),
    ]
    rows += [
        (4, None, date(2021, 1, 2), INF, None),
        (5, None, date(2021, 1, 5), 0.0, -1.0),
    ]
    assert collect_sorted_rows(
        gap_report(
            deduplicate_site_days(table(spark, schema, *rows), TWO_TARGET_LAYOUT),
            TWO_TARGET_LAYOUT,
        )
    ) == [
        (None, 2019, 1, 0, 0, 1, 1),
        (None, 2020, 0, 0, 0, 0, 366),
        (None, 2021, 2, 1, 1, 0, 3),
    ]


def test_folds_are_planned_per_site_from_sample_years(spark):
    years_by_site = {
        None: [2018, 2018, 2020, 2024, 2023],
        "short": [2021, 2022, 2023],
        "early": [2020],
    }
    site_years = [
        (site, year) for site, years in years_by_site.items() for year in years
    ]
    rows = [
        (n, site, date(year, 1, n + 1), None, None, 0.0)
        for n, (site, year) in enumerate(site_years)
    ]
    rows += [
        (20, "short", date(2019, 1, 1), None, None, -1.0),
        (21, "early", date(2023, 1, 1), 1.0, None, 1.0),
    ]
    assert collect_sorted_rows(
        plan_site_folds(
            deduplicate_site_days(table(spark, TINY_SCHEMA, *rows), TINY_LAYOUT),
            TINY_LAYOUT,
        )
    ) == [
        (None, "fold_2018", "ok", 2018, 2020, [2024], 1, 2, 1, 1),
        (None, "fold_2020", "ok", 2020, 2024, [2018], 2, 1, 1, 1),
        (None, "fold_2024", "ok", 2024, 2018, [2020], 1, 1, 2, 1),
        ("early", None, "no_final_year", *[None] * 7),
        ("short", None, "too_few_years", *[None] * 7),
    ]


def test_alignment_requires_each_final_test_row_exactly_once_per_fold(spark):
    rows = [
        ("a", "final_test", 1, -1.0),
        ("a", "final_test", 2, 1.0),
        ("b", "final_test", 1, 1.0),
    ]
    rows += [("a", "test", 9, NAN), ("a", "test", 9, NAN), ("b", "test", 1, 1.0)]
    predictions_df = table(spark, PREDICTIONS_SCHEMA, *((7, *row) for row in rows))
    assert collect_sorted_rows(
        alignment_report(
            predictions_df,
            make_tiny_panel(spark, (1, "s", 0), (2, "s", 1)),
            TINY_LAYOUT.targets,
        )
    ) == [
        (7, "a", "final_test", 2, 0, 0, 0, 0, True),
        (7, "a", "test", 2, 1, 1, 1, 0, False),
        (7, "b", "final_test", 1, 0, 0, 0, 1, False),
        (7, "b", "test", 1, 0, 0, 0, 0, True),
    ]


def test_scatter_axis_limits_cover_dated_points_with_nonzero_range(spark):
    schema = (
        "row_id int, target_name string, actual double, predicted double, obs_date date"
    )
    new_year = date(2021, 1, 1)
    rows = [
        (1, "a", 1.0, 5.0, new_year),
        (2, "a", -2.0, 0.0, date(2021, 2, 1)),
        (3, "a", 99.0, 99.0, None),
    ]
    points_df = scatter_points(
        table(spark, schema, *rows, (4, "b", 3.0, 3.0, new_year)), []
    )
    assert collect_sorted_rows(
        points_df, "row_id", "obs_month", "iso_week", "axis_min", "axis_max"
    ) == [
        (1, 1, 53, -2.0, 5.0),
        (2, 2, 5, -2.0, 5.0),
        (4, 1, 53, 2.0, 4.0),
    ]


def test_persistence_skill_uses_only_rows_with_prior_observation(spark):
    rows = [
        (1, None, 0, 2.0, None, 9.0),
        (2, None, 400, 7.0, None, 6.0),
        (3, None, 401, None, None, 7.0),
    ]
    prediction_rows = [("f", 1, 0.0), ("f", 2, 5.0), ("f", 3, NAN), ("g", 3, 8.0)]
    predictions_df = table(
        spark,
        PREDICTIONS_SCHEMA,
        *((7, fold, "final_test", *rest) for fold, *rest in prediction_rows),
    )
    skill_df = persistence_skill(
        predictions_df,
        deduplicate_site_days(make_tiny_panel(spark, *rows), TINY_LAYOUT),
        ["fold"],
        TINY_LAYOUT,
    )
    assert collect_sorted_rows(skill_df) == [
        ("f", "algae", 1, 1.0, 4.0, 0.75),
        ("g", "algae", 1, 1.0, 0.0, None),
    ]


def test_nowcasts_fill_only_gaps_and_do_not_leak_into_later_features(spark):
    panel_df = make_tiny_panel(
        spark, (1, "a", 0, 6.0), (2, "a", 1), (3, "a", 2, INF), (4, "a", 3)
    )
    assert collect_sorted_rows(
        fill_gaps(panel_df, make_step_bundle("algae_seen_mean_3")),
        "row_id",
        "origin",
        "algae_seen_filled",
    ) == [
        (1, "observed", 6.0),
        (2, "model", 2.0),
        (3, "model", 2.0),
        (4, "model", 1.0),
    ]
