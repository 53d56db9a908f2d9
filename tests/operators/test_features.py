import numpy as np
import pytest

from gapcast.errors import DataError, SettingsError
from gapcast.operators.features import (
    ROLLING_STATISTICS,
    FeatureSelection,
    RollingSettings,
    lookback_days,
    with_features,
)
from gapcast.operators.panel import (
    deduplicate_site_days,
    densify,
    is_gap,
    get_rejected_rows,
    require_valid_targets,
)
from tests.builders import (
    INF,
    NAN,
    TINY_LAYOUT,
    day,
    get_executed_plan,
    collect_sorted_rows,
    make_tiny_panel,
)


def test_deduplication_keeps_latest_row_including_nulls(spark):
    panel_df = make_tiny_panel(
        spark,
        (2, None, 0, None, NAN, INF),
        (1, None, 0, 1.0, 1.0, 1.0),
        (3, "a", None, 1.0),
    )
    assert collect_sorted_rows(deduplicate_site_days(panel_df, TINY_LAYOUT)) == [
        (2, None, day(0), None, None, None)
    ]


def test_rejected_rows_include_reason(spark):
    rows = [(1, None, 0, 1.0), (2, None, 0, None, 1.0, -1.0), (3, "a", None)]
    rows += [(4, "a", 0, 1.0), (5, "a", 1, NAN, 0.0, 0.0)]
    rejected_df = get_rejected_rows(
        make_tiny_panel(spark, *rows), TINY_LAYOUT, is_gap(TINY_LAYOUT)
    )
    assert collect_sorted_rows(rejected_df, "row_id", "reason") == [
        (1, "superseded"),
        (2, "bad_target"),
        (3, "undated"),
    ]


def test_invalid_targets_are_reported_in_one_error(spark):
    panel_df = make_tiny_panel(
        spark, (1, "a", 0, None, None, -1.0), (2, "a", 1), (3, "a", 2, None, None, 0.0)
    )
    with pytest.raises(
        DataError, match="'n_missing': 1, 'n_infinite': 0, 'n_negative': 1"
    ):
        require_valid_targets(panel_df, ["algae"])


@pytest.mark.parametrize("vectorised_from", [0, 2_000])
def test_range_frames_match_pandas_rolling_on_densified_panel(
    spark, monkeypatch, vectorised_from
):
    monkeypatch.setattr(
        "gapcast.operators.features._VECTORISED_FRAME_DAYS", vectorised_from
    )
    rng = np.random.default_rng(3)
    site_days = [
        (site, day_offset)
        for site in ("a", "b", None)
        for day_offset in range(60)
        if rng.random() < 0.7
    ]
    rows = [
        (i, *key, None, rng.normal() if rng.random() < 0.6 else None)
        for i, key in enumerate(site_days)
    ]
    deduplicated_df = deduplicate_site_days(make_tiny_panel(spark, *rows), TINY_LAYOUT)
    feature_names = RollingSettings((5,), tuple(ROLLING_STATISTICS)).names(["warmth"])
    features_pdf = (
        with_features(deduplicated_df, feature_names, TINY_LAYOUT)
        .toPandas()
        .set_index("row_id")
    )

    def slope(values: np.ndarray) -> float:
        valid_indices = np.flatnonzero(~np.isnan(values))
        return (
            np.polyfit(valid_indices, values[valid_indices], 1)[0]
            if valid_indices.size > 1
            else NAN
        )

    for _, site_pdf in (
        densify(deduplicated_df)
        .toPandas()
        .sort_values("obs_date")
        .groupby("site", dropna=False)
    ):
        windows = site_pdf.warmth.rolling(5, min_periods=1)
        is_original = ~site_pdf.is_synthetic
        for statistic in ROLLING_STATISTICS:
            expected = (
                windows.apply(slope, raw=True)
                if statistic == "slope"
                else windows.agg(statistic)
            )
            actual = features_pdf.loc[
                site_pdf.row_id[is_original], f"warmth_{statistic}_5"
            ]
            np.testing.assert_allclose(
                actual, expected[is_original], atol=1e-9, err_msg=statistic
            )


def test_wide_feature_set_needs_no_extra_shuffle(spark):
    feature_names = [
        *RollingSettings((90, 120), tuple(ROLLING_STATISTICS)).names(
            TINY_LAYOUT.sensors
        ),
        "warmth_last_observed",
    ]
    plan = get_executed_plan(
        with_features(
            deduplicate_site_days(
                make_tiny_panel(spark, (1, "a", 0), (2, None, 0)), TINY_LAYOUT
            ),
            feature_names,
            TINY_LAYOUT,
        )
    )
    assert "FlatMapGroupsInArrow" in plan and plan.count("Exchange") == 2


def test_days_since_obs_includes_current_day_but_last_observed_excludes_it(spark):
    panel_df = make_tiny_panel(
        spark,
        (1, "a", 0),
        (2, "a", 1, 0.0),
        (3, "a", 400, -2.0),
        (4, "a", 403),
        (5, "b", 404),
    )
    feature_names = ["algae_seen_days_since_obs", "algae_seen_last_observed"]
    assert collect_sorted_rows(
        with_features(
            deduplicate_site_days(panel_df, TINY_LAYOUT), feature_names, TINY_LAYOUT
        ),
        "row_id",
        *feature_names,
    ) == [
        (1, None, None),
        (2, 0, None),
        (3, 0, 0.0),
        (4, 3, -2.0),
        (5, None, None),
    ]


def test_unknown_features_are_listed_in_error(spark):
    with pytest.raises(DataError, match=r"\['wind_mean_3', 'warmth_mode_3'\]"):
        with_features(
            make_tiny_panel(spark),
            ["wind_mean_3", "warmth_mode_3", "doy_sin"],
            TINY_LAYOUT,
        )


def test_feature_selection_preserves_order_and_exclude_takes_precedence():
    selection = FeatureSelection(
        include=("doy-sin", "doy_cos", "warmth"),
        exclude=("doy cos", "algae_seen_max_2"),
    )
    assert selection.inputs(TINY_LAYOUT, RollingSettings((2,), ("mean", "max"))) == (
        "doy_sin",
        "warmth",
        "algae_seen_mean_2",
        "warmth_mean_2",
        "warmth_max_2",
    )


@pytest.mark.parametrize(
    ("names", "days"),
    [
        (["warmth", "doy_sin"], 0),
        (["warmth_mean_3", "warmth_std_10"], 9),
        (["algae_seen_last_observed"], None),
    ],
)
def test_lookback(names, days):
    assert lookback_days(names, TINY_LAYOUT) == days


@pytest.mark.parametrize("settings", [{"windows": (0,)}, {"statistics": ("mode",)}])
def test_rejects_invalid_rolling_settings(settings):
    with pytest.raises(SettingsError):
        RollingSettings(**settings)
