import pytest
from pyspark.sql import functions as F

from gapcast.errors import DataError, SettingsError
from gapcast.models.learner import ModelSettings
from gapcast.operators.folds import Fold, YearFolds, explode_by_fold
from gapcast.operators.targets import TargetSettings
from tests.builders import INF, NAN, collect_sorted_rows, table

TARGETS = ("a", "b", "c")
LOG_DELTA_SETTINGS = {
    "scales": {"a": "absolute", "b": "log_delta"},
    "references": {"b": "last"},
}


@pytest.mark.parametrize(
    "settings",
    [{}, LOG_DELTA_SETTINGS, {"remainder": "c"}, {"remainder": "a", "offset": 1e-8}],
)
def test_transforms_round_trip(spark, settings):
    rows = [(0.0, 0.0, 0.0, 0.0), (0.0, 2.5, 0.0, 7.0), (1e-6, 3.0, 400.0, 0.0)]
    transform = TargetSettings(**settings).transform(TARGETS)
    labels = {target: transform.label(target) for target in TARGETS}
    df = table(spark, "a double, b double, c double, last double", *rows)
    for row, restored in zip(
        rows, df.select(*(transform.restore(t, labels) for t in TARGETS)).collect()
    ):
        assert restored == pytest.approx(row[:3], abs=1e-10)


def test_restored_fractions_are_clipped_at_zero_but_not_rescaled(spark):
    transform = TargetSettings(remainder="c", offset=1.0).transform(TARGETS)
    outputs = {"a": F.log(F.lit(2.0)), "b": F.lit(-50.0), "c": F.lit(3.0)}
    assert spark.range(1).select(
        *(transform.restore(t, outputs) for t in TARGETS)
    ).first() == pytest.approx((7, 0, 0))


def test_label_problem_flags_invalid_targets_and_references(spark):
    rows = [
        (1.0, 1.0, 1.0, 0.0),
        (2.0, NAN, 1.0, None),
        (3.0, 1.0, 1.0, -1.0),
        (4.0, 1.0, 1.0, None),
    ]
    df = table(spark, "a double, b double, c double, last double", *rows)
    problems = collect_sorted_rows(
        df, "a", TargetSettings(**LOG_DELTA_SETTINGS).transform(TARGETS).label_problem()
    )
    assert [problem for _, problem in problems] == [
        None,
        "bad_target",
        "bad_reference",
        "bad_reference",
    ]


@pytest.mark.parametrize(
    ("settings", "targets", "message"),
    [
        ({"scales": {"a": "log_delta"}}, TARGETS, "needs a reference"),
        ({"references": {"a": "last"}}, TARGETS, "takes no reference"),
        ({"scales": {"a": "cubic"}}, TARGETS, "Unknown target scale"),
        ({"scales": {"z": "absolute"}}, TARGETS, "Unknown target"),
        ({"remainder": "c", **LOG_DELTA_SETTINGS}, TARGETS, "rule out log changes"),
        ({"remainder": "z"}, TARGETS, "Unknown remainder"),
        ({"remainder": "a"}, ("a", "a"), "once each"),
        *(
            ({"remainder": "c", "offset": offset}, TARGETS, "positive and finite")
            for offset in (0.0, INF, NAN)
        ),
    ],
)
def test_rejects_invalid_transform_settings(settings, targets, message):
    with pytest.raises(SettingsError, match=message):
        TargetSettings(**settings).transform(targets)


def test_rejects_log_fractions_with_per_target_models():
    with pytest.raises(SettingsError, match="multi_target"):
        ModelSettings(
            "per_target",
            params_by_target={"a": {}},
            targets=TargetSettings(remainder="a"),
        )


def test_folds_rotate_and_hold_out_final_year():
    year_folds = YearFolds.over([2024, 2021, 2022, 2023, 2021], final_year=2023)
    assert [
        list(year_folds.split_years(fold).values()) for fold in year_folds.folds
    ] == [
        [[2024], [2021], [2022], [2023]],
        [[2021], [2022], [2024], [2023]],
        [[2022], [2024], [2021], [2023]],
    ]


@pytest.mark.parametrize("found", [[], [2021, 2022, 2023], [2019, 2020, 2021, 2022]])
def test_folds_require_final_year_and_three_other_years(found):
    with pytest.raises(DataError, match="must cover 2023"):
        YearFolds.over(found, 2023)


def test_split_filter_prunes_other_year_partitions(spark, tmp_path):
    path = tmp_path / "samples"
    spark.range(8).withColumn("obs_year", 2020 + F.col("id") % 4).write.parquet(
        str(path), partitionBy="obs_year"
    )
    # Add a deliberately corrupt file so that any scan of the validation year's partition fails.
    (path / "obs_year=2021/broken.parquet").write_text("no table")
    samples_df = spark.read.schema("id long, obs_year int").parquet(str(path))
    train_df = explode_by_fold(samples_df, [Fold(2021, 2022)], ("train", "val")).where(
        "split_name = 'train'"
    )
    assert sorted(train_df.collect()) == [
        ("fold_2021", "train", 0, 2020),
        ("fold_2021", "train", 4, 2020),
    ]
