import pytest

from gapcast.errors import SettingsError
from gapcast.models.bundle import Selection
from gapcast.operators.ensembles import STRATEGIES, combine_folds
from gapcast.operators.evaluation import prediction_schema, score_pairs
from gapcast.operators.selection import weighted_target_mean
from tests.builders import NAN, collect_sorted_rows, table

PAIRS_SCHEMA = "target_name string, actual double, predicted double"
SCORES_SCHEMA = "run_id bigint, fold string, stage string, metric string, target_name string, score double"
ERRORS_BY_FOLD = {"f1": {"a": 3.0, "b": 0.5}, "f2": {"a": 1.0, "b": 1.5}}


def test_r2_and_explained_variance_handle_constant_and_single_row_targets(spark):
    cases = {"exact": [(0.1, 0.1)] * 7, "offset": [(0.1, 0.3)] * 7}
    cases |= {"single": [(1.0, 2.0)], "usual": [(1.0, 2.0), (3.0, 3.0)]}
    pairs_df = table(
        spark,
        PAIRS_SCHEMA,
        *((name, *pair) for name, pairs in cases.items() for pair in pairs)
    ).repartition(3)
    assert collect_sorted_rows(
        score_pairs(pairs_df, [], ["r2", "explained_variance"])
    ) == [
        ("exact", 7, 1.0, 1.0),
        ("offset", 7, 0.0, 1.0),
        ("single", 1, None, 1.0),
        ("usual", 2, 0.5, 0.75),
    ]


@pytest.mark.parametrize("metrics", [[], ["rmse", "accuracy"]])
def test_rejects_empty_or_unknown_metrics(spark, metrics):
    with pytest.raises(SettingsError):
        score_pairs(table(spark, PAIRS_SCHEMA), [], metrics)


@pytest.mark.parametrize(
    "weights", [{"a": 1.0}, {"a": 1.0, "b": -1.0}, {"a": NAN, "b": 1.0}]
)
def test_rejects_incomplete_zero_sum_or_nan_target_weights(weights):
    with pytest.raises(SettingsError):
        weighted_target_mean(["a", "b"], weights)


def test_weighted_objective_is_normalised(spark):
    scores_df = table(spark, "a double, b double", (1.0, 3.0))
    assert collect_sorted_rows(
        scores_df, weighted_target_mean(["a", "b"], {"a": 1, "b": 3})
    ) == [(2.5,)]


def test_ensemble_strategies_match_between_logged_predictions_and_bundles(spark):
    fold_predictions = {"f1": (2.0, 4.0), "f2": (4.0, 8.0)}
    rows = [
        (run_id, fold, "final_test", 1, *values)
        for run_id in (1, 2)
        for fold, values in fold_predictions.items()
    ]
    rows += [
        rows[0],
        (1, "f1", "final_test", 2, 1.0, 1.0),
        *((1, fold, "final_test", 3, NAN, 1.0) for fold in fold_predictions),
    ]
    scores = [
        (1, fold, "fit", "rmse", *score)
        for fold, errors in ERRORS_BY_FOLD.items()
        for score in errors.items()
    ]
    predictions_df = table(spark, prediction_schema("ab"), *rows)
    combined_df = combine_folds(
        predictions_df, table(spark, SCORES_SCHEMA, *scores), "ab", STRATEGIES
    )
    rows_by_key = {(row.run_id, row.row_id): row for row in combined_df.collect()}

    assert {key: row.reason for key, row in rows_by_key.items()} == {
        (1, 1): None,
        (1, 2): "missing_fold",
        (1, 3): "non_finite_prediction",
        (2, 1): "unusable_scores",
    }
    assert rows_by_key[1, 1].best_per_target == (4.0, 4.0)
    assert rows_by_key[1, 1].ensemble_weighted_per_target == pytest.approx((3.5, 5.0))
    selection = Selection.from_errors(ERRORS_BY_FOLD, "ab")
    for strategy in STRATEGIES:
        for target_index, target in enumerate("ab"):
            weights = selection.weights(strategy, target)
            expected = sum(
                weight * fold_predictions[fold][target_index]
                for fold, weight in weights.items()
            ) / sum(weights.values())
            assert rows_by_key[1, 1][strategy][target_index] == pytest.approx(expected)


def test_fold_selection_picks_first_fold_on_tie_and_rejects_unknown_strategy():
    selection = Selection.from_errors(
        {"f2": {"a": 2.0, "b": 4.0}, "f1": {"a": 4.0, "b": 2.0}}, "ab"
    )
    assert (selection.best_overall, selection.global_weights["f2"]) == (
        "f1",
        pytest.approx(1 / 3),
    )
    with pytest.raises(SettingsError, match="Unknown strategy"):
        selection.weights("majority", "a")
