"""Regression metrics as aggregate expressions over actual and predicted values."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapcast.errors import SettingsError, require_choice
from gapcast.functions.columns import alias_columns


def mse(actual: Column, predicted: Column) -> Column:
    error = actual - predicted
    return F.avg(error * error)


def rmse(actual: Column, predicted: Column) -> Column:
    return F.sqrt(mse(actual, predicted))


def mae(actual: Column, predicted: Column) -> Column:
    return F.avg(F.abs(actual - predicted))


def max_error(actual: Column, predicted: Column) -> Column:
    return F.max(F.abs(actual - predicted))


def bias(actual: Column, predicted: Column) -> Column:
    return F.avg(predicted - actual)


def r2(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination, or null for fewer than two samples."""
    unexplained = mse(actual, predicted)
    return F.when(
        F.count(actual) > 1,
        _explained_variance_ratio(actual, unexplained, unexplained == 0),
    )


def explained_variance(actual: Column, predicted: Column) -> Column:
    error = actual - predicted
    return _explained_variance_ratio(actual, F.var_pop(error), _is_constant(error))


def _is_constant(value: Column) -> Column:
    # Compare min and max: merging partial variances can introduce rounding error even when all values are equal.
    return F.min(value) == F.max(value)


def _explained_variance_ratio(
    actual: Column, unexplained: Column, is_perfect: Column
) -> Column:
    ratio = 1 - F.try_divide(unexplained, F.var_pop(actual))
    return F.when(_is_constant(actual), is_perfect.cast("double")).otherwise(ratio)


# Single-pass metrics. Any metric registered here is available for evaluation, selection and tuning.
ONE_PASS_METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "mse": mse,
    "rmse": rmse,
    "mae": mae,
    "max_error": max_error,
    "r2": r2,
    "explained_variance": explained_variance,
    "bias": bias,
}
MEDIAN_ERROR = "median_absolute_error"


def validate_metrics(names: Sequence[str]) -> None:
    if not names:
        raise SettingsError("Name at least one metric")
    for name in names:
        require_choice("metric", name, [*ONE_PASS_METRICS, MEDIAN_ERROR])


# SQL expressions that derive metrics from the fields of ``error_moments``.
_EXPLAINED_VARIANCE_SQL = "if(least_actual = most_actual, double({perfect}), 1 - try_divide({unexplained}, var_actual))"
MOMENT_METRICS_SQL = {
    "mse": "mse",
    "rmse": "sqrt(mse)",
    "mae": "mae",
    "max_error": "greatest(abs(least_error), abs(most_error))",
    "r2": f"if(n_rows > 1, {_EXPLAINED_VARIANCE_SQL.format(perfect='mse = 0', unexplained='mse')}, NULL)",
    "explained_variance": _EXPLAINED_VARIANCE_SQL.format(
        perfect="least_error = most_error", unexplained="var_error"
    ),
    "bias": "mean_error",
}


def error_moments(actual: Column, predicted: Column) -> Column:
    """Aggregate actual and predicted values into a struct of mergeable summary statistics."""
    moments = {
        "n_rows": F.count("*"),
        "mse": mse(actual, predicted),
        "mae": mae(actual, predicted),
    }
    for name, value in {"actual": actual, "error": predicted - actual}.items():
        aggregates = {"mean": F.avg, "var": F.var_pop, "least": F.min, "most": F.max}
        moments |= {
            f"{stat}_{name}": aggregate(value) for stat, aggregate in aggregates.items()
        }
    return F.struct(*alias_columns(moments))


def merge_moments(left: Column, right: Column) -> Column:
    n_rows = left["n_rows"] + right["n_rows"]
    right_weight = right["n_rows"] / n_rows

    def weighted_mean(name: str) -> Column:
        return left[name] * (left["n_rows"] / n_rows) + right[name] * right_weight

    moments = {
        "n_rows": n_rows,
        "mse": weighted_mean("mse"),
        "mae": weighted_mean("mae"),
    }
    for name in ("actual", "error"):
        mean_key, var_key, min_key, max_key = (
            f"{stat}_{name}" for stat in ("mean", "var", "least", "most")
        )
        moments[mean_key] = weighted_mean(mean_key)
        moments[var_key] = (
            weighted_mean(var_key)
            + right_weight
            * (1 - right_weight)
            * (right[mean_key] - left[mean_key]) ** 2
        )
        moments[min_key], moments[max_key] = F.least(
            left[min_key], right[min_key]
        ), F.greatest(left[max_key], right[max_key])
    return F.struct(*alias_columns(moments))
