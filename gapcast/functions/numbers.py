"""Helpers for missing and non-finite numbers. Spark aggregates do not skip NaN, so it is converted to null early."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapcast.functions.columns import ColumnOrName, as_column

# SQL templates for cleaning many columns at once with ``transform_columns``.
FINITE_SQL = "CASE WHEN abs({0}) < double('inf') THEN double({0}) END"
NAN_TO_NULL_SQL = "nanvl(double({0}), NULL)"

# Common placeholders for missing values in hand-entered and exported data.
MISSING_MARKERS = ("", "-", "na", "n/a", "#n/a", "<na>", "nan", "null", "none")

_DECIMAL = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def is_finite(value: ColumnOrName) -> Column:
    """Check whether the value is finite. Returns false, never null, for null, NaN and infinities."""
    return (F.abs(value) < math.inf).eqNullSafe(True)


def is_concentration(value: ColumnOrName) -> Column:
    """Check whether the value is finite and non-negative. Never returns null."""
    return is_finite(value) & (as_column(value) >= 0)


def floor_at_zero(value: Column) -> Column:
    """Compute ``max(0, value)``, preserving nulls (unlike ``greatest``) and evaluating the value once (unlike ``when``)."""
    return (value + F.abs(value)) / 2


def row_sum(columns: Iterable[ColumnOrName]) -> Column:
    """Sum the columns row-wise, returning null if any of them is null."""
    return reduce(operator.add, map(as_column, columns))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``1d`` and ``0x1p3``."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse text as numeric ``data_type``, or return null. Accepts integers formatted like ``3.0``, as pandas writes them."""
    return (
        as_column(text)
        if data_type == "double"
        else F.regexp_replace(text, r"(?<=\d)\.0*\s*\z", "")
    ).try_cast(data_type)


def is_malformed_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Check whether text is neither a valid ``data_type`` number nor a missing-value marker. Never returns null."""
    return parse_number(text, data_type).isNull() & ~F.lower(
        F.trim(F.coalesce(text, F.lit("")))
    ).isin(*MISSING_MARKERS)
