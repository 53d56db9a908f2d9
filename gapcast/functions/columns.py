"""Helpers for composing column expressions."""

import operator
from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def transform_columns(
    rows: DataFrame, names: Collection[str], template: str
) -> DataFrame:
    """Apply a SQL ``template`` to those of the named columns that exist, in a single call to the JVM."""
    forms = {
        quoted(name): template if name in names else "{0}" for name in rows.columns
    }
    return rows.selectExpr(
        *(f"{form.format(name)} AS {name}" for name, form in forms.items())
    )


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    return [as_column(value).alias(name) for name, value in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def first_match(cases: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """The first label whose condition holds: a status, or the reason for setting a row aside."""
    labels = [F.when(condition, label) for label, condition in cases.items()]
    return F.coalesce(*labels, F.lit(otherwise).cast("string"))


def stack_rows(label: str, rows: Mapping[object, Mapping[str, ColumnOrName]]) -> Column:
    """A generator of one row per entry: its key in column ``label``, beside that entry's columns."""
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(key).alias(label), *alias_columns(row))
                for key, row in rows.items()
            )
        )
    )


def lookup(key: ColumnOrName, table: Mapping) -> Column:
    """``table[key]`` for a table from the settings; null for other keys."""
    entries = F.create_map(*(F.lit(item) for pair in table.items() for item in pair))
    return F.try_element_at(entries, as_column(key))


def with_pushdown_barrier(value: Column) -> Column:
    """Keep a costly expression from being copied into every filter on its result.

    Filters are pushed through projections by substitution, but not into a generator's output.
    Filters on other columns still reach the scan.
    """
    return F.explode(F.array(value))
