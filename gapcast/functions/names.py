"""Helpers for normalizing and parsing feature, fold and file names."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapcast.errors import DataError
from gapcast.functions.columns import ColumnOrName


def clean_name(name: str) -> str:
    """Sanitize a feature name by joining runs of letters, digits and underscores with ``_``."""
    return "_".join(re.findall(r"\w+", name)).strip("_")


def clean_name_column(name: ColumnOrName) -> Column:
    """Sanitize the values of a string column in the same way as :func:`clean_name`."""
    return F.btrim(F.regexp_replace(name, r"[^\p{L}\p{N}_]+", "_"), F.lit("_"))


def normalize_column_names(names: Sequence[str]) -> list[str]:
    """Sanitize a table's column names, raising ``DataError`` if any of the results collide."""
    name_counts = Counter(map(clean_name, names))
    colliding = [name for name in names if name_counts[clean_name(name)] > 1]
    if colliding:
        raise DataError(f"Columns that cannot be told apart once cleaned: {colliding}")
    return list(name_counts)


def display_name(target: ColumnOrName) -> Column:
    """Format a target name as a chart label, e.g. ``diatoms_ug_per_l`` becomes ``Diatoms``."""
    return F.initcap(
        F.translate(F.regexp_replace(target, r"_ug_per_l\z", ""), "_", " ")
    )


def fold_number(fold: ColumnOrName) -> Column:
    """Extract the numeric suffix of a fold name (usually the validation year), or null if there is none."""
    return F.regexp_extract(fold, r"_(\d{1,9})\z", 1).try_cast("int")


def region_from_filename(file_name: ColumnOrName) -> Column:
    return F.substring_index(file_name, "_", 1)
