"""Parse CSV text stored in a column, for inputs where each file has its own header.

``from_csv`` requires one schema for all rows, so lines are split into arrays of fields instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapcast.functions.columns import ColumnOrName, as_column

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'


def non_empty_lines(text: ColumnOrName) -> Column:
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def header_line(text: ColumnOrName) -> Column:
    """Return the first non-empty line without splitting the whole text, or null if there is none."""
    return F.get(
        non_empty_lines(F.regexp_extract(text, r"\A(?:\r?\n)*+([^\n]*+\n?)", 1)), 0
    )


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted, untrimmed fields. An unclosed quote extends to the end of the line."""
    line = as_column(line)
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)


def header_fields(text: ColumnOrName) -> Column:
    """Return the column names from the CSV header, or null if the text has no non-empty lines."""
    return split_fields(header_line(text))
