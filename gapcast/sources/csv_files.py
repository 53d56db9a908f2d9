"""CSV readers and writers sharing a dialect that preserves whitespace, quotes and fractional seconds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapcast.errors import require_columns
from gapcast.functions.columns import any_of, lookup, alias_columns, quoted
from gapcast.functions.csv_text import split_fields
from gapcast.functions.names import clean_name
from gapcast.functions.numbers import is_malformed_number, parse_number, row_sum
from gapcast.operators.skew import with_global_prefix_sum
from gapcast.session import materialize, new_work_folder
from gapcast.sources.files import Location
from gapcast.sources.sinks import write_table
from gapcast.sources.task_files import read_first_lines

BAD_CELL_COUNT_COLUMN = "n_bad_cells"

_NUMBER_TYPES = ("double", "int", "bigint")
# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# The default compression level takes over twice as long, for files that are less than 10% smaller.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def read_csv(
    source: Location, column_types: Mapping[str, str], **options: object
) -> DataFrame:
    """Read CSV with the given ``column_types``, regardless of the column order in the header.

    Only the header is read eagerly, and undeclared columns are strings. Markers such as ``n/a`` become
    null in numeric columns. A mismatched header, or any other value that does not match its type, fails
    the scan instead of silently shifting or nulling values.
    """
    reader = source.spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST", **options
    )
    dtypes = {
        name: column_types.get(clean_name(name), "string")
        for name in reader.csv(source.path).columns
    }
    parsed_cols = {
        name: _parse_number_strict(name, dtype)
        for name, dtype in dtypes.items()
        if dtype in _NUMBER_TYPES
    }
    schema = ", ".join(
        f"{quoted(name)} {'string' if name in parsed_cols else dtype}"
        for name, dtype in dtypes.items()
    )
    # Spark names an unnamed column _c<position>, which would then fail its own header validation.
    return (
        reader.option("enforceSchema", "_c0" in dtypes)
        .schema(schema)
        .csv(source.path)
        .withColumns(parsed_cols)
    )


def _parse_number_strict(name: str, dtype: str) -> Column:
    cell = F.col(quoted(name))
    parse_error = F.raise_error(
        F.concat(F.lit(f"Column {name} holds a cell that is no {dtype}: "), cell)
    )
    return F.coalesce(
        parse_number(cell, dtype), F.when(is_malformed_number(cell, dtype), parse_error)
    )


def read_csv_folder(
    folder: Location,
    suffix: str,
    schema: str,
    required: Sequence[str],
    renames: Mapping[str, str],
) -> DataFrame:
    """Read all CSV files in ``folder`` ending in ``suffix`` into ``file_name`` and the ``schema`` columns.

    A single scan splits all lines into cells, which are mapped to columns by each file's header. Missing
    columns are null unless they are ``required``; ``renames`` maps header aliases to schema names.
    Malformed numbers become null. ``n_bad_cells`` counts them, plus one if a row is wider than its header.
    ``line_order`` increases by file name and then by line, regardless of how files are split across tasks.
    """
    if not folder.holds(f"*{suffix}"):
        raise FileNotFoundError(f"No file in {folder} ends in {suffix!r}")
    dtypes = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    split_bytes = _min_split_bytes(folder.spark)
    file_index = _build_file_index(
        folder, f"*{suffix}", list(dtypes), renames, split_bytes
    )
    for file in file_index.where(
        any_of(~F.array_contains("header", name) for name in required)
    ).take(1):
        require_columns(file.header, required, f"{folder}/{file.file_name}")

    width = 1 + (file_index.agg(F.max("width")).first()[0] or 0)
    reader = folder.spark.read.options(**_CSV_OPTIONS, pathGlobFilter=f"*{suffix}")
    raw_df = reader.csv(
        folder.path, ", ".join(f"cell_{i} string" for i in range(width))
    )
    lines = raw_df.select(
        # File names in the scan metadata are URL-encoded, but '+' is left unescaped.
        F.url_decode(
            F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
        ).alias("file_name"),
        F.expr(f"_metadata.file_block_start DIV {split_bytes}").alias("slot"),
        (F.monotonically_increasing_id() % 2**_ROW_BITS).alias("row"),
        F.array(*raw_df.columns).alias("cells"),
    )
    cells = {
        name: F.get("cells", F.col("positions")[i]) for i, name in enumerate(dtypes)
    }
    numeric_types = {
        name: dtype for name, dtype in dtypes.items() if dtype in _NUMBER_TYPES
    }
    error_flags = [
        F.get("cells", F.col("width")).isNotNull(),
        *(is_malformed_number(cells[n], dtype) for n, dtype in numeric_types.items()),
    ]
    return lines.join(file_index.drop("header"), "file_name").select(
        "file_name",
        *alias_columns(
            cells
            | {
                name: parse_number(cells[name], dtype)
                for name, dtype in numeric_types.items()
            }
        ),
        row_sum(flag.cast("int") for flag in error_flags).alias(BAD_CELL_COUNT_COLUMN),
        ((F.col("first_slot") + F.col("slot")) * 2**_ROW_BITS + F.col("row")).alias(
            "line_order"
        ),
    )


def _build_file_index(
    folder: Location,
    pattern: str,
    columns: Sequence[str],
    renames: Mapping[str, str],
    slot_bytes: int,
) -> DataFrame:
    """Index each non-empty file with the header ``positions`` of ``columns`` and its cumulative slot offset.

    The result is written to storage so that Spark knows its size and broadcasts it only if it is small.
    """
    header = F.transform(
        split_fields("header"), lambda name: F.coalesce(lookup(name, renames), name)
    )
    files = materialize(
        read_first_lines(folder, pattern)
        .where(F.col("header") != "")
        .withColumn("header", header)
    )
    offsets_df = with_global_prefix_sum(
        files, ["path"], F.ceil(F.col("length") / slot_bytes), "first_slot"
    )
    metadata_cols = {
        "file_name": F.substring_index("path", "/", -1),
        "width": F.size("header"),
        "positions": F.array(
            *((F.array_position("header", name) - 1).cast("int") for name in columns)
        ),
    }
    return write_table(
        offsets_df.select("header", "first_slot", *alias_columns(metadata_cols)),
        new_work_folder(folder.spark, "headers"),
    )


def _min_split_bytes(spark: SparkSession) -> int:
    """Return a lower bound, in bytes, on the distance between the start offsets of a file's input splits."""
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    sizes = (
        as_bytes(spark.conf.get(f"spark.sql.files.{name}"))
        for name in ("maxPartitionBytes", "openCostInBytes")
    )
    return max(1, min(sizes))


def write_csv(
    df: DataFrame,
    target: Location,
    partition_by: Sequence[str] = (),
    compressed: bool = False,
) -> None:
    df.write.options(
        **_WRITE_OPTIONS, **(_GZIP_OPTIONS if compressed else {})
    ).partitionBy(*partition_by).csv(target.path)
