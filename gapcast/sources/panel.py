"""Reads a daily panel from CSV or Parquet, producing the same rows and types for both formats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.errors import DataError, require_columns
from gapcast.functions.columns import transform_columns
from gapcast.functions.names import normalize_column_names, clean_name
from gapcast.functions.numbers import NAN_TO_NULL_SQL
from gapcast.functions.times import to_day
from gapcast.layout import COORDINATE_COLUMNS, SITE_DAY_KEY, PanelLayout
from gapcast.operators.panel import find_duplicate_days
from gapcast.sources.csv_files import read_csv
from gapcast.sources.files import Location

FORMATS = ("parquet", "csv")
_KEY_TYPES = {
    "row_id": "bigint",
    "site": "string",
    "obs_time": "timestamp_ntz",
    "obs_date": "date",
    "received_at": "timestamp_ntz",
}


def panel_types(layout: PanelLayout) -> dict[str, str]:
    return _KEY_TYPES | dict.fromkeys((*COORDINATE_COLUMNS, *layout.values), "double")


def panel_schema(layout: PanelLayout) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in panel_types(layout).items())


def resolve_data_source(location: Location) -> tuple[Location, str]:
    """Return the data location and format for a single file or a folder containing one dataset's part files."""
    if not location.exists():
        raise FileNotFoundError(f"No such dataset: {location}")
    if not location.is_folder():
        extension = location.name.rpartition(".")[2]
        if extension not in FORMATS:
            raise DataError(f"{location} is neither a .csv nor a .parquet file")
        return location, extension
    detected_formats = [
        fmt
        for fmt in FORMATS
        if location.holds(f"*.{fmt}") or location.holds(f"*=*/*.{fmt}")
    ]
    if len(detected_formats) != 1:
        raise DataError(
            f"{location} must hold data of exactly one format, but holds {detected_formats or 'none'}"
        )
    (file_format,) = detected_formats
    if location.holds(f"*.{file_format}/*.{file_format}"):
        datasets = [
            name for name in location.names() if name.endswith(f".{file_format}")
        ]
        if len(datasets) > 1:
            raise DataError(f"{location} holds several datasets: {datasets}")
        return resolve_data_source(location / datasets[0])
    return location, file_format


def read_panel(
    location: Location,
    layout: PanelLayout,
    date_column: str = "obs_date",
    site_column: str = "site",
    multi_line: bool = False,
    blank_as_null: bool = False,
) -> DataFrame:
    """Read a panel keyed by ``site`` and ``obs_date``, normalizing column names and converting NaN to null.

    Leftover pandas index columns are dropped. ``multi_line`` allows line breaks in quoted CSV fields,
    at the cost of reading each file in a single task. CSV cannot distinguish empty strings from null;
    ``blank_as_null`` gives Parquet the same behavior.
    """
    source, file_format = resolve_data_source(location)
    if file_format == "csv":
        dtypes = panel_types(layout) | {clean_name(date_column): "string"}
        raw_df = read_csv(source, dtypes, pathGlobFilter="*.csv", multiLine=multi_line)
    else:
        raw_df = source.spark.read.parquet(source.path, pathGlobFilter="*.parquet")
    raw_df = raw_df.drop(
        *(
            name
            for name in raw_df.columns
            if name.startswith("Unnamed:") or name == "_c0"
        )
    )
    panel = raw_df.toDF(*normalize_column_names(raw_df.columns))

    dtypes = dict(panel.dtypes)
    date_key = clean_name(date_column)
    site_key = clean_name(site_column)
    require_columns(
        dtypes, (date_key, site_key, *layout.sensors), f"the panel at {location}"
    )
    panel = transform_columns(
        panel, (*COORDINATE_COLUMNS, *layout.values), NAN_TO_NULL_SQL
    )
    panel = panel.withColumns(
        {
            "site": F.col(site_key).cast("string"),
            "obs_date": to_day(date_key, dtypes[date_key]),
        }
    )
    if blank_as_null:
        panel = panel.replace("", None)
    return panel if "row_id" in dtypes else _with_row_ids(panel, layout)


def _with_row_ids(panel: DataFrame, layout: PanelLayout) -> DataFrame:
    """Hash the key into ``row_id``. Reject duplicate keys, which cannot be resolved without an arrival order."""
    if (
        duplicates := find_duplicate_days(panel.withColumn("row_id", F.lit(0)), layout)
        .select(*SITE_DAY_KEY)
        .take(10)
    ):
        sample_keys = [(site, str(day)) for site, day in duplicates]
        raise DataError(
            f"A panel without row_id must not repeat site-days, but it repeats for example {sample_keys}"
        )
    return panel.select(F.xxhash64(*SITE_DAY_KEY).alias("row_id"), "*")
