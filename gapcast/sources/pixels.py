"""Reads pixel extracts, which have one satellite retrieval per pixel, overpass and algorithm (``net``)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.errors import require_columns
from gapcast.functions.columns import with_pushdown_barrier, transform_columns
from gapcast.functions.names import region_from_filename
from gapcast.functions.numbers import NAN_TO_NULL_SQL
from gapcast.functions.times import parse_iso_time
from gapcast.sources.csv_files import read_csv_folder
from gapcast.sources.files import Location

PIXEL_FILE_ENDING = "pixels.csv"

# Retrieved quantities: absorption and scattering, chlorophyll, turbidity, clarity, cyanobacteria.
CONTINUOUS_MEASURES = (
    "iop_apig",
    "iop_adet",
    "iop_agelb",
    "iop_bpart",
    "iop_bwit",
    "iop_adg",
    "iop_atot",
    "iop_btot",
    "conc_chl",
    "tur_665",
    "tur_865",
    "secchi_depth",
    "immersed_cyanobacteria",
)
CLASS_MEASURE = "immersed_cyanobacteria_class"
MEASURES = (*CONTINUOUS_MEASURES, CLASS_MEASURE)
KEY_MEASURES = ("conc_chl", "tur_865", "secchi_depth", "iop_agelb")

_FIRST_GENERATED_ID = 2**62
_LINE_COLUMNS = ("pixel_id", "pixel_time", "site", "sat_system", "net")
PIXEL_LINE_SCHEMA = ", ".join(
    [
        "pixel_id bigint, pixel_time string, site string, sat_system string, net string",
        *(f"{name} double" for name in CONTINUOUS_MEASURES),
        f"{CLASS_MEASURE} int",
    ]
)
PIXEL_EXTRACTS_SCHEMA = f"file_name string, {PIXEL_LINE_SCHEMA}"


def read_pixel_files(folder: Location, ending: str = PIXEL_FILE_ENDING) -> DataFrame:
    """Read a folder of CSV extracts, generating missing ``pixel_id`` values in file name and line order."""
    required = ("pixel_time", "site", "sat_system")
    lines = read_csv_folder(
        folder, ending, PIXEL_LINE_SCHEMA, required, renames={"system": "sat_system"}
    )
    return lines.withColumn(
        "pixel_id", F.coalesce("pixel_id", _FIRST_GENERATED_ID + F.col("line_order"))
    )


def typed_pixels(
    extracts: DataFrame, ending: str = PIXEL_FILE_ENDING, keep: Sequence[str] = ()
) -> DataFrame:
    """Filter to files with suffix ``ending``, derive the region and UTC overpass time, and convert NaN to null."""
    require_columns(
        extracts.columns, ("file_name", *_LINE_COLUMNS, *MEASURES), "the pixel extracts"
    )
    lines = transform_columns(
        extracts.where(F.col("file_name").endswith(ending)),
        CONTINUOUS_MEASURES,
        NAN_TO_NULL_SQL,
    )
    return lines.select(
        "pixel_id",
        region_from_filename("file_name").alias("region"),
        "site",
        "sat_system",
        "net",
        with_pushdown_barrier(parse_iso_time("pixel_time")).alias("datetime_utc"),
        *MEASURES,
        *keep,
    )
