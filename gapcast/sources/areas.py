"""Read and pivot area statistics, which have one row per water area, satellite system, day and parameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.errors import require_columns
from gapcast.functions.columns import all_of, with_pushdown_barrier, lookup
from gapcast.functions.names import region_from_filename
from gapcast.functions.numbers import is_finite
from gapcast.functions.times import parse_iso_time
from gapcast.operators.skew import join_by_group
from gapcast.sources.csv_files import read_csv_folder
from gapcast.sources.files import Location

AREA_FILE_SUFFIX = "stats.csv"

# Water quality parameters, satellite system codes and CSV headers used in the provider's exports.
AREA_PARAMS = ("chla", "turb", "sdt", "cdom", "sst")
SYSTEM_BY_CODE = {
    "EO_HR_WQ_LC8": "LC8",
    "EO_HR_WQ_S2": "S2",
    "EO_SAMPI_S2_MSI": "S2",
    "EO_MR_WQ_SST": "SLSTR",
}
COLUMN_BY_HEADER = {
    "SourceSystem": "source_system",
    "Parameter": "param",
    "RegionType": "region_type",
    "RegionID": "region_id",
    "Date": "stat_date",
    "mean": "mean_value",
    "median": "median_value",
}

AREA_LINE_SCHEMA = (
    "source_system string, param string, region_type string, region_id string, stat_date string, "
    "flag string, geomean double, mean_value double, p05 double, p25 double, median_value double, "
    "p75 double, p95 double, samplesize int"
)
_REQUIRED_COLUMNS = (
    "source_system",
    "param",
    "region_type",
    "region_id",
    "stat_date",
    "flag",
    "median_value",
)
_AREA_DAY_KEY = (
    "file_name",
    "source_system",
    "region_type",
    "region_id",
    "datetime_utc",
)


def read_area_files(folder: Location, ending: str = AREA_FILE_SUFFIX) -> DataFrame:
    return read_csv_folder(
        folder, ending, AREA_LINE_SCHEMA, _REQUIRED_COLUMNS, COLUMN_BY_HEADER
    )


def pivot_area_stats(
    stats: DataFrame, area_sites: DataFrame, ending: str = AREA_FILE_SUFFIX
) -> DataFrame:
    """Pivot to one row per file, system, area and timestamp, averaging each parameter's finite medians flagged ``ok``."""
    require_columns(
        stats.columns, ("file_name", *_REQUIRED_COLUMNS), "the area statistics"
    )
    require_columns(area_sites.columns, ("region_id", "site"), "the sites of the areas")
    pivoted = (
        stats.where(F.col("file_name").endswith(ending) & (F.col("flag") == "ok"))
        .where(F.col("param").isin(*AREA_PARAMS) & is_finite("median_value"))
        .withColumn("datetime_utc", with_pushdown_barrier(parse_iso_time("stat_date")))
        .where(all_of(F.col(name).isNotNull() for name in _AREA_DAY_KEY))
        .groupBy(*_AREA_DAY_KEY)
        .agg(
            *(
                F.avg(F.when(F.col("param") == p, F.col("median_value"))).alias(p)
                for p in AREA_PARAMS
            )
        )
    )
    return join_by_group(
        pivoted, area_sites.select("region_id", "site"), ["region_id"], "left"
    ).select(
        *_AREA_DAY_KEY,
        region_from_filename("file_name").alias("region"),
        lookup("source_system", SYSTEM_BY_CODE).alias("sat_system"),
        "site",
        *AREA_PARAMS,
    )
