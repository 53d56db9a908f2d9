"""Normalise satellite provider data to a common schema with one row per observation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcast.errors import require_columns
from gapcast.functions.columns import alias_columns
from gapcast.functions.numbers import finite_or_null
from gapcast.operators.skew import join_by_group, latest_per_key
from gapcast.sources.pixels import KEY_MEASURES, MEASURES

# Maps each area statistics parameter to the equivalent pixel measure.
MEASURE_OF_PARAM = {
    "chla": "conc_chl",
    "turb": "tur_865",
    "sdt": "secchi_depth",
    "cdom": "iop_agelb",
}

_RULE_JOIN_KEY = ("site", "sat_system")
_OVERPASS_KEY = (*_RULE_JOIN_KEY, "datetime_utc")


def merge_nets(
    pixels: DataFrame, rules: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Merge the rows of each overpass, taking each measure from the net specified by the matching rule.

    The latest row per net is used, with no fallback if that net is missing. The remaining columns come
    from the default net's row, or from the first row if there is none. Rows without a rule or timestamp
    pass through unchanged as single-row groups, so the pixels are scanned only once. The merge is a
    plain aggregate, so partial aggregation reduces skewed overpasses before the shuffle.
    """
    rule_columns = ("rule_id", *_RULE_JOIN_KEY, "param_nets", "default_net")
    require_columns(rules.columns, rule_columns, "the net rules")
    net_by_measure = F.map_from_entries("param_nets")
    net_lookup = latest_per_key(
        rules.select(*rule_columns), _RULE_JOIN_KEY, "rule_id"
    ).select(
        *_RULE_JOIN_KEY,
        "default_net",
        *(
            F.coalesce(F.try_element_at(net_by_measure, F.lit(m)), "default_net").alias(
                f"{m}_net"
            )
            for m in measures
        ),
    )

    def get_matching_pixel_id(net_column: str) -> Column:
        return F.when(F.col("net") == F.col(net_column), F.col("pixel_id"))

    is_passthrough = F.col("default_net").isNull() | F.col("datetime_utc").isNull()
    ids = {
        "own_group": F.when(is_passthrough, F.col("pixel_id")),
        "default_id": get_matching_pixel_id("default_net"),
    }
    ids |= {f"{m}_id": get_matching_pixel_id(f"{m}_net") for m in measures}
    joined = join_by_group(pixels, net_lookup, _RULE_JOIN_KEY, "left").select(
        *pixels.columns, *alias_columns(ids)
    )

    is_single_row = F.count("*") == 1
    has_default = F.count("default_id") > 0
    metadata_aggs = {
        name: F.when(has_default, F.max_by(name, "default_id")).otherwise(
            F.min_by(name, "pixel_id")
        )
        for name in pixels.columns
        if name not in (*_OVERPASS_KEY, *measures)
    }
    measure_aggs = {
        m: F.when(is_single_row, F.max(m)).otherwise(F.max_by(m, f"{m}_id"))
        for m in measures
    }
    # Put the high-cardinality timestamp first: it distinguishes nearly all groups, which makes sorting cheap.
    grouped = joined.groupBy("datetime_utc", "own_group", *_RULE_JOIN_KEY)
    return grouped.agg(
        *alias_columns(metadata_aggs | measure_aggs), F.count("*").alias("n_merged")
    ).select(*pixels.columns, "n_merged")


def union_providers(merged_pixels: DataFrame, wide_areas: DataFrame) -> DataFrame:
    """Union both providers' key measures under the pixel column names, replacing non-finite values with null."""
    providers = {
        "pixels": merged_pixels,
        "areas": wide_areas.withColumnsRenamed(MEASURE_OF_PARAM).withColumn(
            "n_merged", F.lit(1)
        ),
    }
    common_cols = [
        "datetime_utc",
        "region",
        "site",
        "sat_system",
        *(finite_or_null(m).alias(m) for m in KEY_MEASURES),
    ]
    pixels, areas = (
        df.select(F.lit(name).alias("provider"), *common_cols, "n_merged")
        for name, df in providers.items()
    )
    return pixels.unionByName(areas)
