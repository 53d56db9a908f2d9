"""Prefix filtering for an exact set similarity join over the sets in oversized buckets.

With elements sorted by ascending frequency, the first element that two similar sets share must lie in
a short prefix of both (Xiao et al., 2008). Sets that only share boilerplate have disjoint prefixes, so
they never become candidates. Pairs within a connected component are redundant and are never generated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapcast.llm.scratch import Scratch
from gapcast.llm.spread import join_salted, join_tiled

_CANDIDATE_CONDITION = (
    "component != other_component AND other_size <= reach AND size <= other_reach"
)


def build_prefix_entries(
    sets: DataFrame, threshold_pct: int, scratch: Scratch
) -> DataFrame:
    """Return the prefix shingles of each ``(node, shingles)`` set for a Jaccard threshold of ``threshold_pct`` percent.

    ``reach`` is the largest size another set can have and still meet the threshold when the overlap is
    limited to the shingles from that position on.
    """
    elements = sets.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    shared_shingles = scratch.store(
        elements.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    frequency_desc_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("shingle")
    )
    return (
        join_salted(elements, shared_shingles, "shingle", "holders", "node")
        .withColumn("rest", F.row_number().over(frequency_desc_window).cast("long"))
        .where(f"100 * rest >= {threshold_pct}L * size")
        .selectExpr(
            "shingle",
            "node",
            "size",
            f"rest * {100 + threshold_pct} DIV {threshold_pct} - size AS reach",
        )
    )


def pairs_with_centres(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """Pair each entry with only its most likely match: the set with the largest ``reach`` for its shingle."""
    index_entries = _filter_index_entries(entries)
    centre = F.max(
        F.struct("other_reach", "other_node", "other_size", "other_component")
    )
    centres = (
        index_entries.groupBy("shingle")
        .agg(centre.alias("centre"))
        .select("shingle", "centre.*")
    )
    centres = scratch.store(centres.join(entries.groupBy("shingle").count(), "shingle"))
    return _select_candidate_pairs(
        join_salted(entries, centres, "shingle", "count", "node")
    )


def pairs_across_components(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """Return all pairs of sets from different components that pass the positional filter.

    Each entry is first checked against every other component's bounds (minimum size and maximum reach)
    for its shingle, and is joined with that component's members only if it passes.
    """
    index_entries = _filter_index_entries(entries)
    component_bounds = index_entries.groupBy("shingle", "other_component").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    entries_with_bounds = join_tiled(
        entries, scratch.store(component_bounds), ["shingle"], "node", "other_component"
    )
    candidates = scratch.store(
        entries_with_bounds.where(_CANDIDATE_CONDITION).drop(
            "other_size", "other_reach"
        )
    )
    return _select_candidate_pairs(
        join_tiled(
            candidates,
            index_entries,
            ["shingle", "other_component"],
            "node",
            "other_node",
        )
    )


def _filter_index_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries where a set can be the smaller of a pair, prefixing non-key columns with ``other_``."""
    columns = ("node", "size", "reach", "component")
    return entries.where("reach >= size").select(
        "shingle", *(F.col(name).alias(f"other_{name}") for name in columns)
    )


def _select_candidate_pairs(joined: DataFrame) -> DataFrame:
    pair_exprs = "greatest(node, other_node) AS high", "least(node, other_node) AS low"
    return joined.where(_CANDIDATE_CONDITION).selectExpr(*pair_exprs).distinct()
