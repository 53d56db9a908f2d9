"""Trace dataset versions back to their raw inputs using only recorded lineage.

Every version has one input, so the lineage graph is a set of chains that may merge, end or enter a cycle.
Both traversals use pointer jumping, doubling the distance per join: a chain of a million versions takes twenty joins.
Each iteration is checkpointed to truncate the query plan and tolerate executor loss.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapcast.operators.catalog import LINEAGE_FILE, contains_files
from gapcast.operators.skew import join_by_group
from gapcast.session import materialize

RAW_INPUT = "raw_input"
UNKNOWN_INPUT = "unknown_input_dataset"


def _get_lineage_edges(folders: DataFrame) -> DataFrame:
    return folders.where(contains_files(LINEAGE_FILE)).select(
        "dataset_path",
        "stage",
        "input_path",
        (F.col("input_kind") == "raw").alias("input_is_raw"),
    )


def trace_lineage(folders: DataFrame, raw_hashes: DataFrame) -> DataFrame:
    """Return one row per upstream ``hop`` of each version with lineage, including ``content_hash`` for raw inputs.

    ``raw_hashes`` must contain ``file_name`` and ``content_hash``. Traversal stops at a raw input, at an
    input without recorded lineage, or before revisiting a version in a cycle.
    """
    edges = _get_lineage_edges(folders)
    stages = edges.select(
        F.col("dataset_path").alias("input_path"), F.col("stage").alias("input_stage")
    )
    hashes = raw_hashes.select(F.col("file_name").alias("input_path"), "content_hash")
    is_raw = F.col("input_is_raw")
    first_hops = join_by_group(
        edges.join(stages, "input_path", "left"), hashes, ["input_path"], "left"
    ).select(
        "dataset_path",
        F.lit(1).alias("hop"),
        F.col("input_path").alias("artifact"),
        F.when(is_raw, RAW_INPUT)
        .otherwise(F.coalesce("input_stage", F.lit(UNKNOWN_INPUT)))
        .alias("stage"),
        F.when(is_raw, F.col("content_hash")).alias("content_hash"),
        (~is_raw & F.col("input_stage").isNotNull()).alias("goes_on"),
    )
    hop_cols = ["artifact", "stage", "content_hash", "goes_on"]
    closes_cycle = F.col("goes_on") & (F.col("artifact") == F.col("dataset_path"))

    def checkpoint_hops(hops: DataFrame, depth: int) -> DataFrame:
        """Flag chains that continue beyond ``depth``, then checkpoint. Completed chains are never regrouped."""
        is_open = F.bool_or(F.col("goes_on") & (F.col("hop") == depth)).over(
            Window.partitionBy("dataset_path")
        )
        return materialize(hops.withColumn("is_open", is_open))

    current, completed, depth = (
        checkpoint_hops(first_hops.where(~closes_cycle), 1),
        [],
        1,
    )
    while not (
        frontier := current.where(F.col("is_open") & (F.col("hop") == depth))
    ).isEmpty():
        chains = reduce(DataFrame.unionByName, completed, current)
        upstream = chains.select(
            F.col("dataset_path").alias("via"),
            (F.col("hop") + depth).alias("hop"),
            *hop_cols,
        )
        new_hops = (
            frontier.select("dataset_path", F.col("artifact").alias("via"))
            .join(upstream, "via")
            .drop("via")
        )
        extended = (
            current.where("is_open")
            .drop("is_open")
            .unionByName(new_hops.where(~closes_cycle))
        )
        min_hops = (
            extended.repartition("dataset_path")
            .groupBy("dataset_path", *hop_cols)
            .agg(F.min("hop").alias("hop"))
        )
        completed.append(current.where(~F.col("is_open")))
        current, depth = checkpoint_hops(min_hops, 2 * depth), 2 * depth
    chains = reduce(DataFrame.unionByName, completed, current).drop("is_open")

    start_nodes = edges.select(
        "dataset_path",
        F.lit(0).alias("hop"),
        F.col("dataset_path").alias("artifact"),
        "stage",
    )
    return start_nodes.unionByName(chains.drop("goes_on"), allowMissingColumns=True)


def find_raw_origins(folders: DataFrame) -> DataFrame:
    """Return every version derived from a raw input, with that ``raw_input`` and its ``depth`` in hops.

    Each iteration replaces a version's ancestor pointer with that ancestor's own pointer. The loop stops when
    an iteration resolves no version to a raw input, since the remaining ones (e.g. in cycles) can never resolve.
    """
    pointers = materialize(_get_lineage_edges(folders).withColumn("depth", F.lit(1)))
    resolved = pointers.where("input_is_raw")
    while True:
        unresolved = pointers.where(~F.col("input_is_raw"))
        ancestors = resolved.unionByName(unresolved).select(
            F.col("dataset_path").alias("via"),
            "input_path",
            "input_is_raw",
            F.col("depth").alias("further"),
        )
        pointers = materialize(
            unresolved.select(
                "dataset_path", "stage", "depth", F.col("input_path").alias("via")
            )
            .join(ancestors, "via")
            .withColumn("depth", F.col("depth") + F.col("further"))
            .drop("via", "further")
        )
        newly_resolved = pointers.where("input_is_raw")
        if newly_resolved.isEmpty():
            return resolved.select(
                "dataset_path", "stage", F.col("input_path").alias("raw_input"), "depth"
            )
        resolved = resolved.unionByName(newly_resolved)


def correction_impact(folders: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the downstream dataset versions and training runs that correcting each raw input would invalidate."""
    run_counts = runs.groupBy("dataset_path").count()
    return (
        find_raw_origins(folders)
        .join(run_counts, "dataset_path", "left")
        .groupBy("raw_input")
        .agg(
            F.count("*").alias("n_datasets"),
            F.count_if(F.col("stage") == "feature_engineering").alias(
                "n_feature_datasets"
            ),
            F.max("depth").alias("max_depth"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_runs"),
        )
    )
