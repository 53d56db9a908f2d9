"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.llm.scratch import Scratch
from gapcast.llm.spread import join_salted


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Given edges ``(high, low)`` with ``high > low``, return one edge from each node to its component's smallest node.

    The smallest node itself has no output row. A chain of n nodes converges in about log n iterations, and a
    node's neighbours are never collected into a single adjacency list.
    """
    while True:
        edges = scratch.store(edges.distinct())
        node_stats = scratch.store(_compute_node_stats(edges))
        if node_stats.where("downward > 0 AND degree > 1").isEmpty():
            return edges
        edges = scratch.store(_large_star(edges, node_stats).distinct())
        edges = _small_star(edges, scratch.store(_compute_node_stats(edges)))


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's degree, its number of smaller neighbours, and the minimum id among itself and its neighbours."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    n_smaller = F.count_if(F.col("low") < F.col("node")).alias("downward")
    return endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), n_smaller, F.min("low").alias("least")
    )


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = join_salted(
        edges, node_stats.withColumnRenamed("node", "low"), "low", "degree", "high"
    )
    return joined.select("high", F.col("least").alias("low"))


def _small_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest node in its neighbourhood."""
    joined = join_salted(
        edges, node_stats.withColumnRenamed("node", "high"), "high", "degree", "low"
    )
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")
