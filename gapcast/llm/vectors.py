"""Shared utilities for the two vector searches: input cleaning, bounded-size tiling and match ranking.

A *match* is a row of ``query_id``, ``vec_id`` and ``cost``; lower costs rank first, and ties go to the smaller id.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapcast.llm.ragged import ranges, run_start_mask, run_lengths
from gapcast.llm.scratch import Scratch

MATCH_SCHEMA = "query_id long, vec_id long, cost double"

_QUERIES_PER_TILE = 8192
_VECTORS_PER_TILE = 32_768
_PAIRS_PER_BATCH = 1 << 14


class Matches(NamedTuple):
    query_id: np.ndarray = np.empty(0, np.int64)
    vec_id: np.ndarray = np.empty(0, np.int64)
    cost: np.ndarray = np.empty(0)

    @classmethod
    def of_all(cls, batches: Iterable["Matches"]) -> "Matches":
        return cls(*map(np.concatenate, zip(cls(), *batches)))

    def where(self, selector: np.ndarray) -> "Matches":
        return Matches(*(column[selector] for column in self))

    def best(self, k: int) -> "Matches":
        """Return the top ``k`` distinct matches for each query, in rank order."""
        ordered = self.where(np.lexsort((self.vec_id, self.cost, self.query_id)))
        distinct = ordered.where(
            run_start_mask(ordered.query_id) | run_start_mask(ordered.vec_id)
        )
        return distinct.where(ranges(0, run_lengths(distinct.query_id)) < k)

    def table(self) -> pa.Table:
        return pa.table(self._asdict())


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with an id and only finite components, keeping the max vector per id."""
    vectors = df.select(F.col(id_col).cast("long"), vector_col).toDF("id", "vector")
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    return (
        vectors.where(F.isnotnull("id") & is_finite)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def max_dimension(*dfs: DataFrame) -> int:
    return max(df.agg(F.max(F.size("vector"))).first()[0] or 1 for df in dfs)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert the vectors to rows of a float64 matrix, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def compute_pair_metric(
    metric: Callable[[np.ndarray, np.ndarray], np.ndarray],
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute ``metric`` for the given row pairs in batches of bounded size."""
    batches = (
        slice(start, start + _PAIRS_PER_BATCH)
        for start in range(0, len(left_indices), _PAIRS_PER_BATCH)
    )
    return np.concatenate(
        [
            [],
            *(
                metric(left[left_indices[batch]], right[right_indices[batch]])
                for batch in batches
            ),
        ]
    )


def search_in_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    search: Callable[[pa.Table, pa.Table], Matches],
    scratch: Scratch,
) -> DataFrame:
    """Apply ``search`` to queries and vectors cogrouped by ``cell``, splitting large cells into bounded-size tiles."""

    def count_salts(df: DataFrame, rows_per_tile: int, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / rows_per_tile).alias(output_col)
        )

    def group_by_tile(df: DataFrame, salt_axis: str, replica_axis: str):
        tile_cols = {
            salt_axis: F.pmod(F.xxhash64("id"), F.col(salt_axis)),
            replica_axis: F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1)),
        }
        return (
            df.join(grid, "cell")
            .withColumns(tile_cols)
            .groupBy("cell", "row", "column")
        )

    def search_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        return (
            search(tile_queries, tile_vectors)
            if len(tile_queries) and len(tile_vectors)
            else Matches()
        ).table()

    grid_rows = count_salts(queries, _QUERIES_PER_TILE, "row")
    grid_cols = count_salts(vectors, _VECTORS_PER_TILE, "column")
    grid = scratch.store(grid_rows.join(grid_cols, "cell"))
    return (
        group_by_tile(queries, "row", "column")
        .cogroup(group_by_tile(vectors, "column", "row"))
        .applyInArrow(search_tile, MATCH_SCHEMA)
    )


def rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` distinct matches with a 1-based ``rank``. Tasks shuffle only their local top k."""
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy("cost", "vec_id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k).distinct()
