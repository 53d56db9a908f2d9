"""Exact top-k maximum inner product search.

The candidates are range-partitioned by norm into *slabs*. Each query first searches a fixed number of the
highest-norm vectors to get a score threshold, and is then replicated only to the slabs whose norms are large
enough to reach it. Within a slab, ``norm_buckets`` prunes further. Every step is exact.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapcast.errors import SettingsError
from gapcast.llm.norm_buckets import Bars, min_candidate_norm, find_top_products
from gapcast.llm.scratch import Scratch
from gapcast.llm.vectors import (
    Matches,
    as_matrix,
    rank_top_k,
    search_in_tiles,
    select_valid_vectors,
    max_dimension,
)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    slab_size: int = 16_384,
    seed_size: int = 2048,
) -> DataFrame:
    """Find each query's top ``k`` candidates by inner product, or all candidates if there are fewer.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id, and a query
    never matches the candidate with its own id. Scores are doubles, so they are exact up to 2**53 for integer
    vectors. ``slab_size`` and ``seed_size`` do not affect the result.

    Rows without an integer id, and vectors that are null or have a null or non-finite component, are dropped.
    Rows are deduplicated by id, keeping the lexicographically greatest vector. Lower-dimensional vectors are
    zero-padded. Other columns are ignored, and empty input gives an empty result.
    """
    if min(k, slab_size, seed_size) < 1:
        raise SettingsError("k, slab_size and seed_size must be at least 1")
    with Scratch(queries.sparkSession, "top-k") as scratch:
        valid_queries = scratch.store(select_valid_vectors(queries, id_col, vector_col))
        norm = F.sqrt(
            F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
        )
        vectors = scratch.store(
            select_valid_vectors(candidates, id_col, vector_col).withColumn(
                "length", norm
            )
        )
        dimension = max_dimension(valid_queries, vectors)
        by_norm_desc = (F.desc("length"), "id")

        partitioned_df = vectors.repartitionByRange(
            max(1, math.ceil(vectors.count() / slab_size)), *by_norm_desc
        )
        slabs = scratch.store(partitioned_df.withColumn("cell", F.spark_partition_id()))
        max_norms = (
            slabs.groupBy("cell")
            .agg(F.max("length").alias("length"))
            .toArrow()
            .sort_by("cell")
        )
        seeds = vectors.orderBy(*by_norm_desc).limit(max(seed_size, k + 1)).toArrow()
        active_queries = scratch.store(
            _with_score_thresholds(valid_queries, seeds, max_norms, dimension, k)
        ).where("last_cell >= 0")
        replicated_queries = active_queries.withColumn(
            "cell", F.explode(F.sequence(F.lit(0), "last_cell"))
        )

        def search_slab(query_batch: pa.Table, slab: pa.Table) -> Matches:
            thresholds = Bars(
                query_batch["bar"].to_numpy().copy(),
                query_batch["bar_id"].to_numpy().copy(),
            )
            inputs = [
                (table["id"].to_numpy(), as_matrix(table["vector"], dimension))
                for table in (query_batch, slab)
            ]
            return find_top_products(*inputs[0], thresholds, *inputs[1], k)

        top_k_df = scratch.keep(
            rank_top_k(
                search_in_tiles(
                    replicated_queries, slabs.drop("length"), search_slab, scratch
                ),
                k,
            )
        )
    return top_k_df.select(
        "query_id", "rank", "vec_id", (0 - F.col("cost")).alias("score")
    )


def _with_score_thresholds(
    queries: DataFrame, seeds: pa.Table, max_norms: pa.Table, dimension: int, k: int
) -> DataFrame:
    """Add each query's k-th best match among ``seeds``, and the last slab whose maximum norm could reach that score."""
    broadcast_tables = queries.sparkSession.sparkContext.broadcast((seeds, max_norms))

    def add_thresholds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_table, slab_norms = broadcast_tables.value
        seed_ids = seed_table["id"].to_numpy()
        seed_vectors = as_matrix(seed_table["vector"], dimension)
        cells = np.array([-1, *slab_norms["cell"].to_pylist()], np.int32)
        for batch in batches:
            query_vectors = as_matrix(batch["vector"], dimension)
            thresholds = Bars.lowest(len(batch))
            find_top_products(
                batch["id"].to_numpy(),
                query_vectors,
                thresholds,
                seed_ids,
                seed_vectors,
                k,
            )
            min_norms = min_candidate_norm(
                thresholds.product, np.linalg.norm(query_vectors, axis=1)
            )
            last_cell = cells[
                np.searchsorted(-slab_norms["length"].to_numpy(), -min_norms, "right")
            ]
            yield pa.record_batch(
                [*batch.columns, *thresholds, last_cell], names=schema.names
            )

    schema = StructType(
        [*queries.schema, *StructType.fromDDL("bar double, bar_id long, last_cell int")]
    )
    return queries.mapInArrow(add_thresholds, schema)
