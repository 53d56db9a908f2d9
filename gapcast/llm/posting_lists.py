"""Approximate nearest neighbour search over balanced posting lists (Chen et al., 2021).

Centroids of balanced clusters are fitted on a bounded sample. Each vector is assigned to its nearest
centroid and, if it lies near a boundary, replicated to the next nearest. A query searches the centroid
graph, prunes centroids by their distance relative to the nearest, and scans the remaining posting lists
exactly. Probe settings are calibrated by measuring recall against brute force on sample queries.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcast.errors import SettingsError
from gapcast.functions.draws import random_bits, uniform
from gapcast.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from gapcast.llm.ragged import to_list_array, lengths_to_offsets
from gapcast.llm.scratch import Scratch
from gapcast.llm.vectors import (
    MATCH_SCHEMA,
    Matches,
    as_matrix,
    compute_pair_metric,
    rank_top_k,
    search_in_tiles,
    select_valid_vectors,
    max_dimension,
)

_MIN_PROBES = 4
_DISTANCES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and calibrating the index.

    An index of n vectors has about sqrt(n) posting lists, capped at ``max_lists`` and fitted on ``sample_size``
    rows. A vector is assigned to up to ``replicas`` centroids within ``1 + margin`` times the distance to its
    nearest. Probing is calibrated to reach ``recall`` at ``k`` on ``test_queries`` sampled rows.
    """

    k: int = 10
    recall: float = 0.98
    replicas: int = 4
    margin: float = 0.1
    max_lists: int = 4096
    sample_size: int = 100_000
    test_queries: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        counts = (
            self.k,
            self.replicas,
            self.max_lists,
            self.sample_size,
            self.test_queries,
        )
        if min(counts) < 1 or self.margin < 0 or not 0 < self.recall <= 1:
            raise SettingsError(
                "Counts must be at least 1, the margin 0 or more, and the recall above 0 and at most 1"
            )


@dataclass(frozen=True)
class ProbeSettings:
    """Beam search settings: keep ``beam`` centroids and probe those within ``ratio`` times the nearest distance."""

    graph: CentroidGraph
    beam: int = _MIN_PROBES
    ratio: float = 1.0
    measured_recall: float = 1.0

    def ratios(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells, distances = self.graph.search(queries, self.beam)
        ratios = distances / np.maximum(distances[:, :1], 1e-100)
        ratios[:, :_MIN_PROBES] = 1
        return cells, ratios

    def cells(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells, ratios = self.ratios(queries[:, : self.graph.centroids.shape[1]])
        return cells, ratios <= self.ratio


@dataclass(frozen=True)
class PostingIndex:
    """An inverted file index. ``postings`` has one row per vector, with its ``id`` and assigned ``cells`` (posting lists)."""

    postings: DataFrame
    probing: ProbeSettings
    k: int

    def search(
        self,
        queries: DataFrame,
        *,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is the
        exact Euclidean distance in double precision, and ties are broken by the smaller id. A query never
        matches the vector with its own id. Invalid and duplicate rows are handled as in :func:`build_index`.
        """
        with Scratch(queries.sparkSession, "neighbours") as scratch:
            valid_queries = scratch.store(
                _filter_indexable_vectors(queries, id_col, vector_col)
            )
            dim = max(
                max_dimension(valid_queries), self.probing.graph.centroids.shape[1]
            )
            k = self.k
            probes = scratch.store(
                valid_queries.withColumn(
                    "cells", _assign_cells(valid_queries, self.probing.cells, dim)
                )
            )
            join_sides = (
                df.select("id", "vector", F.explode("cells").alias("cell"))
                for df in (probes, self.postings)
            )
            matches = search_in_tiles(
                *join_sides,
                lambda left, right: brute_force_knn(left, right, dim, k),
                scratch,
            )
            return scratch.keep(rank_top_k(matches, k)).select(
                "query_id", "rank", "vec_id", F.col("cost").alias("score")
            )


def build_index(
    df: DataFrame,
    settings: IndexSettings = IndexSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> PostingIndex:
    """Build an index over all rows. Sampling is used only for the centroids and the test queries.

    Rows without an integer id are dropped, as are vectors that are null, all zero or contain a null or
    non-finite component. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are
    zero-padded. Other columns are ignored, and an index built on an empty table returns no matches.
    """
    with Scratch(df.sparkSession, "index") as scratch:
        vectors = scratch.store(_filter_indexable_vectors(df, id_col, vector_col))
        n_vectors = vectors.count()
        dim = max_dimension(vectors)
        presampled = vectors.where(
            uniform(settings.seed, "index sample", "id") * n_vectors
            < settings.sample_size + 10
        )
        sample = (
            presampled.orderBy(random_bits(settings.seed, "sample order", "id"))
            .limit(settings.sample_size)
            .toArrow()
        )
        points = as_matrix(sample["vector"], dim) if len(sample) else np.zeros((1, dim))
        n_lists = min(math.isqrt(n_vectors) + 1, settings.max_lists, len(points))
        centroids = fit_balanced_centroids(
            points, n_lists, np.random.default_rng(settings.seed)
        )
        graph = CentroidGraph.of(np.unique(centroids, axis=0))

        assigned_cells = _assign_cells(
            vectors,
            partial(graph.homes, replicas=settings.replicas, margin=settings.margin),
            dim,
        )
        postings = scratch.keep(vectors.withColumn("cells", assigned_cells))
    return PostingIndex(
        postings,
        _calibrate_probing(graph, postings, sample[: settings.test_queries], settings),
        settings.k,
    )


def brute_force_knn(queries: pa.Table, vectors: pa.Table, dim: int, k: int) -> Matches:
    """Find the exact ``k`` nearest neighbours: prune candidates with a matrix product, then compute exact distances."""
    query_ids = queries["id"].to_numpy()
    vec_ids = vectors["id"].to_numpy()
    query_matrix = as_matrix(queries["vector"], dim)
    matrix = as_matrix(vectors["vector"], dim)
    tolerance = 1e-12 * (
        np.vecdot(query_matrix, query_matrix) + np.vecdot(matrix, matrix).max()
    )
    kth = min(k, len(vec_ids) - 1)
    batch_size = max(1, _DISTANCES_PER_BATCH // len(vec_ids))
    results = []
    for start in range(0, len(query_matrix), batch_size):
        sq_distances = squared_distances(
            query_matrix[start : start + batch_size], matrix
        )
        threshold = (
            np.partition(sq_distances, kth, axis=1)[:, kth]
            + tolerance[start : start + batch_size]
        )
        rows, cols = np.nonzero(sq_distances <= threshold[:, None])
        distances = compute_pair_metric(
            lambda a, b: np.linalg.norm(a - b, axis=1),
            query_matrix,
            start + rows,
            matrix,
            cols,
        )
        matches = Matches(query_ids[start + rows], vec_ids[cols], distances)
        results.append(matches.where(matches.query_id != matches.vec_id).best(k))
    return Matches.of_all(results)


def _filter_indexable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return select_valid_vectors(
        df.where(F.exists(vector_col, lambda component: component != 0)),
        id_col,
        vector_col,
    )


def _assign_cells(
    df: DataFrame,
    selector: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    dim: int,
) -> Column:
    """Return a column with the cells selected for each vector.

    ``selector`` returns candidate cells and a selection mask. It is broadcast with the centroid graph
    it references, whose size is bounded.
    """
    broadcast_selector = df.sparkSession.sparkContext.broadcast(selector)

    @F.arrow_udf("array<long>")
    def choose_cells(vectors: pa.Array) -> pa.Array:
        cells, mask = broadcast_selector.value(as_matrix(vectors, dim))
        return to_list_array(cells[mask], lengths_to_offsets(mask.sum(axis=1)))

    return choose_cells("vector")


def _calibrate_probing(
    graph: CentroidGraph,
    postings: DataFrame,
    queries: pa.Table,
    settings: IndexSettings,
) -> ProbeSettings:
    """Find the smallest beam width, then the smallest ratio, at which the test queries reach the target recall."""
    dim = graph.centroids.shape[1]
    probing = ProbeSettings(graph)
    queries = queries.sort_by("id")

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from brute_force_knn(
                queries, batch, dim, settings.k
            ).table().to_batches()

    ground_truth = F.broadcast(
        rank_top_k(
            postings.select("id", "vector").mapInArrow(search_batches, MATCH_SCHEMA),
            settings.k,
        )
    )
    neighbours = (
        postings.join(ground_truth, F.col("id") == F.col("vec_id"))
        .select("query_id", "cells")
        .collect()
    )
    query_idx_by_id = {
        query_id: idx for idx, query_id in enumerate(queries["id"].to_pylist())
    }
    # Require perfect recall when every row is a test query.
    target_recall = settings.recall if len(queries) == settings.test_queries else 1.0
    while neighbours:
        cells, ratios = probing.ratios(as_matrix(queries["vector"], dim))
        cell_ratios = np.full((len(queries), len(graph.centroids)), np.inf)
        np.put_along_axis(cell_ratios, cells, ratios, axis=1)
        required_ratios = np.sort(
            [
                cell_ratios[query_idx_by_id[row.query_id], row.cells].min()
                for row in neighbours
            ]
        )
        if np.isfinite(
            ratio := required_ratios[
                math.ceil(target_recall * len(required_ratios)) - 1
            ]
        ):
            return replace(
                probing,
                ratio=float(ratio),
                measured_recall=float(np.mean(required_ratios <= ratio)),
            )
        probing = replace(probing, beam=probing.beam * 3 // 2)
    return probing
