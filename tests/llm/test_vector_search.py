import numpy as np
import pytest

from gapcast.llm import norm_buckets, queries, vectors
from gapcast.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from gapcast.llm.norm_buckets import Bars, find_top_products, within_cones
from gapcast.llm.posting_lists import build_index
from gapcast.llm.queries_sql import TOP_QUANTISED_PRODUCTS_SQL
from gapcast.llm.top_k import top_inner_products
from gapcast.sources.tables import load_table
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import make_dataframe

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
EDGE_CASE_ROWS = [
    (1, [3.0, 0.0]),
    (1, [3.0, 0.0]),
    (2, [0.0, 4.0]),
    (2, [-1.0, 9.0]),
    (3, [3.0]),
    (4, [0.0, 0.0]),
]
EDGE_CASE_ROWS += [
    (5, None),
    (6, [1.0, None]),
    (7, [np.nan, 1.0]),
    (8, [-np.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def top_k_by_brute_force(
    costs: np.ndarray, query_ids: np.ndarray, k: int
) -> list[tuple]:
    """Return ``(query_id, rank, vec_id, cost)`` for the ``k`` lowest-cost vectors per query.

    Vector IDs are the column indices of ``costs``. Self-matches are excluded.
    """
    rows = []
    for query_id, query_costs in zip(query_ids.tolist(), costs):
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(query_costs, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, query_costs[vec_id])
            for rank, vec_id in enumerate(neighbour_ids[:k], 1)
        ]
    return rows


def make_clustered_vectors(n: int) -> np.ndarray:
    """Generate integer-valued vectors with widely varying norms, clustered around a few directions.

    One third of the vectors are identical.
    """
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(12, 8))[rng.integers(12, size=n)] + 0.1 * rng.normal(
        size=(n, 8)
    )
    points = np.floor(10 * rng.lognormal(0, 0.3, (n, 1)) * directions)
    points[::3] = points[0]
    return points


def make_edge_case_table(spark):
    return make_dataframe(
        spark,
        [(*row, 0, 0) for row in EDGE_CASE_ROWS],
        f"{VECTORS_SCHEMA}, id int, vector int",
    )


def test_norm_and_cone_pruning_are_applied_and_preserve_exact_results(monkeypatch):
    points = make_clustered_vectors(30_000)
    ids = np.arange(30_000)
    bucket_query_counts = []
    cone_query_counts = []
    original_search_bucket = norm_buckets._search_bucket
    original_within_cones = within_cones
    monkeypatch.setattr(
        norm_buckets,
        "_search_bucket",
        lambda *args: bucket_query_counts.append(len(args[0]))
        or original_search_bucket(*args),
    )
    monkeypatch.setattr(
        norm_buckets,
        "within_cones",
        lambda *args: cone_query_counts.append(len(args[0]))
        or original_within_cones(*args),
    )
    actual = find_top_products(
        ids[:100], points[:100], Bars.lowest(100), ids, points, 5
    )
    expected = top_k_by_brute_force(-points[:100] @ points.T, ids[:100], 5)
    assert list(zip(*actual)) == [
        (query_id, vec_id, cost) for query_id, _, vec_id, cost in expected
    ]
    assert (
        0 < sum(cone_query_counts) < sum(bucket_query_counts) < 0.3 * 100 * 30_000 / 512
    )


def test_cone_filter_keeps_all_close_directions_with_few_false_positives():
    points = np.random.default_rng(1).normal(size=(400, 5))
    directions = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosines = np.linspace(0.85, 1, 400)
    candidate_mask = np.zeros((400, 400), bool)
    candidate_mask[within_cones(points, cosines, directions)] = True
    assert (
        candidate_mask[directions @ directions.T >= cosines[:, None]].all()
        and candidate_mask.mean() < 0.2
    )


def test_top_inner_products_match_brute_force_across_slabs_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(vectors, "_QUERIES_PER_TILE", 40)
    points = make_clustered_vectors(2000)
    points[20], points[40] = 0, -points[0]
    vectors_df = make_dataframe(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    actual = top_inner_products(
        vectors_df.where("vec_id % 20 = 0"), vectors_df, 7, slab_size=300, seed_size=10
    ).collect()
    expected = top_k_by_brute_force(-points[::20] @ points.T, np.arange(0, 2000, 20), 7)
    assert sorted(map(tuple, actual)) == [(*row[:3], -row[3]) for row in expected]


def test_top_inner_products_handles_edge_case_rows(spark):
    vectors_df = make_edge_case_table(spark)
    actual = top_inner_products(
        vectors_df.where("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)"), vectors_df, 20
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, 1, 3, 9.0),
        (1, 2, 2, 0.0),
        (1, 3, 4, 0.0),
    ]
    assert top_inner_products(vectors_df, vectors_df.limit(0), 20).collect() == []


def test_quantised_products_match_reference_sql(spark, data_root):
    actual = queries.top_quantised_products(spark, data_root / "sf0.01").toArrow()
    assert_same_rows(actual, run_sql(TOP_QUANTISED_PRODUCTS_SQL, data_root / "sf0.01"))


def test_posting_lists_are_balanced_and_graph_search_finds_nearest_centroids():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(20_000, 8)) * rng.choice([1, 4], size=(20_000, 1))
    graph = CentroidGraph.of(fit_balanced_centroids(points, 200, rng))
    nearest = squared_distances(points, graph.centroids).argmin(axis=1)
    assert np.bincount(nearest).max() < 3 * 100
    assert (graph.search(points[:500], 8)[0][:, 0] == nearest[:500]).mean() > 0.98
    assert 1 < graph.homes(points, 4, 0.1)[1].sum(axis=1).mean() < 4


def test_neighbour_search_handles_heavily_duplicated_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "_VECTORS_PER_TILE", 300)
    points = make_clustered_vectors(4500)
    vectors_df = make_dataframe(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors_df)
    actual = set(
        map(tuple, index.search(vectors_df.where("vec_id % 20 = 0")).collect())
    )
    expected = top_k_by_brute_force(
        np.sqrt(squared_distances(points[::20], points)), np.arange(0, 4500, 20), 10
    )
    assert (
        len(actual) == len(expected)
        and {row for row in expected if row[0] % 3 == 0} <= actual
    )
    assert len(
        {(q, v, d) for q, _, v, d in actual} & {(q, v, d) for q, _, v, d in expected}
    ) > 0.93 * len(expected)
    assert (
        index.postings.count() == 4500
        and index.probing.cells(points)[1].sum(axis=1).mean() < 10
    )


def test_neighbour_search_handles_edge_case_rows(spark):
    vectors_df = make_edge_case_table(spark)
    actual = (
        build_index(vectors_df)
        .search(vectors_df.where("vec_id IS NULL OR vec_id != 3"))
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (1, 1, 3, 0.0),
        (1, 2, 2, 5.0),
        (2, 1, 1, 5.0),
        (2, 2, 3, 5.0),
    ]
    assert build_index(vectors_df.limit(0)).search(vectors_df).collect() == []


def test_nearest_embeddings_meets_recall_threshold(spark, data_root):
    embeddings_pdf = (
        load_table(spark, data_root / "sf0.1", "embeddings")
        .orderBy("vec_id")
        .toPandas()
    )
    points = np.stack(embeddings_pdf.embedding).astype(float)
    distances = np.linalg.norm(points[::100, None] - points, axis=2)
    expected = {
        (row[0], row[2])
        for row in top_k_by_brute_force(distances, embeddings_pdf.vec_id[::100], 10)
    }
    actual = queries.nearest_embeddings(spark, data_root / "sf0.1").collect()
    assert all(
        row.score
        == pytest.approx(distances[row.query_id // 100, row.vec_id], rel=1e-14)
        for row in actual
    )
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.93 * len(
        expected
    )
