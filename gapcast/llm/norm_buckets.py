"""Exact top-k maximum inner product search over vectors bucketed by norm (Teflioudi et al., 2015).

To reach the inner product threshold ``bar``, a vector in a bucket with maximum norm ``l`` needs a cosine similarity
with the query ``q`` of at least ``bar / (|q| l)``. This local threshold selects a strategy per query and bucket:

- if it exceeds 1, the bucket and all later ones are skipped;
- if it is high, each coordinate of the normalised vector must lie within an interval (*coordinate pruning*);
- otherwise only vectors whose norm is too small to reach ``bar`` at any angle are pruned (*length pruning*).

Inner products are computed for the remaining candidates, and ``bar`` is raised to the k-th best found so far.
"""

from typing import NamedTuple

import numpy as np

from gapcast.llm.ragged import parent_indices, ranges, run_lengths
from gapcast.llm.vectors import Matches, compute_pair_metric

_BUCKET_SIZE = 512
_QUERIES_PER_BATCH = 1024
_COORDINATE_PRUNING_MIN_COSINE = 0.85
_FOCUS_COORDINATES = 3
# Relax every bound by this much so that floating-point error can only add candidates.
_TOLERANCE = 1e-6


class Bars(NamedTuple):
    """Per-query thresholds: the minimum inner product, and the largest vector id accepted on a tie."""

    product: np.ndarray
    vec_id: np.ndarray

    @classmethod
    def lowest(cls, n_queries: int) -> "Bars":
        return cls(
            np.full(n_queries, -np.inf), np.full(n_queries, np.iinfo(np.int64).max)
        )


def find_top_products(
    query_ids: np.ndarray,
    queries: np.ndarray,
    thresholds: Bars,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Matches:
    """Return each query's top ``k`` matches that meet its threshold, with the negated inner product as the cost.

    ``thresholds`` is tightened in place.
    """
    norms = np.linalg.norm(vectors, axis=1)
    order = np.lexsort((ids, -norms))
    buckets = [
        order[start : start + _BUCKET_SIZE]
        for start in range(0, len(order), _BUCKET_SIZE)
    ]
    query_norms = np.linalg.norm(queries, axis=1)
    results = []
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        active = np.arange(start, min(start + _QUERIES_PER_BATCH, len(queries)))
        top_k = Matches()
        for bucket in buckets:
            min_norms = min_candidate_norm(
                thresholds.product[active], query_norms[active]
            )
            active = active[min_norms <= norms[bucket[0]]]
            min_norms = min_norms[min_norms <= norms[bucket[0]]]
            if not len(active):
                break
            matches = _search_bucket(
                queries[active],
                min_norms,
                thresholds.product[active],
                vectors[bucket],
                norms[bucket],
            )
            query_idx = active[matches.query_id]
            vec_id = ids[bucket[matches.vec_id]]
            meets_threshold = (-matches.cost > thresholds.product[query_idx]) | (
                vec_id <= thresholds.vec_id[query_idx]
            )
            candidates = Matches(query_idx, vec_id, matches.cost).where(
                meets_threshold & (vec_id != query_ids[query_idx])
            )
            top_k = Matches.of_all([top_k, candidates]).best(k)
            kth_best = top_k.where(ranges(0, run_lengths(top_k.query_id)) == k - 1)
            (
                thresholds.product[kth_best.query_id],
                thresholds.vec_id[kth_best.query_id],
            ) = (-kth_best.cost, kth_best.vec_id)
        results.append(top_k._replace(query_id=query_ids[top_k.query_id]))
    return Matches.of_all(results)


def min_candidate_norm(bar: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
    """Return the minimum norm a vector needs to reach each query's inner product threshold ``bar``."""
    return np.divide(
        bar * (1 - _TOLERANCE), query_norms, out=np.zeros(len(bar)), where=bar > 0
    )


def _search_bucket(
    queries: np.ndarray,
    needed: np.ndarray,
    bar: np.ndarray,
    vectors: np.ndarray,
    lengths: np.ndarray,
) -> Matches:
    """Return the index pairs whose inner product is at least ``bar``. ``vectors`` must be sorted by descending norm."""
    use_coord_pruning = needed > _COORDINATE_PRUNING_MIN_COSINE * lengths[0]
    length_rows = np.flatnonzero(~use_coord_pruning)
    coord_rows = np.flatnonzero(use_coord_pruning)
    results = []
    if len(length_rows):
        products = (
            queries[length_rows] @ vectors[lengths >= needed[length_rows].min()].T
        )
        query_idx, vector_idx = np.nonzero(products >= bar[length_rows, None])
        results.append(
            Matches(
                length_rows[query_idx], vector_idx, -products[query_idx, vector_idx]
            )
        )
    if len(coord_rows):
        directions = vectors[lengths > 0] / lengths[lengths > 0, None]
        query_idx, vector_idx = within_cones(
            queries[coord_rows], needed[coord_rows] / lengths[0], directions
        )
        products = compute_pair_metric(
            np.vecdot, queries, coord_rows[query_idx], vectors, vector_idx
        )
        results.append(
            Matches(coord_rows[query_idx], vector_idx, -products).where(
                products >= bar[coord_rows[query_idx]]
            )
        )
    return Matches.of_all(results)


def within_cones(
    queries: np.ndarray, cosines: np.ndarray, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs that may meet the ``cosines`` thresholds, pruning on each query's largest coordinates.

    If two directions are within a given angle, their angles to any axis differ by at most that angle.
    Each query range-scans the sorted coordinates on its most selective interval, then filters on the others.
    """
    focus_dims = np.argsort(-np.abs(queries), axis=1)[:, :_FOCUS_COORDINATES]
    coordinates = np.take_along_axis(queries, focus_dims, axis=1) / np.linalg.norm(
        queries, axis=1, keepdims=True
    )
    axis_angle = np.arccos(coordinates.clip(-1, 1))
    max_angle = np.arccos(cosines)[:, None]
    low = np.cos(np.minimum(axis_angle + max_angle, np.pi)) - _TOLERANCE
    high = np.cos(np.maximum(axis_angle - max_angle, 0)) + _TOLERANCE

    # Offset coordinate c by 4c so that a single sorted array can index all coordinates.
    shifted = (directions + 4 * np.arange(directions.shape[1])).ravel()
    order = np.argsort(shifted)
    starts, stops = (
        np.searchsorted(shifted[order], bound + 4 * focus_dims) for bound in (low, high)
    )
    most_selective = np.arange(len(queries)), (stops - starts).argmin(axis=1)
    counts = (stops - starts)[most_selective]
    query_idx = parent_indices(counts)
    vector_idx = order[ranges(starts[most_selective], counts)] // directions.shape[1]
    values = directions[vector_idx[:, None], focus_dims[query_idx]]
    in_bounds = ((low[query_idx] <= values) & (values <= high[query_idx])).all(axis=1)
    return query_idx[in_bounds], vector_idx[in_bounds]
