"""In-memory part of the nearest-neighbour index: a proximity graph over the centroids of balanced clusters."""

from dataclasses import dataclass

import numpy as np

_SPLIT_STEPS = 8
_GRAPH_NEIGHBOURS = 16
_ROWS_PER_BATCH = 512


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances. Fast, but rounding error scales with the rows' squared norms."""
    return np.maximum(
        np.vecdot(left, left)[:, None] + np.vecdot(right, right) - 2 * left @ right.T, 0
    )


def fit_balanced_centroids(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centroids by bisecting k-means, shifting each split boundary to keep the cluster sizes equal."""
    if n_clusters == 1:
        return points.mean(axis=0, keepdims=True)
    left_size = len(points) * (n_clusters // 2) // n_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(_SPLIT_STEPS):
        left, right = np.split(
            points[np.argpartition(points @ direction, left_size)], [left_size]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return np.vstack(
        [
            fit_balanced_centroids(left, n_clusters // 2, rng),
            fit_balanced_centroids(right, n_clusters - n_clusters // 2, rng),
        ]
    )


@dataclass(frozen=True)
class CentroidGraph:
    """Nearest-neighbour graph of centroids, with skip links at index offsets 1, 2, 4, ... to keep all paths short.

    Distances are scaled by the target centroid's neighbourhood radius; otherwise outliers would have no incoming edges.
    """

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> "CentroidGraph":
        n_centroids, links = len(centroids), []
        strides = 1 << np.arange((n_centroids - 1).bit_length())
        kth = min(_GRAPH_NEIGHBOURS, n_centroids - 1)
        radius = np.zeros(n_centroids)
        for rows in _batch_indices(n_centroids):
            radius[rows] = np.partition(
                squared_distances(centroids[rows], centroids), kth, axis=1
            )[:, kth]
        for rows in _batch_indices(n_centroids):
            distances = squared_distances(centroids[rows], centroids) / (
                radius + 1e-100
            )
            local_rows = np.arange(len(rows))
            distances[local_rows[:, None], (rows[:, None] + strides) % n_centroids] = -1
            distances[local_rows, rows] = np.inf
            links.append(
                np.argsort(distances, axis=1, kind="stable")[
                    :, : _GRAPH_NEIGHBOURS + len(strides)
                ].copy()
            )
        return cls(centroids, np.vstack(links))

    def homes(
        self, vectors: np.ndarray, replicas: int, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``replicas`` nearest centroids and a mask of those within ``1 + margin`` times the minimum distance."""
        results = []
        for rows in _batch_indices(len(vectors)):
            sq_distances = squared_distances(vectors[rows], self.centroids)
            nearest = np.argpartition(
                sq_distances, min(replicas, len(self.centroids)) - 1, axis=1
            )[:, :replicas].copy()
            sq_distances = np.take_along_axis(sq_distances, nearest, axis=1)
            results.append(
                (
                    nearest,
                    sq_distances
                    <= (1 + margin) ** 2 * sq_distances.min(axis=1, keepdims=True),
                )
            )
        return tuple(map(np.vstack, zip(*results)))

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam_width`` nearest centroids found by best-first search, in order, with their distances."""
        results = [
            self._walk(queries[rows], min(beam_width, len(self.centroids)))
            for rows in _batch_indices(len(queries))
        ]
        return tuple(map(np.vstack, zip(*results)))

    def _walk(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.zeros((len(queries), beam_width), np.int64)
        distances = np.full((len(queries), beam_width), np.inf)
        distances[:, 0] = np.linalg.norm(queries - self.centroids[0], axis=1)
        frontier = np.isfinite(distances)
        visited = np.zeros((len(queries), len(self.centroids)), bool)
        visited[:, 0] = True
        while len(active := np.flatnonzero(frontier.any(axis=1))):
            next_idx = active, frontier[active].argmax(axis=1)
            frontier[next_idx], neighbours = False, self.links[nodes[next_idx]]
            is_new = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            deltas = self.centroids[neighbours] - queries[active, None]
            new_distances = np.where(is_new, np.sqrt(np.vecdot(deltas, deltas)), np.inf)
            best = np.argsort(
                np.hstack([distances[active], new_distances]), axis=1, kind="stable"
            )[:, :beam_width]
            for current, candidates in (
                (nodes, neighbours),
                (distances, new_distances),
                (frontier, is_new),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], candidates]), best, axis=1
                )
        return nodes, distances


def _batch_indices(n_rows: int) -> list[np.ndarray]:
    return np.array_split(np.arange(n_rows), max(1, -(-n_rows // _ROWS_PER_BATCH)))
