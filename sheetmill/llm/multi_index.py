"""Cell assignment and traversal for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with a separate codebook. A *cell* is a pair of centroids, so two
codebooks of k centroids partition the space into k * k cells.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from sheetmill.storage.task_files import register_pickle_by_value

_KMEANS_ITERATIONS = 12


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of L2-normalised vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int, seed: int) -> "Codebooks":
        rng = np.random.default_rng(seed)
        return cls(
            *(_kmeans(half, n_centroids, rng) for half in _normalise_and_split(sample))
        )

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        first_dists, second_dists = self._distances(vectors)
        return first_dists.argmin(axis=1) * len(self.second) + second_dists.argmin(
            axis=1
        )

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells in ascending order of summed distance to their two centroids.

        With both codebooks sorted by distance, a pair can only be next once its predecessor has
        been visited, so the heap only needs to hold the frontier.
        """
        first_dists, second_dists = (
            distances[0] for distances in self._distances(query[None])
        )
        rows = first_dists.argsort(kind="stable")
        columns = second_dists.argsort(kind="stable")
        row_dists = first_dists[rows].tolist()
        column_dists = second_dists[columns].tolist()
        rows = (rows * len(columns)).tolist()
        columns = columns.tolist()
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier,
                    (row_dists[row] + column_dists[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0)
                )

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        halves = zip(_normalise_and_split(vectors), (self.first, self.second))
        return [_squared_distances(half, centroids) for half, centroids in halves]


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise the vectors, so Euclidean and cosine distance give the same ranking."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _normalise_and_split(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(unit(vectors), 2, axis=1)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:n_clusters]]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        random_points = points[rng.integers(len(points), size=len(centroids))]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), random_points
        )
    return centroids


register_pickle_by_value(__name__)
