"""Task-local cell assignment and traversal for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantized with its own codebook, and a *cell* is a pair of centroids. K centroids per half
therefore give K * K cells with only 2K comparisons.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush, heapreplace

import numpy as np

_DISTANCES_PER_BATCH = 1 << 20


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(
        points, len(points) * len(centroids) // _DISTANCES_PER_BATCH + 1
    )
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, max_centroids: int, iterations: int) -> np.ndarray:
    """Fit up to ``max_centroids`` centroids to the deduplicated points using Lloyd's algorithm."""
    unique_points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(unique_points)[:max_centroids]
    for _ in range(iterations):
        assignments = _nearest_centroids(unique_points, centroids)
        cluster_sums = np.zeros_like(centroids)
        np.add.at(cluster_sums, assignments, unique_points)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.divide(cluster_sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids


@dataclass(frozen=True)
class ProductGrid:
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int, iterations: int) -> "ProductGrid":
        return cls(
            *(
                _fit_kmeans(subvectors, centroids, iterations)
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def __len__(self) -> int:
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        first_codes, second_codes = map(
            _nearest_centroids, _split_subvectors(vectors), (self.first, self.second)
        )
        return (first_codes * len(self.second) + second_codes).astype(np.int32)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. Centroid distance is the negative inner product with the query subvector.

        With both codebooks sorted by distance, the summed distances are non-decreasing along rows and columns.
        A min-heap holds the next cell of each active row.
        """
        distances = [
            -(codebook @ subvector)
            for codebook, subvector in zip(
                (self.first, self.second), _split_subvectors(query)
            )
        ]
        row_codes, column_codes = (
            axis_distances.argsort(kind="stable").tolist()
            for axis_distances in distances
        )
        row_distances, column_distances = (
            np.sort(axis_distances).tolist() for axis_distances in distances
        )
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        n_rows = len(row_codes)
        n_columns = len(column_codes)
        while heap:
            _, row, column = heap[0]
            yield row_codes[row] * n_columns + column_codes[column]
            if column + 1 < n_columns:
                heapreplace(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            else:
                heappop(heap)
            if column == 0 and row + 1 < n_rows:
                heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )
