"""Coarse clustering of vectors into cells by direction, with bounds for routing queries to cells.

The angle between a query and any vector in a cell is at least the query's angle to the centroid
minus the cell's radius. Combined with the cell's norm range, this bounds every inner product, so
pruning a cell never loses a neighbour.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from pennantry.llm.ragged import Ragged, enumerate_rows

# Allowance for floating-point error in an inner product of unit vectors.
ROUNDING_TOLERANCE = 1e-4
ROWS_PER_BATCH = 512
# Minimum average number of sampled rows per centroid.
SAMPLES_PER_CELL = 8


@dataclass(frozen=True)
class CellConfig:
    """Clustering settings: one cell per ``rows_per_cell`` vectors, capped at ``most`` cells.

    Centroids are fitted on a sample of about ``sample_components`` vector components. These limits
    affect how much a search can prune, not its results.
    """

    rows_per_cell: int = 256
    most: int = 4096
    sample_components: int = 2**22
    iterations: int = 4

    def fit(
        self, unit_vectors: np.ndarray, fraction: float, total_rows: int
    ) -> np.ndarray:
        """Fit centroids to sampled unit vectors that represent ``fraction`` of ``total_rows``.

        Spherical k-means is initialized by farthest-point sampling to keep the largest radius
        small. Centroids are ordered by proximity so that neighbouring cells are stored together.
        """
        target_cells = fraction * min(total_rows / self.rows_per_cell, self.most)
        num_cells = math.ceil(min(target_cells, len(unit_vectors) / SAMPLES_PER_CELL))
        unit_vectors = unit_vectors.astype(np.float32)
        centroids = _farthest_point_sample(unit_vectors, num_cells)
        for _ in range(self.iterations):
            sums = np.zeros(centroids.shape)
            np.add.at(
                sums,
                nearest_centroid(unit_vectors, centroids),
                unit_vectors.astype(float),
            )
            is_nonzero = sums.any(axis=1)
            centroids[is_nonzero] = normalize(sums[is_nonzero])[0]
        return normalize(_order_by_proximity(centroids).astype(float))[0]


class CellLayout(NamedTuple):
    """The cells for vectors of one dimensionality, and the block range that each cell spans."""

    centroids: np.ndarray
    least_cosine: np.ndarray
    least_norm: np.ndarray
    most_norm: np.ndarray
    start: np.ndarray
    width: np.ndarray

    def home_blocks(
        self, unit_queries: np.ndarray, random_values: np.ndarray
    ) -> np.ndarray:
        """Pick one block of each query's nearest cell, using its random value between 0 and 1."""
        cell_idx = nearest_centroid(unit_queries, self.centroids)
        return (self.start[cell_idx] + random_values * self.width[cell_idx]).astype(
            np.int64
        )

    def blocks_in_reach(
        self, unit_queries: np.ndarray, norms: np.ndarray, min_scores: np.ndarray
    ) -> Ragged:
        """Return, per query, the blocks of all cells whose upper bound meets its minimum score."""
        cosines = np.clip(unit_queries @ self.centroids.T, -1, 1)
        radius = np.arccos(np.clip(self.least_cosine, -1, 1))
        max_cosines = (
            np.cos(np.maximum(np.arccos(cosines) - radius, 0)) + ROUNDING_TOLERANCE
        )
        bounds = (
            max_cosines
            * np.where(max_cosines > 0, self.most_norm, self.least_norm)
            * norms[:, None]
        )
        query_idx, cell_idx = np.nonzero(bounds >= min_scores[:, None])
        first_block, last_block = np.array(
            [self.start, self.start + self.width]
        ).astype(np.int64)[:, cell_idx]
        first_block[1:] += (query_idx[1:] == query_idx[:-1]) & (
            first_block[1:] == last_block[:-1]
        )
        range_idx, offset = enumerate_rows(last_block - first_block + 1)
        counts = np.bincount(query_idx[range_idx], minlength=len(unit_queries))
        return Ragged.of_lengths(first_block[range_idx] + offset, counts)


def nearest_centroid(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(unit_vectors, len(unit_vectors) // ROWS_PER_BATCH + 1)
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def normalize(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms, rescaling first to avoid underflow and overflow."""
    max_abs = abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / max_abs
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / norms, (norms * max_abs).ravel()


def _farthest_point_sample(unit_vectors: np.ndarray, count: int) -> np.ndarray:
    selected = []
    max_similarity = np.full(len(unit_vectors), -np.inf, np.float32)
    while len(selected) < count and max_similarity.min() < 1 - ROUNDING_TOLERANCE:
        selected.append(max_similarity.argmin())
        np.maximum(
            max_similarity,
            unit_vectors @ unit_vectors[selected[-1]],
            out=max_similarity,
        )
    return unit_vectors[selected]


def _order_by_proximity(centroids: np.ndarray) -> np.ndarray:
    order = [0]
    visited_penalty = np.zeros(len(centroids))
    while len(order) < len(centroids):
        visited_penalty[order[-1]] = np.inf
        order.append((centroids @ centroids[order[-1]] - visited_penalty).argmax())
    return centroids[order]
