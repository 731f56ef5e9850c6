"""One-bit quantization of unit vectors (RaBitQ; Gao and Long, 2024).

Each vector's residual (its component orthogonal to its cell's centroid) is randomly rotated and
encoded as sign bits. Together with three scalars, the code gives an unbiased estimate of any
inner product and the standard error of that estimate.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from pennantry.llm.cells import ROUNDING_TOLERANCE

CODES_PER_BATCH = 1024
# Lookup table from a byte value to its bits as +1 and -1.
BYTE_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * np.float32(2) - 1
)


@dataclass(frozen=True)
class RandomRotation:
    """A random rotation into ``min_bits`` dimensions, or more for higher-dimensional vectors."""

    min_bits: int = 256
    seed: int = 0

    def matrix(self, dim: int) -> np.ndarray:
        num_bits = 64 * math.ceil(max(dim, self.min_bits) / 64)
        gaussian = np.random.default_rng([self.seed, dim]).standard_normal(
            (num_bits, dim)
        )
        return np.linalg.qr(gaussian)[0].T


class Codes(NamedTuple):
    """Per-vector packed ``bits`` and coefficients for estimating inner products with a unit query.

    ``along`` multiplies the cosine between the query and the centroid, ``scale`` multiplies the
    dot product of the rotated query and the signs, and ``error`` multiplies the sine between the
    query and the centroid.
    """

    bits: np.ndarray
    along: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(
        cls, unit_vectors: np.ndarray, centroids: np.ndarray, rotation: np.ndarray
    ) -> "Codes":
        """Encode each unit vector relative to the centroid in the same row."""
        cosines = (unit_vectors * centroids).sum(axis=1)
        residuals = (unit_vectors - cosines[:, None] * centroids) @ rotation
        signs = np.where(residuals > 0, 1, -1)
        num_bits = rotation.shape[1]
        squared_norms = (residuals**2).sum(axis=1)
        scale = squared_norms / np.maximum(
            abs(residuals).sum(axis=1), np.finfo(float).tiny
        )
        error = np.sqrt(
            np.maximum(num_bits * scale**2 - squared_norms, 0) / (num_bits - 1)
        )
        along = cosines - scale * (signs * (centroids @ rotation)).sum(axis=1)
        scalars = (values.astype(np.float32) for values in (along, scale, error))
        return cls(np.packbits(residuals > 0, axis=1), *scalars)

    def upper_bounds(
        self, rotated_queries: np.ndarray, cosines: np.ndarray, confidence: float
    ) -> np.ndarray:
        """Return the estimate plus ``confidence`` standard errors for each (vector, query) pair.

        ``cosines`` holds the cosine between each vector's centroid and each query. The bits stay
        packed: a lookup table per byte position holds the query sums for all 256 sign patterns.
        """
        lookup_tables = BYTE_SIGNS @ rotated_queries.T.reshape(
            -1, 8, len(rotated_queries)
        ).astype(np.float32)
        bounds = np.zeros(cosines.shape, np.float32)
        for start in range(0, len(bounds), CODES_PER_BATCH):
            batch = slice(start, start + CODES_PER_BATCH)
            sums = bounds[batch]
            batch_cosines = cosines[batch]
            for table, byte in zip(lookup_tables, self.bits[batch].T):
                sums += table.take(byte, axis=0)
            errors = (
                self.error[batch, None] * np.sqrt(np.maximum(1 - batch_cosines**2, 0))
                + ROUNDING_TOLERANCE
            )
            sums *= self.scale[batch, None]
            sums += self.along[batch, None] * batch_cosines + confidence * errors
        return bounds
