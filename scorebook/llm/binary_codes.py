"""Binary quantization of unit vectors, following Gao and Long ("RaBitQ", 2024).

Each vector is randomly rotated and encoded as the signs of its coordinates plus one correction
factor: the cosine similarity between the vector and its code. The inner product of a code with
another vector, divided by that factor, is an unbiased estimate of the true inner product. The
factor also bounds the estimation error.
"""

import math
from dataclasses import dataclass, field

import numpy as np

# Allows for rounding error in the estimates, which are computed in single precision.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Quantizer:
    """Binary quantizer for finding pairs with a cosine similarity of at least ``threshold``.

    The false negative probability per pair is below ``miss_chance``. All randomness comes from
    ``seed``, so every task derives the same rotation independently.
    """

    threshold: float = 0.98
    miss_chance: float = 1e-9
    seed: int = 0
    _rotations: dict[int, np.ndarray] = field(
        default_factory=dict, init=False, compare=False
    )

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_chance < 1):
            raise ValueError(
                "The threshold and the chance must lie strictly between 0 and 1"
            )

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Apply a uniformly random rotation, cached per dimension, to the unit vectors."""
        dim = vectors.shape[1]
        if dim not in self._rotations:
            gaussian = np.random.default_rng([self.seed, dim]).standard_normal(
                (dim, dim)
            )
            q, r = np.linalg.qr(gaussian)
            self._rotations[dim] = (q * np.sign(np.diag(r))).astype(np.float32)
        return vectors.astype(np.float32) @ self._rotations[dim]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's bit-packed code and correction factor."""
        rotated = self.rotate(vectors)
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(vectors.shape[1])
        return np.packbits(rotated > 0, axis=1), factors

    def estimates(
        self, codes: np.ndarray, factors: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Estimate cosine similarity between encoded vectors (rows) and unit queries (columns)."""
        dim = queries.shape[1]
        signs = np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1
        return (signs / (math.sqrt(dim) * factors[:, None])) @ self.rotate(queries).T

    def error_bounds(self, factors: np.ndarray, dim: int) -> np.ndarray:
        """Return how far below the threshold the estimate for a true match may fall.

        The error is the inner product of the code and query components orthogonal to the vector.
        Under a random rotation these residuals are nearly orthogonal, with a Gaussian tail.
        """
        cosine_bound = min(
            1.0, math.sqrt(-2 * math.log(self.miss_chance / 2) / max(dim - 1, 1))
        )
        residual_scale = np.sqrt(
            np.maximum(1 - factors**2, 0) * (1 - self.threshold**2)
        )
        return cosine_bound * residual_scale / factors + _ROUNDING_TOLERANCE

    def bands(self, bits: int) -> int:
        """Return how many LSH bands of ``bits`` sign bits a true match needs to collide in one."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** bits
        return (
            math.ceil(math.log(self.miss_chance / 2) / math.log1p(-collision_prob))
            if bits
            else 1
        )

    def buckets(self, vectors: np.ndarray, bits: int) -> np.ndarray:
        """Return each vector's LSH bucket in each band, using ``bits`` random hyperplanes."""
        shape = (self.bands(bits), vectors.shape[1], bits)
        planes = np.random.default_rng([self.seed, *shape]).standard_normal(shape)
        return np.column_stack(
            [(vectors @ band > 0) @ (1 << np.arange(bits)) for band in planes]
        )
