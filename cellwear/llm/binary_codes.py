"""Binary quantization of unit vectors with unbiased inner-product estimates, based on RaBitQ (Gao and Long 2024).

A code holds the sign bits of a randomly rotated vector, and its *correction factor* is the cosine between code and
vector. Inverting the rotation and dividing by that factor gives the original vector plus an orthogonal, zero-mean
error whose magnitude follows from the factor. Each vector has two codes from independent rotations, so the inner
product of one vector's first code and another's second is an unbiased estimate with a known variance.
"""

import math

import numpy as np

MIN_CODE_BITS = 256
_ROTATIONS = 2

Decoded = tuple[np.ndarray, np.ndarray]


class Quantizer:
    """Random-rotation quantizer for a fixed dimension. Low-dimensional vectors are projected to a higher dimension."""

    def __init__(self, dimensions: int, seed: int):
        self.dimensions = dimensions
        self.bits = max(MIN_CODE_BITS, math.ceil(dimensions / 64) * 64)
        gaussian = np.random.default_rng([seed, dimensions]).standard_normal(
            (_ROTATIONS, self.bits, dimensions)
        )
        self.rotations = np.linalg.qr(gaussian).Q
        # The float32 rounding error is negligible compared with the quantization error.
        self.decoders = (self.rotations / math.sqrt(self.bits)).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return both bit-packed codes and both correction factors for each unit vector."""
        rotated = np.stack(
            [unit_vectors @ rotation.T for rotation in self.rotations], axis=1
        )
        factors = np.abs(rotated).sum(axis=2) / math.sqrt(self.bits)
        return np.packbits(rotated > 0).reshape(
            -1, _ROTATIONS * self.bits // 8
        ), factors.astype(np.float32)

    def decode(self, codes: np.ndarray, factors: np.ndarray, rotation: int) -> Decoded:
        """Return unbiased vector estimates from one rotation's codes, and their per-dimension error variances."""
        signs = (
            np.unpackbits(np.hsplit(codes, _ROTATIONS)[rotation], axis=1).view(np.int8)
            * 2
            - 1
        )
        factor = factors[:, rotation].astype(np.float32)
        estimates = signs.astype(np.float32) @ self.decoders[rotation] / factor[:, None]
        return estimates, (1 / factor**2 - 1) / (self.bits - 1)

    def standard_error(
        self, left_var: np.ndarray, right_var: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Return the standard error of the similarity estimate, given both error variances and the true ``cosine``."""
        return np.sqrt(
            (1 - cosine**2) * (left_var + right_var)
            + max(self.dimensions - 2 + cosine**2, 0) * left_var * right_var
        )

    def possible_pairs(
        self, left: Decoded, right: Decoded, cosine: float, z_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``left`` and ``right`` indices of pairs whose upper confidence bound is at least ``cosine``."""
        (left_vectors, left_var), (right_vectors, right_var) = left, right
        estimates = left_vectors @ right_vectors.T
        # Prune most pairs using each row's largest margin, so that few need a per-pair bound.
        max_margin = z_score * self.standard_error(
            left_var, right_var.max(initial=0), cosine
        )
        rows, columns = np.divmod(
            np.flatnonzero(estimates >= (cosine - max_margin)[:, None]),
            len(right_vectors),
        )
        margin = z_score * self.standard_error(
            left_var[rows], right_var[columns], cosine
        )
        is_candidate = estimates[rows, columns] >= cosine - margin
        return rows[is_candidate], columns[is_candidate]


def band_keys(codes: np.ndarray, band: int, width: int, seed: int) -> np.ndarray:
    """Return each code's LSH bucket key for a band by packing ``width`` randomly sampled bits into an integer."""
    bit_indices = np.random.default_rng([seed, band]).integers(
        8 * codes.shape[1], size=width
    )
    return ((codes[:, bit_indices // 8] >> (bit_indices % 8)) & 1) @ (
        1 << np.arange(width)
    )


def bands_needed(width: int, cosine: float, miss_rate: float) -> int:
    """Return how many ``width``-bit LSH bands keep the false negative rate at ``cosine`` within ``miss_rate``."""
    bits = _ROTATIONS * MIN_CODE_BITS
    flip_prob = math.acos(cosine) / math.pi
    hamming_pmf = np.array(
        [
            math.comb(bits, k) * flip_prob**k * (1 - flip_prob) ** (bits - k)
            for k in range(bits)
        ]
    )
    band_miss_probs = 1 - (1 - np.arange(bits) / bits) ** width
    num_bands = 1
    while hamming_pmf @ band_miss_probs**num_bands > miss_rate:
        num_bands += 1 + num_bands // 32
    return num_bands
