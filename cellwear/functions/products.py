"""Column sums and matrix products over reused buffers. Each call recomputes from the current contents."""

import numpy as np

from cellwear.functions.arrays import ScratchBuffers

# Above this many multiplications, OpenBLAS copies both operands first, which halves throughput.
_MAX_DIRECT_MULTIPLICATIONS = 1_000_000
# OpenBLAS splits sums with more terms than this into two halves, each a multiple of the SIMD width.
_TERMS_PER_CHUNK = 448
_TERMS_PER_VECTOR = 16


class ColumnSums:
    """Computes column sums by multiplying with a matrix of ones, which is several times faster than ``np.sum``."""

    def __init__(self, matrix: np.ndarray):
        # With a single row of ones, BLAS would use a different summation order.
        self._ones = np.ones((2, len(matrix)), matrix.dtype)
        self._matrix = matrix

    def __call__(self) -> np.ndarray:
        return self._ones.dot(self._matrix)[0]


class CrossProduct:
    """Writes ``left.T @ right`` to ``out``, flattening the leading axes of ``left`` into rows.

    Products slightly too large to compute directly are split in two, in a way that preserves floating-point rounding.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        out: np.ndarray,
        scratch: ScratchBuffers,
    ):
        self._given = left
        self._out = out
        self._parts = out
        self._halves = None
        self._packed = (
            left if left.flags.c_contiguous else scratch.like("temporary", left)
        )
        num_terms, width = len(right), left.shape[-1]
        self._left = self._packed.reshape(num_terms, width).T
        self._right = right
        if (
            not _MAX_DIRECT_MULTIPLICATIONS
            < num_terms * out.size
            <= 2 * _MAX_DIRECT_MULTIPLICATIONS
        ):
            return
        if num_terms <= _TERMS_PER_CHUNK and width % 2 == 0:
            self._left = self._left.reshape(2, -1, num_terms)
            self._parts = out.reshape(2, width // 2, -1)
        elif num_terms % (2 * _TERMS_PER_VECTOR) == 0:
            self._left = self._packed.reshape(2, -1, width).mT
            self._right = right.reshape(2, num_terms // 2, -1)
            self._parts = scratch.array("halves", (2, *out.shape), out.dtype)
            self._halves = tuple(self._parts)

    def __call__(self) -> None:
        if self._packed is not self._given:
            self._packed[...] = self._given
        np.matmul(self._left, self._right, out=self._parts)
        if self._halves:
            np.add(*self._halves, out=self._out)
