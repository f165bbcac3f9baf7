"""Executor-side helpers for Arrow/NumPy conversion and memory reuse in hot loops."""

import math
from collections.abc import Callable, Hashable
from functools import wraps
from typing import Any

import numpy as np
import pyarrow as pa

# Just under the largest allocation that still raises glibc's dynamic malloc thresholds.
_MALLOC_WARMUP_BYTES = 30 << 20
_CACHE_LINE_BYTES = 64
_SMALL_BUFFER_SIZE = 1024


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert Arrow lists of ``width`` doubles to a matrix with one row per list. Nulls become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def retain_freed_memory() -> None:
    """Raise glibc's trim threshold so temporary arrays reuse memory instead of page-faulting on every iteration.

    glibc returns freed memory to the OS once it exceeds twice the largest block freed so far.
    """
    np.empty(_MALLOC_WARMUP_BYTES, np.uint8)


def with_short_buffers(func: Callable) -> Callable:
    """Run ``func`` with a small ufunc buffer, since NumPy copies strided rows that are shorter than its buffer."""

    @wraps(func)
    def wrapper(*args: Any, **kwargs: Any) -> Any:
        previous_size = np.setbufsize(_SMALL_BUFFER_SIZE)
        try:
            return func(*args, **kwargs)
        finally:
            np.setbufsize(previous_size)

    return wrapper


class ScratchBuffers:
    """Named buffers reused across the iterations of one loop so that they stay in the CPU cache.

    Arrays with the same name may share memory, regardless of shape. Unlike NumPy's default allocations, they are
    cache-line aligned, which speeds up wide SIMD writes.
    """

    def __init__(self) -> None:
        self._memory: dict[str, np.ndarray] = {}
        self._built: dict[Hashable, Any] = {}

    def array(self, name: str, shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
        """Return a scratch array whose contents are valid until another array with the same name is written."""
        nbytes = math.prod(shape) * dtype.itemsize
        if name not in self._memory or len(self._memory[name]) < nbytes:
            buffer = np.empty(nbytes + _CACHE_LINE_BYTES, np.uint8)
            self._memory[name] = buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :]
        return np.ndarray(shape, dtype, self._memory[name])

    def like(self, name: str, other: np.ndarray) -> np.ndarray:
        """Return a scratch array with the shape and dtype of ``other``."""
        return self.array(name, other.shape, other.dtype)

    def once(self, key: Hashable, factory: Callable[[], Any]) -> Any:
        """Return the cached value for ``key``, calling ``factory`` on first use."""
        if key not in self._built:
            self._built[key] = factory()
        return self._built[key]
