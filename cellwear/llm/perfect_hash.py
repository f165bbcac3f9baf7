"""Task-local minimal perfect hashing of 16-byte digests: n distinct digests map to slots 0 to n - 1.

Digests are hashed into an array of cells. Those without a collision get the next free slots, and the rest are
rehashed at the next level, using a smaller array and a different hash function (Limasset et al., 2017).
"""

import numpy as np
import pyarrow as pa

from cellwear.llm.text import mix64

CELLS_PER_DIGEST = 2
ABSENT = -1


class PerfectHash:
    """Maps digests, which may include duplicates, to slots. Each slot stores its digest to rule out false positives."""

    def __init__(self, digests: pa.ChunkedArray):
        pending = keys = _halves(pa.chunked_array([digests.unique()]))
        self._levels = []
        while len(pending):
            n_cells = CELLS_PER_DIGEST * len(pending)
            cells = _hash_to_cells(pending, len(self._levels), n_cells)
            is_singleton = np.bincount(cells, minlength=n_cells) == 1
            self._levels.append(
                np.where(
                    is_singleton,
                    len(keys) - len(pending) + np.cumsum(is_singleton) - 1,
                    ABSENT,
                )
            )
            pending = pending[~is_singleton[cells]]
        slots = self._probe(keys)
        self._keys = np.empty_like(keys)
        self._keys[slots] = keys
        if (self._keys[slots] != keys).any():
            raise ArithmeticError("two digests were given one slot")

    def __len__(self) -> int:
        return len(self._keys)

    def slots(self, digests: pa.ChunkedArray) -> np.ndarray:
        """Return the slot of each digest, or ``ABSENT`` if it is not in the table."""
        keys = _halves(digests)
        slots = self._probe(keys)
        candidates = np.flatnonzero(slots != ABSENT)
        slots[
            candidates[(self._keys[slots[candidates]] != keys[candidates]).any(axis=1)]
        ] = ABSENT
        return slots

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), ABSENT)
        pending = np.arange(len(keys))
        for level_index, level in enumerate(self._levels):
            slots[pending] = level[
                _hash_to_cells(keys[pending], level_index, len(level))
            ]
            pending = pending[slots[pending] == ABSENT]
        return slots


def _halves(digests: pa.ChunkedArray) -> np.ndarray:
    fixed_width = digests.cast(pa.binary(16)).combine_chunks()
    return np.frombuffer(
        fixed_width.buffers()[1] or b"",
        np.uint64,
        2 * len(fixed_width),
        16 * fixed_width.offset,
    ).reshape(-1, 2)


def _hash_to_cells(keys: np.ndarray, level: int, n_cells: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % np.uint64(n_cells)
    ).astype(np.intp)
