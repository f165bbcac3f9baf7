"""Sliding-window SimHash fingerprints and multi-index Hamming search (Norouzi, Punjani and Fleet 2012)."""

from itertools import combinations

import numpy as np

BLOCKS, BLOCK_BITS = 4, 16


class WindowHasher:
    """Computes SimHash fingerprints for windows of up to ``max_width`` shingles from a single prefix sum."""

    def __init__(self, shingles: np.ndarray, max_width: int):
        # Several bit counters are packed into each machine word. Carries between them cancel when two prefix
        # sums are subtracted, because no counter overflows within a single window.
        self.counter = np.min_scalar_type(max_width)
        bits = np.unpackbits(
            np.concatenate([np.zeros(1, np.uint64), shingles]).view(np.uint8)
        )
        self.prefix = np.cumsum(
            bits.astype(self.counter, copy=False).reshape(-1, 64).view(np.uint64),
            axis=0,
        )

    def fingerprints(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return the SimHash at each start offset: the bits set in more than half of the next ``width`` shingles."""
        bit_counts = (
            self.prefix.take(starts + width, axis=0) - self.prefix.take(starts, axis=0)
        ).view(self.counter)
        return np.packbits(bit_counts > width // 2).view(np.uint64)


class HammingIndex:
    """Finds all indexed fingerprints within Hamming distance ``radius`` of a query.

    Fingerprints are split into four blocks. Any pair within the radius differs by at most ``radius // 4`` bits in
    at least one block, so each fingerprint is indexed under every block value within that distance of its own.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self.tables = []
        bit_flips = [
            bits
            for count in range(radius // BLOCKS + 1)
            for bits in combinations(range(BLOCK_BITS), count)
        ]
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint16
        )
        for block in fingerprints.view(np.uint16).reshape(-1, BLOCKS).T:
            bucket_keys = (block[:, None] ^ masks).ravel()
            counts = np.bincount(bucket_keys, minlength=1 << BLOCK_BITS)
            entries = (np.argsort(bucket_keys, kind="stable") // len(masks)).astype(
                np.int32
            )
            self.tables.append(
                (
                    counts > 0,
                    np.concatenate([[0], np.cumsum(counts)]).astype(np.int32),
                    entries,
                )
            )

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return (query index, fingerprint index, distance) rows. The same pair may appear once per block."""
        matches = []
        for (occupied, offsets, entries), block in zip(
            self.tables, queries.view(np.uint16).reshape(-1, BLOCKS).T
        ):
            query_indices = np.flatnonzero(occupied.take(block))
            bucket_keys = block[query_indices].astype(np.intp)
            ends = offsets[bucket_keys + 1]
            counts = ends - offsets[bucket_keys]
            query_indices = np.repeat(query_indices, counts)
            candidate_indices = entries[
                np.arange(len(query_indices))
                + np.repeat(ends - np.cumsum(counts), counts)
            ]
            distances = np.bitwise_count(
                queries[query_indices] ^ self.fingerprints.take(candidate_indices)
            )
            hits = np.flatnonzero(distances <= self.radius)
            matches.append(
                np.column_stack(
                    [query_indices[hits], candidate_indices[hits], distances[hits]]
                )
            )
        return np.concatenate(matches)
