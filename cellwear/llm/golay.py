"""Fuzzy keys from the binary Golay code: 64-bit fingerprints within a small Hamming distance always share a key.

The Golay code is a perfect code: every 23-bit word is within three bits of exactly one of its 4,096 codewords, the
word's *nearest* codeword. Its *nearby* codewords are those within four bits, of which there are either one or six.
Two words that differ in at most two bits share a nearby codeword: the one nearest to a word halfway between them.

Each fingerprint is split into three segments. The differing bits of a pair fall into one of these cases:

* At most three bits, not one in each segment. Then some segment is equal and the next, cyclically, differs in at
  most two bits. Key: that segment and a nearby codeword of the next.
* One bit in each segment. Then each segment's nearest codeword is nearby for its counterpart, and exactly one of the
  two fingerprints has odd parity. Key: one codeword per segment, where the even fingerprint uses all nearby codewords
  for the first segment and the nearest for the rest, and the odd one does the reverse. The key also encodes which
  segments agree in parity, which is unchanged because all three parities flip.
* At most five bits. Then two segments differ in at most two bits each. Key: a nearby codeword of each.

A distance of three needs about 33 keys per fingerprint. Unrelated fingerprints collide about once in 25 million pairs.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 5
_LENGTH, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_GENERATOR_POLYNOMIAL = 0b110001110101
# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_ABSENT = -1


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_error_patterns() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of at most four bits, lowest Hamming weight first."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_LENGTH), weight)
    ]
    table = [[] for _ in range(1 << _CHECK_BITS)]
    for pattern, syndrome in zip(patterns, _compute_syndromes(np.array(patterns))):
        table[syndrome].append(pattern)
    return np.array([row + [_ABSENT] * (6 - len(row)) for row in table], np.int32)


_ERROR_PATTERNS = _build_error_patterns()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return one row per 23-bit word with the indices of its nearby codewords, nearest first, padded with -1."""
    errors = _ERROR_PATTERNS[_compute_syndromes(words)]
    return np.where(
        errors == _ABSENT, _ABSENT, (words[:, None] ^ errors) >> _CHECK_BITS
    )


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices into ``fingerprints`` and their keys. Any pair within ``max_distance`` bits shares a key."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    nearby = [nearby_codewords(segment) for segment in segments]
    prefixes = (
        nearby if max_distance > 3 else [segment[:, None] for segment in segments]
    )
    families = [[prefixes[i - 1], nearby[i]] for i in range(len(segments))]
    if max_distance == 3:
        parity0, parity1, parity2 = (
            np.bitwise_count(segment)[:, None] % 2 == 1 for segment in segments
        )
        odd = parity0 ^ parity1 ^ parity2
        is_nearest = np.arange(6) == 0
        selected = [
            np.where(use_all | is_nearest, codes, _ABSENT)
            for use_all, codes in zip((~odd, odd, odd), nearby)
        ]
        families.append([2 * (parity0 ^ parity1) + (parity1 ^ parity2), *selected])

    positions, keys = [], []
    for family_id, key_parts in enumerate(families):
        rows = np.arange(len(fingerprints))
        key = np.zeros(len(fingerprints), np.int64)
        for key_part in key_parts:
            row_idx, col_idx = np.nonzero(key_part[rows] != _ABSENT)
            rows = rows[row_idx]
            key = key[row_idx] << _INDEX_BITS | key_part[rows, col_idx]
        positions.append(rows)
        keys.append(key * len(families) + family_id)
    return np.concatenate(positions), np.concatenate(keys)
