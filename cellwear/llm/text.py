"""Vectorised character encoding, word tokenisation and shingling of text batches, using NumPy within a task."""

import unicodedata
from typing import NamedTuple

import numpy as np

# Character classes. Order matters: word characters are DIGIT and above; letters are LETTER and above.
SPACE, PUNCTUATION, SYMBOL, DIGIT, MARK, LETTER, CAPITAL, IDEOGRAPH = KINDS = range(8)

# Common sentence punctuation; any other punctuation is classified as a symbol.
_SENTENCE_PUNCTUATION = ".,;:!?'\"()-¡¿«»–—‘’“”„…、。！，？"
# Kana and Han blocks, whose scripts put no spaces between words.
_UNSPACED_SCRIPT_RANGES = (
    range(0x3040, 0x3100),
    range(0x3400, 0xA000),
    range(0x20000, 0x323B0),
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Characters(NamedTuple):
    """Concatenated texts, each padded with a space on both sides. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    lowered: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """The words in a batch of texts. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``.

    ``stems`` holds hashes of the word prefixes, if requested. ``starts`` and ``ends`` are code point offsets
    relative to the text that contains the word.
    """

    hashes: np.ndarray
    stems: np.ndarray | None
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def span_indices(bounds: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the index of the span that contains each position."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=dtype), np.diff(bounds))


def encode_characters(texts: list[str]) -> Characters:
    """Encode texts as lower-cased code points and their character classes."""
    padded = f" {'  '.join(texts)} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.intp)
    counts = np.bincount(code_points)
    lowered = np.zeros(len(counts), np.uint32)
    kinds = np.zeros(len(counts), np.uint8)
    for code_point in np.flatnonzero(counts).tolist():
        lowered[code_point], kinds[code_point] = ord(
            chr(code_point).casefold()[0]
        ), _classify_character(chr(code_point))
    return Characters(
        lowered[code_points],
        kinds[code_points],
        np.cumsum([0, *(len(text) + 2 for text in texts)]),
    )


def tokenize_words(characters: Characters, stem_length: int = 0) -> Words:
    """Split texts into runs of letters and digits and hash them case-insensitively. Each ideograph is one word."""
    is_word_char = characters.kinds >= DIGIT
    is_joinable = is_word_char & (characters.kinds != IDEOGRAPH)
    is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
    before_first = np.flatnonzero(is_boundary & is_word_char[1:])
    last = np.flatnonzero(is_boundary & is_word_char[:-1])

    # Compute each word's polynomial hash from a single prefix sum, shifted to be position-independent.
    powers = np.multiply.accumulate(np.full(len(is_word_char), _HASH_MULTIPLIER))
    prefix_sums = np.cumsum(powers * characters.lowered)
    shift = powers[::-1][before_first] * np.uint64(pow(int(powers[-1]), -1, 1 << 64))
    hashes = mix64((prefix_sums[last] - prefix_sums[before_first]) * shift)
    stems = None
    if stem_length:
        stems = ~mix64(
            (
                prefix_sums[np.minimum(last, before_first + stem_length)]
                - prefix_sums[before_first]
            )
            * shift
        )

    bounds = np.searchsorted(before_first, characters.bounds)
    text_offsets = np.repeat(characters.bounds[:-1], np.diff(bounds))
    return Words(
        hashes, stems, before_first - text_offsets, last - text_offsets, bounds
    )


def hash_shingles(hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each sliding window of ``shingle_size`` consecutive words."""
    num_shingles = max(len(hashes) - shingle_size + 1, 0)
    combined = hashes[:num_shingles]
    for offset in range(1, shingle_size):
        combined = combined * _HASH_MULTIPLIER + hashes[offset : offset + num_shingles]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] == "L":
        if any(ord(character) in block for block in _UNSPACED_SCRIPT_RANGES):
            return IDEOGRAPH
        return CAPITAL if category == "Lu" else LETTER
    if category[0] in "MN":
        return MARK if category[0] == "M" else DIGIT
    if character.isspace():
        return SPACE
    return PUNCTUATION if character in _SENTENCE_PUNCTUATION else SYMBOL
