"""Count byte-pair encoding (BPE) tokens without materialising them.

The symbols of a text form a linked list, and a heap holds every adjacent pair that forms a vocabulary piece. The
lowest-ranked pair is merged, leftmost first on ties, until none is left. The token count is the number of initial
symbols minus the number of merges, so no token id lookup is needed.

In a SentencePiece vocabulary, a merge cannot span two bytes that are never adjacent in any piece. Splitting texts at
these boundaries preserves the count and gives short segments that mostly repeat, so each worker caches their token
counts. For byte-level vocabularies, see ``byte_vocabulary``.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from typing import Protocol

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length

from cellwear.llm.frames import map_texts
from cellwear.sources import storage

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"
REMEMBERED_SEGMENTS = 1 << 20
MAX_CACHED_LENGTH = 32
# Any normalisation other than the identity changes this text.
_NORMALIZATION_PROBE = " Ａ  ﬁ\tB é\n "


class TokenCounter(Protocol):
    """The vocabulary interface required by ``with_token_counts``."""

    def counter(self) -> tuple[Callable[..., np.ndarray], tuple]:
        """Return a function that maps texts to token counts, and the plain data to pass as its extra arguments."""

    def count(self, texts: list[str]) -> list[int]:
        """Count the tokens of a small list of texts in the local process."""
        count_fn, tables = self.counter()
        return count_fn(texts, *tables).tolist()


@dataclass(frozen=True, eq=False)
class Vocabulary(TokenCounter):
    """A SentencePiece vocabulary: each piece's merge rank (lowest first) and the prefix prepended to each text."""

    ranks: dict[str, int]
    prefix: str = ""

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a BPE ``.model`` file. It must use byte fallback, with no normalisation or user-defined symbols."""
        model = sentencepiece.SentencePieceProcessor(
            model_proto=read_vocabulary_file(spark, path)
        )
        piece_ids = list(range(len(model)))
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = np.flatnonzero(
            ~np.any([check(piece_ids) for check in special_checks], axis=0)
        ).tolist()
        pieces = [
            piece.replace(SPACE_MARKER, " ") for piece in model.id_to_piece(normal_ids)
        ]
        _, ranks = np.unique(
            np.negative(model.get_score(normal_ids)), return_inverse=True
        )
        normalised = model.normalize(_NORMALIZATION_PROBE).replace(SPACE_MARKER, " ")
        vocabulary = cls(
            dict(zip(pieces, ranks.tolist())),
            normalised.removesuffix(_NORMALIZATION_PROBE),
        )

        sample_texts = [
            "\U0010fffd",
            *(
                "".join(pieces[start : start + 8])
                for start in range(0, len(pieces), 64)
            ),
        ]
        expected_counts = [
            len(ids) for ids in model.encode(sample_texts, num_threads=1)
        ]
        if (
            vocabulary.prefix not in ("", " ")
            or vocabulary.count(sample_texts) != expected_counts
        ):
            raise ValueError(
                f"{path} is not a plain byte-pair model with byte fallback"
            )
        return vocabulary

    def counter(self) -> tuple[Callable[..., np.ndarray], tuple]:
        return _count_tokens, (self.prefix, self.ranks, self.joins(), {})

    def joins(self) -> np.ndarray:
        """Return a mask of the byte pairs that can be adjacent in a token, indexed by the pair as a 16-bit integer."""
        can_join = np.zeros((256, 256), bool)
        # Byte 255 never occurs in UTF-8, so it is a safe separator. Bytes 128 to 191 are continuation bytes.
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self.ranks), np.uint8
        )
        can_join[piece_bytes[:-1], piece_bytes[1:]] = can_join[:, 128:192] = True
        return can_join.ravel()


def with_token_counts(
    df: DataFrame, vocabulary: TokenCounter, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, excluding BOS and EOS tokens, without a shuffle.

    Both are 0 for null or empty text. Control token strings are treated as plain text unless the vocabulary lists them
    in its ``specials``, and out-of-vocabulary characters count as one token per byte. On rank ties, the leftmost pair
    merges first. Long texts are counted in full, even without split points. Duplicate rows are preserved, and empty
    input gives empty output. Existing ``n_bytes`` and ``n_tokens`` columns are replaced; others pass through.
    """
    count_fn, tables = vocabulary.counter()
    # Workers reuse broadcast variables across tasks, so the segment cache persists too.
    broadcast_tables = df.sparkSession.sparkContext.broadcast(tables)
    n_tokens = map_texts(
        text_col, lambda texts: count_fn(texts, *broadcast_tables.value), "bigint"
    )
    n_bytes = coalesce(octet_length(col(text_col).cast("string")), lit(0)).cast("long")
    return df.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


def read_vocabulary_file(spark: SparkSession, path: str) -> bytes:
    """Read a file from local disk, or from any file system available to the session if ``path`` is a URI."""
    content = storage.read_bytes(
        spark,
        path if ":" in path.partition("/")[0] else f"file:{os.path.abspath(path)}",
    )
    if content is None:
        raise FileNotFoundError(f"no vocabulary at {path}")
    return content


def count_merges(segment: str, get_rank: Callable[[str], int | None]) -> int:
    """Count the BPE merges in a segment. Each symbol is identified by the index of its first character."""
    size, num_merges = len(segment), 0
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(segment[i : i + 2])) is not None
    ]
    heapify(heap)
    next_index = list(range(1, size + 1))
    prev_index = list(range(-1, size))
    while heap:
        _, left, end = heappop(heap)
        right = next_index[left]
        if right >= end or next_index[right] != end:
            continue
        # Point the right symbol at the end of the segment to invalidate heap entries that start with it.
        next_index[left], next_index[right], prev_index[end] = end, size, left
        num_merges += 1
        if left and (rank := get_rank(segment[prev_index[left] : end])) is not None:
            heappush(heap, (rank, prev_index[left], end))
        if (
            end < size
            and (rank := get_rank(segment[left : next_index[end]])) is not None
        ):
            heappush(heap, (rank, left, next_index[end]))
    return num_merges


def _count_tokens(
    texts: list[str],
    prefix: str,
    ranks: dict[str, int],
    can_join: np.ndarray,
    cache: dict[str, int],
) -> np.ndarray:
    def count_segment_tokens(segment: str) -> int:
        unknown_chars = (char for char in set(segment) if char not in ranks)
        num_symbols = len(segment) + sum(
            (len(char.encode()) - 1) * segment.count(char) for char in unknown_chars
        )
        num_tokens = num_symbols - count_merges(segment, ranks.get)
        if len(segment) <= MAX_CACHED_LENGTH:
            cache[segment] = num_tokens
        return num_tokens

    encoded_texts = [
        (prefix + text.replace(SPACE_MARKER, " ")).encode() if text else b""
        for text in texts
    ]
    bounds = np.cumsum([0, *map(len, encoded_texts)])
    data = np.frombuffer(b"".join(encoded_texts), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~can_join.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )

    if len(cache) > REMEMBERED_SEGMENTS:
        cache.clear()
    dict_encoded = segments.dictionary_encode()
    unique_segments = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    counts = np.array(
        [
            cache.get(segment) or count_segment_tokens(segment)
            for segment in unique_segments
        ],
        np.int64,
    )
    cumulative_counts = np.append(
        0, counts.take(dict_encoded.indices.to_numpy()).cumsum()
    )
    return np.diff(cumulative_counts[np.searchsorted(offsets, bounds)])
