"""Language-agnostic document statistics that distinguish prose from low-quality text.

All statistics plateau as text length grows, so books remain comparable to the articles a model was trained on.
"""

import numpy as np

from cellwear.llm import text as chars

STATISTICS = (
    "brevity",
    "word_length",
    "word_length_spread",
    "short_word_share",
    "space_share",
    "punctuation_share",
    "symbol_share",
    "digit_share",
    "capital_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "top_trigram_share",
    "line_brevity",
    "repeated_line_share",
    "unfinished_line_share",
)
_SENTENCE_ENDS = (".", "!", "?", '"', "”", "。")
# Any long text repeats most of its words, so word repeats are counted within chunks of this many words.
_CHUNK_WORDS = 256
_DOC_INDEX_SHIFT = 40


def compute_document_statistics(texts: list[str]) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Ratios with a zero denominator are 0."""
    characters = chars.encode_characters(texts)
    words = chars.tokenize_words(characters)
    doc_idx = chars.span_indices(words.bounds)
    word_counts = np.diff(words.bounds)
    inv_counts = 1 / np.maximum(word_counts, 1)

    log_len = np.log1p(words.ends - words.starts)
    mean, mean_square, short_word_share = (
        np.bincount(doc_idx, values, len(texts)) * inv_counts
        for values in (log_len, log_len**2, log_len < np.log(4.5))
    )
    kind_counts = np.bincount(
        chars.span_indices(characters.bounds) * len(chars.KINDS) + characters.kinds,
        minlength=len(texts) * len(chars.KINDS),
    ).reshape(len(texts), -1)
    selected_counts = kind_counts[
        :, [chars.SPACE, chars.PUNCTUATION, chars.SYMBOL, chars.DIGIT, chars.CAPITAL]
    ]

    is_chunk_start = (
        np.arange(len(doc_idx)) - words.bounds[doc_idx]
    ) % _CHUNK_WORDS == 0
    chunk_repeats = _count_repeats(
        words.hashes, np.cumsum(is_chunk_start) - 1, is_chunk_start.sum()
    )
    in_same_doc = doc_idx[:-2] == doc_idx[2:]
    trigrams = chars.hash_shingles(words.hashes, 3)[in_same_doc]
    return np.column_stack(
        [
            np.sqrt(inv_counts),
            mean,
            np.sqrt(np.maximum(mean_square - mean**2, 0)),
            short_word_share,
            selected_counts / np.diff(characters.bounds)[:, None],
            *(
                np.bincount(doc_idx[is_chunk_start], counts, len(texts)) * inv_counts
                for counts in chunk_repeats.T
            ),
            _count_repeats(trigrams, doc_idx[:-2][in_same_doc], len(texts))
            * inv_counts[:, None],
            [_compute_line_statistics(text) for text in texts],
        ]
    )


def _count_repeats(
    hashes: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return each group's total duplicate count and the duplicate count of its most frequent value."""
    keys = group_ids.astype(np.uint64) << _DOC_INDEX_SHIFT | hashes >> (
        64 - _DOC_INDEX_SHIFT
    )
    unique_keys, counts = np.unique(keys, return_counts=True)
    key_groups = (unique_keys >> _DOC_INDEX_SHIFT).astype(np.intp)
    max_repeats = np.zeros(num_groups, np.int64)
    np.maximum.at(max_repeats, key_groups, counts - 1)
    return np.column_stack(
        [np.bincount(key_groups, counts - 1, num_groups), max_repeats]
    )


def _compute_line_statistics(text: str) -> tuple[float, float, float]:
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    total_chars = max(sum(map(len, lines)), 1)
    repeated_chars = sum(map(len, lines)) - sum(map(len, set(lines)))
    unfinished_chars = sum(
        len(line) for line in lines if not line.endswith(_SENTENCE_ENDS)
    )
    return (
        np.sqrt(len(lines) / total_chars),
        repeated_chars / total_chars,
        unfinished_chars / total_chars,
    )
