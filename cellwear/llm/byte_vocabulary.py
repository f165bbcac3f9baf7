"""Byte-level BPE vocabularies for ``token_counts``, loaded from a rank file or a ``tokenizers`` JSON file.

Text is first pre-tokenized into words with a regex. Each word's UTF-8 bytes are represented as Latin-1
characters, so that the same heap and linked-list merge implementation can be reused.
"""

import base64
import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import regex
import tokenizers
from pyspark.sql import SparkSession

from cellwear.llm.chat_template import SPLIT_PATTERN
from cellwear.llm.token_counts import (
    MAX_CACHED_LENGTH,
    REMEMBERED_SEGMENTS,
    TokenCounter,
    count_merges,
    read_vocabulary_file,
)

# Tokenizer JSON files map bytes with no visible Latin-1 character to code points starting at 256.
_NON_PRINTABLE_BYTES = dict(enumerate([*range(33), *range(127, 161), 173], start=256))


@dataclass(frozen=True, eq=False)
class ByteVocabulary(TokenCounter):
    """A BPE vocabulary: merge ranks, a pre-tokenization ``pattern``, and special tokens that are never split.

    Letter and digit classes come from the ``regex`` package. A tokenizer built on another Unicode version may split
    text differently at characters that are defined in only one of the two versions.
    """

    ranks: dict[str, int]
    pattern: str = SPLIT_PATTERN
    specials: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if regex.compile(self.pattern).groups:
            raise ValueError("the pattern of a word must not have capturing groups")

    @classmethod
    def from_rank_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "ByteVocabulary":
        """Load a file with one base64 token and its rank per line. The format has no pattern or special tokens."""
        lines = map(
            bytes.split, filter(None, read_vocabulary_file(spark, path).splitlines())
        )
        return cls(
            {
                base64.b64decode(piece).decode("latin-1"): int(rank)
                for piece, rank in lines
            },
            pattern,
        )

    @classmethod
    def from_json(cls, spark: SparkSession, path: str) -> "ByteVocabulary":
        """Load a byte-level BPE model with no normalizer, prefix space or end-of-word suffix.

        The file ranks merge pairs, whereas the counter ranks merged tokens. These are equivalent if every token has one
        merge rule and encodes to a single token on its own, as in any trained vocabulary; other files are rejected.
        """
        tokenizer = tokenizers.Tokenizer.from_buffer(read_vocabulary_file(spark, path))
        config = json.loads(tokenizer.to_str())
        if not _is_plain_byte_level_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level byte-pair model")
        pieces = [left + right for left, right in config["model"]["merges"]]
        if len(set(pieces)) < len(pieces) or any(
            len(tokenizer.model.tokenize(piece)) > 1 for piece in pieces
        ):
            raise ValueError(
                f"the merges of {path} do not build each piece in exactly one way"
            )
        ranks = {
            piece.translate(_NON_PRINTABLE_BYTES): rank
            for rank, piece in enumerate(pieces)
        }
        return cls(
            ranks, specials=tuple(token["content"] for token in config["added_tokens"])
        )

    def counter(self) -> tuple[Callable[..., np.ndarray], tuple]:
        longest_first = sorted(self.specials, key=len, reverse=True)
        return _count_tokens, (
            self.ranks,
            self.pattern,
            "|".join(map(regex.escape, longest_first)),
            {},
        )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        == ("BPE", "ByteLevel", True)
        and not any(unsupported_options)
        and len({token["normalized"] for token in added_tokens}) <= 1
        and model["vocab"].keys() >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    )


def _count_tokens(
    texts: list[str],
    ranks: dict[str, int],
    word_pattern: str,
    special_pattern: str,
    cache: dict[str, int],
) -> np.ndarray:
    def count_word_tokens(word: str) -> int:
        symbols = word.encode().decode("latin-1")
        num_tokens = (
            1 if symbols in ranks else len(symbols) - count_merges(symbols, ranks.get)
        )
        if len(word) <= MAX_CACHED_LENGTH:
            cache[word] = num_tokens
        return num_tokens

    def count_text_tokens(text: str) -> int:
        parts = regex.split(special_pattern, text) if special_pattern else [text]
        words = (word for part in parts for word in regex.findall(word_pattern, part))
        return (
            len(parts)
            - 1
            + sum(cache.get(word) or count_word_tokens(word) for word in words)
        )

    if len(cache) > REMEMBERED_SEGMENTS:
        cache.clear()
    return np.fromiter(map(count_text_tokens, texts), np.int64, len(texts))
