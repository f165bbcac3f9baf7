"""Tests that byte-level vocabulary token counts match the reference tokenizer libraries."""

import json
import os
from pathlib import Path

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwear.llm.byte_vocabulary import ByteVocabulary
from cellwear.llm.chat_template import load_vocabulary
from cellwear.llm.tables import load
from cellwear.llm.token_counts import with_token_counts
from tests.llm.corpus import make_documents_df, generate_prose, with_extra_columns

# Synthetic texts covering whitespace, contractions, special tokens, rare bytes and long runs without separators.
EDGE_CASE_TEXTS = [
    " ",
    "a" + " " * 41 + "b  \n\n c",
    "they've don't 'S ''s",
    "<|endoftext|><|endoftext|> x <|endoftext|>y<|endoftext",
    "".join(map(chr, range(0x250))),
    "𒀱𒀱 漢字のテキスト 👩‍👩‍👧 ٣½",
    "ab" * 5_000,
    generate_prose(60_000, "long"),
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(
    scope="module",
    params=[
        "byte_bpe_50k.json",
        "byte_bpe_50k.tiktoken",
        "byte_bpe_multi_50k.tiktoken",
    ],
)
def both(request, spark):
    """Return a vocabulary and the encode function of its reference tokenizer."""
    path = get_tokenizer_path(request.param)
    if path.endswith(".json"):
        return (
            ByteVocabulary.from_json(spark, path),
            tokenizers.Tokenizer.from_file(path).encode,
        )
    return (
        ByteVocabulary.from_rank_file(spark, path),
        load_vocabulary(path).encode_ordinary,
    )


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x52F))
        | st.text(" \n\x1c\u2003'sthein.4é語"),
        max_size=20,
    )
)
def test_random_text_token_counts_match_reference(both, texts):
    vocabulary, encode = both

    assert vocabulary.count(texts) == [len(encode(text)) for text in texts]


def test_token_counts_handle_edge_cases_and_preserve_other_columns(spark, both):
    vocabulary, encode = both
    rows = [(None, None), (0, ""), (0, ""), *enumerate(EDGE_CASE_TEXTS, start=1)]

    actual = with_token_counts(
        with_extra_columns(make_documents_df(spark, rows), "n_tokens", "word"),
        vocabulary,
    ).collect()

    expected = [(doc_id, len(encode(text or "")), "word") for doc_id, text in rows]
    assert [(row.doc_id, row.n_tokens, row.word) for row in actual] == expected
    assert with_token_counts(make_documents_df(spark, []), vocabulary).collect() == []


def test_document_token_counts_match_reference(spark, small_dir, both):
    vocabulary, encode = both

    actual = with_token_counts(
        load(spark, small_dir, "documents"), vocabulary
    ).collect()

    assert actual and [row.n_tokens for row in actual] == [
        len(encode(row.text)) for row in actual
    ]


def test_special_tokens_use_longest_match():
    assert ByteVocabulary({}, specials=("<a>", "<a>|")).count(
        ["<a>|", "x<a><a>yz"]
    ) == [1, 5]


def test_rejects_unsupported_tokenizer_files_and_patterns(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_bytes()
    )
    # Synthetic merges: 'he' is merged first, so the merge that would produce 'the' is unreachable.
    tokenizer_config["model"]["merges"] = [["h", "e"], ["t", "h"], ["th", "e"]]
    (tmp_path / "unreachable.json").write_text(json.dumps(tokenizer_config))

    with pytest.raises(ValueError, match="exactly one way"):
        ByteVocabulary.from_json(spark, str(tmp_path / "unreachable.json"))
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteVocabulary.from_json(spark, get_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="capturing groups"):
        ByteVocabulary({}, pattern=r"(\w+)|\W")
