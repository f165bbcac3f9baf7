"""Tests comparing token counts with SentencePiece and a brute-force BPE implementation."""

import os

import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwear.llm import queries, token_counts
from cellwear.llm.token_counts import Vocabulary, count_merges, with_token_counts
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_prose,
    with_extra_columns,
)

# Synthetic texts covering whitespace, control tokens, unknown characters and long runs without spaces.
EDGE_CASE_TEXTS = [
    " ",
    "a" + " " * 41 + "b  ",
    "▁▁x ▁",
    "<s>say</s><unk><0x41>",
    "tab\tline\r\n\x00\x7f�",
    "𒀱𒀱 漢字のテキスト 👩‍👩‍👧 é",
    "3.14159 == ----------====",
    "ab" * 30_000,
    generate_prose(60_000, "long"),
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def vocabulary(spark, path):
    return Vocabulary.load(spark, path)


def count_merges_brute_force(segment, ranks):
    symbols = list(segment)
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in ranks
    ]:
        _, index = min(pairs)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return len(segment) - len(symbols)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.text("abc", max_size=30),
    st.dictionaries(st.text("abc", min_size=2, max_size=4), st.integers(0, 5)),
)
def test_heap_merge_count_matches_brute_force(segment, ranks):
    assert count_merges(segment, ranks.get) == count_merges_brute_force(segment, ranks)
    assert Vocabulary(ranks).count([segment]) == [
        len(segment) - count_merges_brute_force(segment, ranks)
    ]


@settings(max_examples=60, deadline=None, derandomize=True)
@given(st.lists(st.text() | st.text(" \n▁thein.é語"), max_size=20))
def test_counts_match_sentencepiece_for_arbitrary_text(vocabulary, library, texts):
    assert vocabulary.count(texts) == [len(library.encode(text)) for text in texts]


def test_segment_cache_eviction_does_not_change_counts(vocabulary, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_SEGMENTS", 10)
    cache = {}
    texts = [generate_prose(50, seed) for seed in range(5)]

    counts = [
        token_counts._count_tokens(
            [text], " ", vocabulary.ranks, vocabulary.joins(), cache
        )[0]
        for text in texts
    ]

    assert counts == vocabulary.count(texts) and len(cache) < 100


def test_counts_edge_case_rows_without_truncation_and_preserves_other_columns(
    spark, vocabulary, library
):
    rows = [(None, None), (0, ""), (0, ""), *enumerate(EDGE_CASE_TEXTS, start=1)]

    counts_df = with_token_counts(
        with_extra_columns(make_documents_df(spark, rows), "n_tokens", "segment"),
        vocabulary,
    )

    assert [(row.doc_id, row.text) for row in counts_df.collect()] == rows
    for row in counts_df.collect():
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens, row.segment) == (
            len(text.encode()),
            len(library.encode(text)),
            "segment",
        )
    assert counts_df.columns.count("n_tokens") == 1
    assert with_token_counts(make_documents_df(spark, []), vocabulary).collect() == []


def test_load_rejects_normalising_or_missing_model(spark, path, tmp_path):
    # Append a protobuf field that enables removal of extra whitespace.
    with open(path, "rb") as file:
        (tmp_path / "trimming.model").write_bytes(file.read() + b"\x1a\x02\x20\x01")

    with pytest.raises(ValueError, match="not a plain byte-pair model"):
        Vocabulary.load(spark, str(tmp_path / "trimming.model"))
    with pytest.raises(FileNotFoundError):
        Vocabulary.load(spark, str(tmp_path / "absent.model"))


def test_query_matches_sentencepiece_for_every_document(spark, small_dir, library):
    counts_by_id = collect_by_id(queries.document_token_counts(spark, small_dir))

    documents = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    assert len(counts_by_id) == len(documents) and any(
        row.over_limit for row in counts_by_id.values()
    )
    for row in documents:
        n_tokens = len(library.encode(row["text"]))
        assert counts_by_id[row["doc_id"]] == (
            row["doc_id"],
            len(row["text"].encode()),
            n_tokens,
            n_tokens > 4096,
        )
