"""Tests for benchmark decontamination using synthetic items injected into synthetic documents."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from cellwear.llm.decontamination import (
    DecontaminationSettings,
    decontaminate,
    find_short_items,
    with_benchmark_matches,
)
from cellwear.llm.hamming_index import HammingIndex, WindowHasher
from cellwear.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_prose,
    with_extra_columns,
    words,
)
from tests.support import read_stored_rows, make_df

BENCHMARK_ITEMS = {
    size: generate_prose(size, f"item {size}") for size in (*range(4, 70), 300, 700)
}


def make_benchmark_df(spark, rows):
    return make_df(spark, list(rows), "item_id long, text string")


@pytest.mark.parametrize("width", [1, 7, 255, 301])
def test_window_fingerprints_are_bitwise_majorities(width):
    shingles = np.random.default_rng(width).integers(
        0, 2**64, 2000, np.uint64
    ) | np.uint64(1)
    starts = np.array([0, 1, 900, 2000 - width])
    windows = [shingles[start : start + width].tolist() for start in starts]

    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in window) > width
        )
        for window in windows
    ]

    assert (
        WindowHasher(shingles, width).fingerprints(starts, width).tolist() == expected
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 500, np.uint64)
    queries = fingerprints.repeat(4) ^ np.packbits(
        rng.random((2000, 64)) < rng.random((2000, 1)) / 5
    ).view(np.uint64)

    actual = {
        (query, entry)
        for query, entry, _ in HammingIndex(fingerprints, radius)
        .search(queries)
        .tolist()
    }

    assert actual == set(
        map(
            tuple,
            np.argwhere(
                np.bitwise_count(queries[:, None] ^ fingerprints) <= radius
            ).tolist(),
        )
    )


def test_matches_items_at_any_size_and_offset_in_single_or_multiple_passes(spark):
    prefixes = {offset: generate_prose(offset, offset) + " " for offset in range(8)}
    contaminated = {
        8 * size + offset: prefix + item
        for size, item in BENCHMARK_ITEMS.items()
        for offset, prefix in prefixes.items()
    }
    rows = [
        (doc_id, f"{text} {generate_prose(doc_id % 3, doc_id)}")
        for doc_id, text in contaminated.items()
    ]
    documents = make_documents_df(spark, rows)
    benchmark = make_benchmark_df(spark, BENCHMARK_ITEMS.items())

    actual = collect_by_id(with_benchmark_matches(documents, benchmark))

    for doc_id, text in contaminated.items():
        assert actual[doc_id].matches == [
            (doc_id // 8, len(prefixes[doc_id % 8]), len(text) - 1, 0, 1.0)
        ]
    assert (
        collect_by_id(
            with_benchmark_matches(
                documents, benchmark, DecontaminationSettings(index_words=2000)
            )
        )
        == actual
    )


def test_drops_near_duplicates_and_keeps_partial_overlaps(spark):
    edited, clean = [], []
    for size in range(30, 70):
        item, pos = BENCHMARK_ITEMS[size].split(), size // 3
        edited += [
            [*item[:pos], *inserted, *item[pos + num_deleted :]]
            for inserted, num_deleted in ((["x"], 1), (["x", "y"], 0), ([], 1))
        ]
        clean += [item[: size // 2], sorted(item)]
    rows = [
        (doc_id, f"{generate_prose(40, 1)} {' '.join(tokens)} {generate_prose(40, 2)}")
        for doc_id, tokens in enumerate(edited + clean)
    ]

    retained = collect_by_id(
        decontaminate(
            make_documents_df(spark, rows),
            make_benchmark_df(spark, BENCHMARK_ITEMS.items()),
        )
    )

    assert retained.keys() >= set(range(len(edited), len(rows)))
    assert len(retained) - len(clean) <= 0.05 * len(edited)


def max_weighted_containment(item_tokens, doc_tokens, idf):
    """Return the maximum IDF-weighted containment of the item's bigrams over all document windows."""

    def total_weight(bigram_counts):
        return sum(
            count * (idf[first] + idf[second])
            for (first, second), count in bigram_counts.items()
        )

    item_bigrams = Counter(pairwise(item_tokens))
    doc_bigrams = list(pairwise(doc_tokens))
    window_size = item_bigrams.total() + 2 * (item_bigrams.total() // 4)
    return max(
        total_weight(item_bigrams & Counter(doc_bigrams[start : start + window_size]))
        for start in range(len(doc_bigrams))
    ) / total_weight(item_bigrams)


@pytest.mark.parametrize(
    ("settings", "recall"),
    [
        (DecontaminationSettings(), 0.99),
        (DecontaminationSettings(radius=11, index_words=600), 1),
    ],
)
def test_fuzzy_matches_agree_with_brute_force_on_random_edits(spark, settings, recall):
    rng = random.Random(0)
    items = {
        size: rng.choices(words(size if size % 3 else 5, size), k=size)
        for size in range(15, 61)
    }
    doc_freq = Counter(word for item in items.values() for word in set(item))
    idf = {word: math.log1p(len(items) / count) for word, count in doc_freq.items()}
    rows, expected = [], {}
    for doc_id, size in enumerate(list(items) * 20):
        edited = list(items[size])
        for _ in range(rng.randint(1, size // 5)):
            pos, (inserted, num_deleted) = rng.randrange(len(edited)), rng.choice(
                [(["x"], 1), (["x", "y"], 0), ([], 1)]
            )
            edited[pos : pos + num_deleted] = inserted
        tokens = [
            *words(doc_id % 7 * 5, "before"),
            *edited,
            *words(doc_id % 5 * 5, "after"),
        ]
        rows.append((doc_id, " ".join(tokens)))
        if (
            similarity := max_weighted_containment(items[size], tokens, idf)
        ) >= 0.7 - 1e-9:
            expected[doc_id, size] = similarity
    benchmark = make_benchmark_df(
        spark, ((size, " ".join(item)) for size, item in items.items())
    )

    matched = with_benchmark_matches(
        make_documents_df(spark, rows), benchmark, settings
    ).collect()

    actual = {
        (row.doc_id, match.item_id): match.similarity
        for row in matched
        for match in row.matches
    }
    # Exclude similarities exactly at the threshold from recall, since they depend on rounding.
    above_threshold = {
        key for key, similarity in expected.items() if similarity > 0.7 + 1e-9
    }
    assert len(above_threshold & actual.keys()) >= recall * len(above_threshold) > 600
    assert actual == pytest.approx({key: expected.get(key) for key in actual})


def test_all_candidates_come_from_hamming_search(spark, monkeypatch):
    # Insert a word after every fifth word so that no window matches the original item exactly.
    edited = {
        size: re.sub(r"(\S+ ){5}", r"\g<0>x ", BENCHMARK_ITEMS[size])
        for size in range(30, 70)
    }
    documents = make_documents_df(spark, [*edited.items(), (0, BENCHMARK_ITEMS[20])])
    benchmark = make_benchmark_df(spark, BENCHMARK_ITEMS.items())

    def get_flagged_ids(radius):
        matched = with_benchmark_matches(
            documents, benchmark, DecontaminationSettings(radius=radius)
        )
        return collect_by_id(matched.filter("size(matches) > 0")).keys()

    assert (
        {0}
        == get_flagged_ids(0)
        < get_flagged_ids(7)
        <= get_flagged_ids(11)
        == {0, *edited}
    )
    monkeypatch.setattr(HammingIndex, "search", lambda *_: np.empty((0, 3), int))
    assert not get_flagged_ids(11)


def test_large_benchmark_is_collected_and_broadcast_in_bounded_batches(
    spark, monkeypatch
):
    texts = [
        None,
        "",
        BENCHMARK_ITEMS[20],
        BENCHMARK_ITEMS[20],
        f"{BENCHMARK_ITEMS[30]} {BENCHMARK_ITEMS[700]}",
        generate_prose(50, "clean"),
        generate_prose(9, "no id"),
    ]
    documents = with_extra_columns(
        make_documents_df(spark, list(enumerate(texts))), "matches", "digest", "a.b"
    )
    benchmark = make_benchmark_df(
        spark, [*BENCHMARK_ITEMS.items(), (None, texts[-1]), (1, None)]
    )
    expected = collect_by_id(with_benchmark_matches(documents, benchmark))
    batches, to_arrow = [], type(benchmark).toArrow
    monkeypatch.setattr(
        type(benchmark),
        "toArrow",
        lambda df: batches.append(to_arrow(df)) or batches[-1],
    )
    settings = DecontaminationSettings(index_words=1000)

    assert (
        collect_by_id(with_benchmark_matches(documents, benchmark, settings))
        == expected
    )
    assert len(batches) == 4 and max(map(len, batches)) < len(BENCHMARK_ITEMS) / 2
    assert decontaminate(documents.limit(0), benchmark, settings).isEmpty()


def test_handles_edge_case_rows(spark):
    question = generate_prose(12, "question")
    items = [
        (1, BENCHMARK_ITEMS[20]),
        (1, BENCHMARK_ITEMS[20]),
        (None, BENCHMARK_ITEMS[30]),
        (2, None),
        (3, ""),
        (4, "Yes"),
        (5, f"{question}\nB"),
    ]
    head, tail = BENCHMARK_ITEMS[20].split(". ")
    texts = [
        None,
        "",
        "Yes",
        head,
        tail,
        f"{generate_prose(100_000, 0)} {BENCHMARK_ITEMS[30]}",
        question,
    ]
    rows = [
        *enumerate(texts),
        *[
            (
                7,
                f"{BENCHMARK_ITEMS[20]} {BENCHMARK_ITEMS[20]}".upper().replace(
                    " ", ",\n"
                ),
            )
        ]
        * 2,
        (None, BENCHMARK_ITEMS[20]),
    ]
    documents = with_extra_columns(
        make_documents_df(spark, rows), "matches", "row", "a.b"
    )
    benchmark = make_benchmark_df(spark, items)

    actual = [
        row.matches
        for row in with_benchmark_matches(
            documents, with_extra_columns(benchmark, "words")
        ).collect()
    ]

    assert [[match.item_id for match in matches] for matches in actual] == [[]] * 5 + [
        [None],
        [5, 5],
        [1],
        [1],
        [1],
    ]
    assert actual[7][0].start == 0
    assert find_short_items(benchmark).collect() == [(4, 1)]
    assert decontaminate(documents, benchmark.limit(0)).collect() == documents.collect()
    assert decontaminate(documents.limit(0), benchmark).isEmpty()


def test_flags_stored_documents_containing_benchmark_items(spark, small_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalize_text, read_stored_rows(small_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_stored_rows(small_dir, "documents")
    }

    actual = {
        row.doc_id: row.contaminated
        for row in benchmark_contamination(spark, small_dir).collect()
    }

    assert actual == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
