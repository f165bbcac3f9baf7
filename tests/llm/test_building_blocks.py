"""Tests for tokenization, tiling, Bloom filters, connected components, labelled samples and calibration."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_if, lit

from cellwear.llm.components import connected_components
from cellwear.llm.frames import iter_text_chunks
from cellwear.llm.isotonic import IsotonicCurve
from cellwear.llm.labelled import join_labels, deduplicate_labelled
from cellwear.llm.sieve import bloom_filter
from cellwear.llm.text import encode_characters, tokenize_words
from cellwear.llm.tiles import rebatch_by_group, with_tiles
from tests.llm.corpus import (
    make_documents_df,
    generate_prose,
    find_connected_components,
)
from tests.support import make_df


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("abÉé1 ,\n", max_size=20), min_size=1, max_size=5))
def test_tokenize_words_matches_regex_and_hashes_consistently(texts):
    tokens, hashes = tokenize_words(encode_characters(texts)), set()
    for text, first, end in zip(texts, tokens.bounds, tokens.bounds[1:]):
        words = [
            text[start:stop]
            for start, stop in zip(tokens.starts[first:end], tokens.ends[first:end])
        ]
        assert words == re.findall(r"\w+", text)
        hashes |= set(zip(map(str.lower, words), tokens.hashes[first:end]))
    assert (
        len(hashes)
        == len({word for word, _ in hashes})
        == len({value for _, value in hashes})
    )


def test_ideographs_are_single_tokens_and_invalid_utf8_is_replaced():
    assert tokenize_words(encode_characters(["ab漢字cd"])).starts.tolist() == [
        0,
        2,
        3,
        4,
    ]
    assert list(iter_text_chunks(pa.array([b"a\xff", None]).view(pa.string()))) == [
        ["a�", ""]
    ]


def test_tiles_are_bounded_and_cover_each_bucket_pair_exactly_once(spark):
    df = spark.range(130).selectExpr("IF(id < 120, 0, id % 3 + 1) AS key", "id")
    tiles = defaultdict(list)
    for row in with_tiles(df, ["key"], "id", 10).collect():
        tiles[row.key, row.tile].append(row)

    pairs = (pair for tile in tiles.values() for pair in combinations(sorted(tile), 2))
    pair_counts = Counter(
        (left.id, right.id) for left, right in pairs if left.side == -right.side
    )

    expected = [
        (left.id, right.id)
        for left, right in combinations(df.collect(), 2)
        if left.key == right.key
    ]
    assert pair_counts == Counter(expected)
    assert max(map(len, tiles.values())) < 40


def test_size_estimates_split_skewed_bucket_without_losing_pairs(spark):
    df = spark.range(30_000).selectExpr("IF(id < 10000, -1, id DIV 100) AS key", "id")
    side_counts = (count_if(col("side") == side) for side in (-1, 0, 1))

    tiles = (
        with_tiles(df, ["key"], "id", 512)
        .groupBy("key", "tile")
        .agg(*side_counts)
        .collect()
    )

    pair_counts = Counter()
    for key, _, n_left, n_diagonal, n_right in tiles:
        pair_counts[key] += n_left * n_right + n_diagonal * (n_diagonal - 1) // 2
        assert n_left + n_diagonal + n_right < 3 * 512
    assert pair_counts == {-1: 10_000 * 9_999 // 2} | dict.fromkeys(
        range(100, 300), 100 * 99 // 2
    )
    assert sum(tile.key >= 0 for tile in tiles) == 200


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7), st.integers(1, 7))
def test_rebatch_by_group_never_splits_groups(
    keys, input_batch_size, target_batch_size
):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        input_batch_size
    )
    result = rebatch_by_group(batches, ["key"], target_batch_size)

    groups = [
        batch["key"][start:end].to_pylist()
        for batch, bounds in result
        for start, end in zip(bounds, bounds[1:])
    ]

    assert groups == [[key] * count for key, count in sorted(Counter(keys).items())]


def test_connected_components_handles_chain_and_star_across_partitions(
    spark, session_options
):
    nodes = random.Random(1).sample(range(-1000, 1000), 200)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((5000, node) for node in nodes[100:]),
        (7000, 7000),
        (nodes[0], nodes[1]),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )

    with session_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = connected_components(
            make_df(spark, edges, "node long, parent long")
        ).collect()

    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    documents = make_documents_df(
        spark, [(doc_id, generate_prose(30, min(doc_id, 299))) for doc_id in range(400)]
    )
    labels = [
        *((doc_id, 0) for doc_id in range(3, 400)),
        (0, None),
        (1, 7),
        (2, 0),
        (2, 1),
        (None, 1),
    ]
    labels = make_df(spark, labels, "doc_id long, mark int")

    rows = deduplicate_labelled(
        join_labels(documents, labels, "mark", 1000), "doc_id"
    ).collect()

    assert {row.doc_id: row.label for row in rows} == {2: 1} | dict.fromkeys(
        range(3, 300), 0
    )
    assert 25 < join_labels(documents, labels, "mark", 50).count() < 75


def test_labelled_documents_sharing_one_line_are_not_duplicates(spark):
    unrelated = [
        (doc_id, f"{generate_prose(40, doc_id)}\n{generate_prose(20, 'shared')}")
        for doc_id in range(200)
    ]
    near_duplicates = [
        (doc_id, f"{generate_prose(3000, 'copied')} {doc_id}")
        for doc_id in range(200, 210)
    ]
    labelled_df = make_documents_df(spark, unrelated + near_duplicates).withColumn(
        "label", lit(1)
    )

    assert sorted(
        row.doc_id for row in deduplicate_labelled(labelled_df, "doc_id").collect()
    ) == list(range(201))


def test_isotonic_calibration_pools_adjacent_violators(spark):
    pairs = [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 0), (0.6, 1), (0.6, 0), (0.9, 1)]
    df = make_df(spark, pairs, "raw double, label int")

    curve = IsotonicCurve.fit(df, col("raw"), 0.0, 1.0)

    calibrated = [row[0] for row in df.select(curve.apply(col("raw"))).collect()]
    assert calibrated == pytest.approx([0, 1 / 3, 1 / 3, 1 / 3, 0.5, 0.5, 1])


@pytest.mark.parametrize(
    ("words", "most_strangers"), [(1, 9000), (256, 700), (1 << 20, 5)]
)
def test_bloom_filter_returns_each_match_once_with_bounded_false_positives(
    spark, words, most_strangers
):
    df = spark.range(10_000).selectExpr("id", "nullif(id % 7, 0) AS part")

    id_counts = Counter(
        row.id
        for row in bloom_filter(
            df, df.filter("id % 10 = 0"), ["id", "part"], words
        ).collect()
    )

    assert id_counts.keys() >= set(range(0, 10_000, 10)) and set(
        id_counts.values()
    ) == {1}
    assert len(id_counts) - 1000 <= most_strangers
