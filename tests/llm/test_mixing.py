"""Tests for source mixing against a SQL reference and the invariants of systematic sampling."""

from collections import Counter
from decimal import Decimal
from itertools import accumulate, groupby

import pytest

from cellwear.llm.mixing import MixSettings, cyclic_weights, build_mix_plan, mix_sources
from cellwear.llm.queries import SOURCE_TARGETS_SQL, source_mix
from tests.llm.corpus import make_documents_df, run_sql, with_extra_columns
from tests.support import assert_same_rows, make_df


def test_source_targets_match_sql_on_stored_documents(spark, small_dir):
    mix = source_mix(spark, small_dir).toArrow()

    assert_same_rows(mix.select(range(4)), run_sql(SOURCE_TARGETS_SQL, small_dir))
    assert all(
        row["taken"] in (0, row["size"], 2 * row["size"]) for row in mix.to_pylist()
    )


def test_copy_counts_track_prefix_sum_regardless_of_partitioning(
    spark, session_options
):
    sources = ["hot"] * 6 + ["Z", "a", "é", None]
    rows = [
        (doc_id, "w " * (doc_id * 37 % 1009), None, sources[doc_id % 10])
        for doc_id in range(1000)
    ]
    documents = make_documents_df(spark, rows)
    weights = cyclic_weights(documents, (5, 2, 1))
    assert dict(weights.collect()) == {"Z": 5, "a": 2, "hot": 1, "é": 5, None: 2}

    plan = build_mix_plan(documents, weights).collect()

    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        1.5 * sum(row.size for row in plan)
    )
    for _, source_rows in groupby(
        sorted(plan, key=lambda row: (str(row.source), row.size)),
        lambda row: row.source,
    ):
        *_, largest = source_rows = list(source_rows)
        rate = largest.target / largest.source_size
        assert rate <= 2
        assert all(
            abs(num_copies - rate * num_docs) < 1
            for num_docs, num_copies in enumerate(
                accumulate(row.copies for row in source_rows), 1
            )
        )
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - largest.target)
            <= largest.size
        )
    with session_options({"spark.sql.shuffle.partitions": "13"}):
        assert set(build_mix_plan(documents.repartition(3), weights).collect()) == set(
            plan
        )


def test_copy_counts_match_sequential_systematic_sampling(spark):
    rows = [
        (doc_id, "w " * (doc_id % 9), None, "abc"[doc_id % 7 % 3])
        for doc_id in range(300)
    ]
    documents = make_documents_df(spark, rows)
    hashes = documents.selectExpr(
        "doc_id", "xxhash64(doc_id, 42) AS lot", "xxhash64(source, 42) AS start"
    )

    plan = (
        build_mix_plan(documents, cyclic_weights(documents, (3, 2, 1)))
        .join(hashes, "doc_id")
        .sort("size", "lot")
        .collect()
    )

    offsets = {row.source: Decimal(row.start % 10**9) / 10**9 for row in plan}
    for row in plan:
        rate = round(Decimal(row.target / row.source_size), 12)
        expected_copies, offsets[row.source] = divmod(offsets[row.source] + rate, 1)
        assert row.copies == expected_copies


def test_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, None, None, "a"),
        (2, "", None, "a"),
        *[(3, "x y", None, "a")] * 2,
        (None, "x " * 200_000, None, None),
    ]
    rows += [
        (4, " ", None, "blank"),
        (5, "x", None, "unlisted"),
        (6, "x", None, "unwanted"),
    ]
    documents = with_extra_columns(
        make_documents_df(spark, rows), "copy", "size", "copies", "origin", "a.b"
    )
    weights = [
        ("a", 1.0),
        ("a", None),
        (None, 1.0),
        ("blank", 1.0),
        ("unwanted", 0.0),
        ("absent", 9.0),
    ]
    weights = make_df(spark, weights, "source string, weight double")

    mixed = mix_sources(documents, weights, MixSettings(total_share=9, max_repeats=2))

    assert mixed.columns == documents.columns
    expected = Counter(
        (doc_id, copy) for doc_id in (1, 2, 3, 3, None) for copy in (1, 2)
    )
    assert Counter((row.doc_id, row["copy"]) for row in mixed.collect()) == expected
    assert mix_sources(
        documents.limit(0), cyclic_weights(documents.limit(0), (1,))
    ).isEmpty()
