"""Tests that validate each corpus pipeline stage against its own input."""

from collections import Counter

import pytest

import corpus_pipeline
from cellwear.llm.simhash_dedup import SimHashSettings, compute_simhash
from cellwear.llm.tables import COLUMNS, load
from cellwear.runtime import checkpoint
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_prose,
    with_extra_columns,
)
from tests.support import read_stored_rows


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(3, generate_prose(50, 1))] * 2,
        (3, generate_prose(50, 2)),
        (4, generate_prose(50_000, 3)),
        (None, generate_prose(9, 4)),
    ]
    return with_extra_columns(
        make_documents_df(spark, rows), "copied_share", "fingerprint", "matches", "copy"
    )


def run_pipeline(spark, documents, data_dir, work_folder):
    documents.write.parquet(f"{work_folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        load(spark, data_dir, name).write.parquet(f"{work_folder}/{name}.parquet")
    return corpus_pipeline.run(spark, str(work_folder))


def test_pipeline_applies_every_stage_to_stored_and_edge_case_documents(
    spark, small_dir, tmp_path, monkeypatch
):
    stage_inputs = []

    def spy_on(stage):
        def record_input(session, docs, sf_dir):
            assert tuple(docs.columns) == COLUMNS["documents"]
            stage_inputs.append(collect_by_id(docs))
            return stage(
                session, with_extra_columns(docs, "score", "matches", "copy"), sf_dir
            )

        return record_input

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    edge_cases = [
        (-1, None),
        (-2, ""),
        (None, generate_prose(200, 1)),
        *[(-3, generate_prose(200, 2))] * 2,
        (-4, generate_prose(50_000, 3)),
    ]

    mixed_df = run_pipeline(
        spark,
        load(spark, small_dir, "documents").union(make_documents_df(spark, edge_cases)),
        small_dir,
        tmp_path,
    )

    raw, filtered, stripped, deduped, decontaminated = stage_inputs
    assert (
        raw.keys()
        > filtered.keys()
        >= stripped.keys()
        > deduped.keys()
        > decontaminated.keys()
    )
    labels = read_stored_rows(small_dir, "labels")
    assert sum(
        (row["doc_id"] in filtered) == row["quality"] for row in labels
    ) > 0.98 * len(labels)
    line_counts = Counter(
        line
        for row in stripped.values()
        for line in set((row.text or "").split("\n"))
        if line.strip()
    )
    assert max(line_counts.values()) < 5
    assert all(row.n_chars == len(row.text) for row in stripped.values() if row.text)
    assert len(
        {compute_simhash(row.text or "", SimHashSettings()) for row in deduped.values()}
    ) == len(deduped)
    benchmark = [row["text"] for row in read_stored_rows(small_dir, "benchmark")]
    assert decontaminated == {
        key: row
        for key, row in deduped.items()
        if not any(item in (row.text or "") for item in benchmark)
    }
    mixed_rows = mixed_df.collect()
    assert all(
        row[:5] == tuple(decontaminated[row.doc_id]) and row["copy"] <= 2
        for row in mixed_rows
    )
    output_words, input_words = (
        sum(len((row.text or "").split()) for row in rows)
        for rows in (mixed_rows, decontaminated.values())
    )
    assert 1.35 < output_words / input_words < 1.65


def test_drops_near_duplicate_documents_but_strips_only_quoted_paragraphs(
    spark, tiny_dir
):
    originals = {
        doc_id: [generate_prose(40, (doc_id, i)) for i in range(10)]
        for doc_id in range(20)
    }
    expected = {
        doc_id: "\n".join(paragraphs) for doc_id, paragraphs in originals.items()
    } | {200: generate_prose(30, "own")}
    near_duplicates = [
        (100 + doc_id, f"Edited {expected[doc_id]}") for doc_id in originals
    ]
    doc_with_quote = {200: f"{originals[0][3]}\n{expected[200]}"}
    docs = make_documents_df(
        spark,
        [*(expected | doc_with_quote).items(), *near_duplicates, (300, expected[1])],
    )

    for stage in (
        corpus_pipeline.strip_recurring_lines,
        corpus_pipeline.keep_one_per_group,
    ):
        docs = checkpoint(stage(spark, docs, tiny_dir))

    assert sorted(row[:2] for row in docs.collect()) == sorted(expected.items())


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("line_dedup", {1: 1, 2: 1, 3: 3, 4: 1, None: 1}),
        ("simhash_dedup", {1: 1, 3: 2, 4: 1, None: 1}),
        ("decontamination", {1: 1, 2: 1, 3: 3, 4: 1, None: 1}),
    ],
)
def test_filter_stage_handles_edge_case_rows(
    spark, tiny_dir, odd_documents, name, kept
):
    result = dict(corpus_pipeline.STAGES)[name](spark, odd_documents, tiny_dir)

    assert tuple(result.columns) == COLUMNS["documents"]
    assert Counter(row.doc_id for row in result.collect()) == kept


def test_mixing_handles_edge_case_rows_and_samples_duplicates_together(
    spark, tiny_dir, odd_documents
):
    id_counts = Counter(
        row.doc_id
        for row in corpus_pipeline.mix_to_weights(
            spark, odd_documents, tiny_dir
        ).collect()
    )

    assert (
        id_counts.pop(3) in (3, 6)
        and id_counts.keys() == {1, 2, 4, None}
        and set(id_counts.values()) <= {1, 2}
    )


def test_empty_input_returns_empty_mix(spark, tiny_dir, tmp_path):
    assert run_pipeline(
        spark, make_documents_df(spark, []), tiny_dir, tmp_path
    ).isEmpty()
