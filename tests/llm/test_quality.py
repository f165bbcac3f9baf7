"""Tests for the quality classifier: kernel approximation, held-out accuracy and edge cases."""

import numpy as np
import pytest

from cellwear.llm.document_statistics import STATISTICS, compute_document_statistics
from cellwear.llm.isotonic import IsotonicCurve
from cellwear.llm.quality import FourierMap, QualitySettings, fit_quality
from cellwear.llm.queries import quality_scores
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_prose,
    with_extra_columns,
)
from tests.support import read_stored_rows, make_df


def corrupt_text(text, variant):
    """Corrupt text by uppercasing it, inserting symbols or repeating its first three words."""
    return [text.upper(), text.replace(" ", " ### "), " ".join(text.split()[:3] * 30)][
        variant % 3
    ]


def test_statistics_are_independent_of_other_texts_in_batch():
    text = "Go go go go.\n#1 x\n#1 x"

    single_stats = compute_document_statistics([text])[0]
    batched_stats = compute_document_statistics(["", "go go", text, "x"])[2]

    assert single_stats.tolist() == batched_stats.tolist()
    expected = {
        "repeated_word_share": 5 / 8,
        "top_word_share": 3 / 8,
        "symbol_share": 2 / 24,
    }
    expected |= {
        "repeated_trigram_share": 1 / 8,
        "repeated_line_share": 0.2,
        "unfinished_line_share": 0.4,
    }
    assert {
        name: single_stats[STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 3))

    features = FourierMap.draw(np.full(3, 2.0), 20_000, 1)(points)

    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_held_out_accuracy_on_stored_documents(spark, small_dir):
    scores_by_id = collect_by_id(quality_scores(spark, small_dir))

    held_out = [
        row
        for row in read_stored_rows(small_dir, "labels")
        if scores_by_id[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    scores_by_id[row["doc_id"]].predicted == label
                    for row in held_out
                    if row["quality"] == label
                ]
            )
            > 0.9
        )


def test_fit_matches_ridge_solution_and_scores_edge_case_rows(spark):
    texts = [
        (
            generate_prose(20 + 3 * seed, seed)
            if seed % 4
            else corrupt_text(generate_prose(90, seed), seed)
        )
        for seed in range(120)
    ]
    labels = [int(seed % 4 > 0) for seed in range(120)]
    train_df = with_extra_columns(
        make_documents_df(spark, [*enumerate(texts), (0, texts[0]), (None, None)]),
        "label",
        "signature",
    )
    labels_df = make_df(
        spark, [*enumerate(labels), (500, 1), (None, None)], "doc_id long, quality int"
    )

    model = fit_quality(train_df, labels_df)

    design_matrix = model.features(compute_document_statistics(texts))
    residuals = np.array(labels) - model.base_rate - design_matrix @ model.weights
    np.testing.assert_allclose(
        design_matrix.T @ residuals, QualitySettings().ridge * model.weights, atol=1e-9
    )
    unseen_texts = [
        None,
        "",
        generate_prose(100, "new"),
        generate_prose(100, "new"),
        generate_prose(100_000, 0),
        corrupt_text(generate_prose(100, "new"), 1),
    ]
    documents_df = with_extra_columns(
        make_documents_df(spark, [(None, text) for text in unseen_texts]),
        "score",
        "a.b",
    )
    (
        null_score,
        empty_score,
        clean_score,
        duplicate_score,
        long_score,
        corrupted_score,
    ) = (row.score for row in model.score(documents_df).collect())
    assert 0 <= null_score == pytest.approx(empty_score) and empty_score <= 1
    assert clean_score == pytest.approx(
        duplicate_score
    ) and corrupted_score < 0.5 < min(clean_score, long_score)
    assert model.score(documents_df.limit(0)).isEmpty()
    untrained_scores_df = fit_quality(train_df.limit(0), labels_df.limit(0)).score(
        documents_df
    )
    assert [row.score for row in untrained_scores_df.collect()] == [0.5] * len(
        unseen_texts
    )


def test_calibration_uses_leave_one_out_scores(spark, monkeypatch):
    texts = [
        (
            generate_prose(20 + 3 * seed, seed)
            if seed % 4
            else corrupt_text(generate_prose(90, seed), seed)
        )
        for seed in range(24)
    ]
    labels = np.arange(24) % 4 > 0
    calibration_rows = []
    original_fit = IsotonicCurve.fit
    labels_df = make_df(
        spark, list(enumerate(labels.astype(int))), "doc_id long, quality int"
    )
    monkeypatch.setattr(
        IsotonicCurve,
        "fit",
        lambda df, *args: calibration_rows.extend(df.collect())
        or original_fit(df, *args),
    )

    model = fit_quality(
        make_documents_df(spark, list(enumerate(texts))),
        labels_df,
        settings=QualitySettings(features=16),
    )

    design_matrix = np.vstack(
        [
            model.features(compute_document_statistics(texts)),
            np.sqrt(QualitySettings.ridge) * np.eye(16),
        ]
    )
    targets = np.append(labels - model.base_rate, np.zeros(16))
    leave_one_out_weights = [
        np.linalg.lstsq(
            np.delete(design_matrix, index, axis=0), np.delete(targets, index)
        )[0]
        for index in range(24)
    ]
    expected = [
        model.base_rate + inputs @ weights
        for inputs, weights in zip(design_matrix, leave_one_out_weights)
    ]
    assert sorted(row.raw for row in calibration_rows) == pytest.approx(
        sorted(expected)
    )
