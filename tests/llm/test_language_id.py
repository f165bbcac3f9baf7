"""Tests for language identification: features, held-out accuracy and edge cases."""

import math
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwear.llm.language_id import (
    LanguageSettings,
    best_temperature,
    fit_language_id,
    count_ngrams,
    temperature_sums,
)
from cellwear.llm.queries import document_languages
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_prose,
    with_extra_columns,
)
from tests.support import read_stored_rows

# Synthetic languages with largely overlapping alphabets.
ALPHABETS = {"one": "abcdefgh", "two": "abcdefñó", "three": "abcdжзик"}


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("abÉ1 .", max_size=12), min_size=1, max_size=4))
def test_ngram_counts_match_reference(texts):
    _, counts, offsets = count_ngrams(texts, LanguageSettings())

    for text, start, end in zip(texts, offsets, offsets[1:]):
        padded = f" {' '.join(words)} " if (words := re.findall("[abÉ]+", text)) else ""
        ngrams = Counter(
            padded[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(padded) - size + 1)
        )
        assert sorted(counts[start:end]) == sorted(ngrams.values())


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.standard_normal((5000, 3))
    targets = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)

    sums = temperature_sums(4 * logits, targets)

    assert best_temperature(sums) == pytest.approx(4, rel=0.1)
    partial_sums = (
        temperature_sums(4 * logits[offset::2], targets[offset::2]) for offset in (0, 1)
    )
    np.testing.assert_allclose(sum(partial_sums), sums)
    assert best_temperature(temperature_sums(logits[:0], targets[:0])) == 1


def test_single_shard_matches_reference_ftrl_and_ties_resolve_to_first_language(spark):
    # With fewer than five rows per language, none are held out for temperature calibration.
    rows = [
        (None, generate_prose(10, (seed, lang), ALPHABETS[lang]), lang)
        for seed in range(4)
        for lang in ALPHABETS
    ]
    training = make_documents_df(spark, rows)
    config = LanguageSettings(shards=1, epochs=2)

    model = fit_language_id(training, config)

    z, n = defaultdict(float), defaultdict(float)
    ngrams_by_text = {
        text: next(model.vocabulary.vectors([text]))[0] for _, text, _ in rows
    }
    observed_pairs = {
        (ngram, model.languages.index(lang))
        for _, text, lang in rows
        for ngram in ngrams_by_text[text]
    }

    def compute_weight(*key):
        denominator = (
            config.rate_smoothing + math.sqrt(n[key])
        ) / config.learning_rate + config.l2
        return (
            0.0
            if abs(z[key]) <= config.l1
            else -(z[key] - math.copysign(config.l1, z[key])) / denominator
        )

    for row in (
        training.selectExpr("*", "xxhash64(lang, text) AS lot").sort("lot").collect()
        * config.epochs
    ):
        [vector] = (dict(zip(*pair)) for pair in model.vocabulary.vectors([row.text]))
        exp_logits = [
            math.exp(
                sum(
                    value * compute_weight(ngram, label)
                    for ngram, value in vector.items()
                )
            )
            for label in range(3)
        ]
        for label, language in enumerate(model.languages):
            for ngram, value in vector.items():
                if (ngram, label) not in observed_pairs:
                    continue
                gradient = value * (
                    exp_logits[label] / sum(exp_logits) - (language == row.lang)
                )
                prev_n = n[ngram, label]
                sigma = (
                    math.sqrt(prev_n + gradient**2) - math.sqrt(prev_n)
                ) / config.learning_rate
                z[ngram, label] += gradient - sigma * compute_weight(ngram, label)
                n[ngram, label] += gradient**2
    np.testing.assert_allclose(
        model.weights,
        [compute_weight(*pair) for pair in sorted(observed_pairs)],
        atol=1e-6,
    )
    tied_predictions = (
        replace(model, weights=0 * model.weights)
        .predict(training)
        .select("lang_pred", "score")
    )
    assert set(tied_predictions.collect()) == {("one", 1 / 3)}


def test_classifies_100_languages_with_saturated_hash_space(spark, session_options):
    # Each synthetic language shares half of its alphabet with the next.
    alphabets = {
        f"l{label}": [chr(0x4E00 + 10 * label + offset) for offset in range(20)]
        for label in range(100)
    }

    def make_corpus(seeds, length):
        rows = [
            (None, generate_prose(length, (seed, lang), alphabets[lang]), lang)
            for seed in seeds
            for lang in alphabets
        ]
        return make_documents_df(spark, rows)

    with session_options({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        model = fit_language_id(make_corpus(range(12), 150))

    assert len(model.vocabulary.idf) > 0.8 * 2**18
    assert len(model.weights) < 0.05 * len(model.vocabulary.idf) * len(alphabets)
    assert all(
        row.lang_pred == row.lang
        for row in model.predict(make_corpus([20, 21], 20)).collect()
    )


def test_held_out_accuracy_on_stored_documents(spark, small_dir):
    predictions = collect_by_id(document_languages(spark, small_dir))

    held_out = [
        row
        for row in read_stored_rows(small_dir, "documents")
        if predictions[row["doc_id"]].held_out
    ]
    accuracy = np.mean(
        [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
    )
    assert accuracy > 0.98
    assert np.mean(
        [predictions[row["doc_id"]].score for row in held_out]
    ) == pytest.approx(accuracy, abs=0.04)


def test_model_handles_edge_cases_and_is_sparse_and_partition_independent(spark):
    rows = [
        (None, generate_prose(30, (seed, lang), ALPHABETS[lang]), lang)
        for seed in range(60)
        for lang in ALPHABETS
    ]
    training = make_documents_df(
        spark, [*rows, *rows[:5], (1, None, "one"), (2, "", "two"), (3, "abc", None)]
    )
    model = fit_language_id(with_extra_columns(training, "target", "shard"))
    texts = [
        None,
        "",
        "12 ?!",
        generate_prose(100_000, 0, ALPHABETS["two"]),
        "жик зад",
        "жик зад",
        "漢字",
    ]
    documents = with_extra_columns(
        make_documents_df(spark, [(None, text, "one") for text in texts]),
        "score",
        "a.b",
    )

    predictions = model.predict(documents).collect()

    assert [row.lang_pred for row in predictions[:-1]] == [
        "und",
        "und",
        "und",
        "two",
        "three",
        "three",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0]
    assert (
        predictions[-1].lang_pred in ALPHABETS
        and predictions[-1].score < predictions[3].score <= 1
    )
    assert (model.weights == 0).mean() > 0.05
    np.testing.assert_array_equal(
        fit_language_id(training.repartition(3)).weights, model.weights
    )
    assert model.predict(documents.limit(0)).isEmpty()
    assert {
        row.lang_pred
        for row in fit_language_id(training.limit(0)).predict(documents).collect()
    } == {"und"}
