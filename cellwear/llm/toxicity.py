"""Toxic passage detection by maximum-scoring segment search.

1. Each word is scored by the log-odds of the word and of its stem occurring in a toxic rather than a clean document,
   under a Dirichlet prior centred on no difference (Monroe, Colaresi and Quinn 2008). Log-odds are soft-thresholded
   by their sampling error, and each word incurs a small drift penalty, so neutral text scores negatively.
2. One linear scan (Ruzzo and Tompa 1999) finds all maximal-scoring segments of a document.
3. In clean text of n words, segments that score S or more occur ``K n exp(-lambda S)`` times on average, so the top
   score follows an extreme-value distribution (Karlin and Altschul 1990). K and lambda are fitted on clean documents.
   This gives each segment a p-value adjusted for document length.
4. A document's evidence is the sum of ``-ln p`` over its segments. Isotonic regression calibrates it to a probability.

Steps 3 and 4 are fitted on leave-one-out scores, which exclude each labelled document from the word counts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    transform,
    when,
)

from cellwear.llm.frames import map_texts, iter_text_chunks, with_derived_columns
from cellwear.llm.isotonic import IsotonicCurve
from cellwear.llm.labelled import select_training_rows, join_labels
from cellwear.llm.text import encode_characters, tokenize_words
from cellwear.runtime import checkpoint, collect_bounded

MAX_LEXICON_WORDS = 2_000_000
_SCAN_RESULT_TYPE = "struct<words: long, segments: array<struct<start: long, end: long, log_odds: double>>>"
_LOG_EVIDENCE_RANGE = (0.0, 5.0)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training and scoring settings for the toxicity model.

    ``prior_documents`` is the prior's weight per word. Log-odds shrink towards zero by ``standard_errors`` times
    their standard error. A stem is the first ``stem_length`` characters of a word, which allows scoring unseen word
    forms. Passages are reported at a p-value of ``significance`` or less. ``max_labelled_rows`` is an approximate cap
    on the training set size. ``thin_copies`` deduplicates labelled rows with the same text before fitting.
    """

    prior_documents: float = 5.0
    standard_errors: float = 2.0
    drift: float = 0.02
    stem_length: int = 5
    significance: float = 0.05
    max_labelled_rows: int = 100_000
    thin_copies: bool = True

    def __post_init__(self):
        if min(self.prior_documents, self.drift, self.stem_length) <= 0:
            raise ValueError("prior_documents, drift and stem_length must be positive")


@dataclass(frozen=True)
class Lexicon:
    """Sorted word and stem hashes with their log-odds. Unknown hashes have log-odds of zero."""

    hashes: np.ndarray
    log_odds: np.ndarray
    settings: ToxicitySettings

    def scan(self, texts: list[str]) -> list[tuple[int, list[tuple]]]:
        """Return each text's word count and maximal segments as (start, end, score), with code point offsets."""
        words = tokenize_words(encode_characters(texts), self.settings.stem_length)
        # Consecutive repeats of a word add no evidence, so only the first in each run counts.
        is_run_start = np.ones(len(words.hashes) + 1, bool)
        is_run_start[1:-1] = words.hashes[1:] != words.hashes[:-1]
        is_run_start[words.bounds] = True
        scores = (
            self._log_odds_of(words.hashes) + self._log_odds_of(words.stems)
        ) * is_run_start[:-1] - self.settings.drift
        results = []
        for start, end in pairwise(words.bounds.tolist()):
            starts, ends = words.starts[start:end], words.ends[start:end]
            segments = find_maximal_segments(scores[start:end])
            results.append(
                (
                    end - start,
                    [
                        (starts[first], ends[last], total)
                        for first, last, total in segments
                    ],
                )
            )
        return results

    def _log_odds_of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes))
        indices = np.searchsorted(self.hashes[:-1], hashes.view(np.int64))
        return np.where(
            self.hashes[indices] == hashes.view(np.int64), self.log_odds[indices], 0.0
        )


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null model for clean text: ``rate`` segments per word, with scores decaying exponentially at rate ``decay``."""

    rate: float
    decay: float

    def surprise(self, num_words: Column, log_odds: Column) -> Column:
        """Return ``-ln p``, where p is the probability that clean text of this length has a segment scoring as high."""
        log_expected = log(num_words * self.rate) - log_odds * self.decay
        return when(log_expected < -30, -log_expected).otherwise(
            -log(-expm1(-exp(log_expected)))
        )

    def evidence(self, scan: Column) -> Column:
        """Sum ``-ln p`` over all segments of a scanned text."""
        scores = scan.segments.log_odds
        return aggregate(
            scores, lit(0.0), lambda acc, score: acc + self.surprise(scan.words, score)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity scorer."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    curve: IsotonicCurve
    significance: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``passages``, ``evidence`` and ``score`` (the probability of label 1), based only on the full ``text``.

        Each passage has code point offsets ``start`` and ``end``, ``log_odds`` and a ``p_value``. Null and empty
        texts have no passages and get the lowest score. Segments are merged only if that increases their score.
        All rows, including duplicates, and other columns are preserved; existing columns with these three names are
        replaced. Empty input gives empty output.
        """

        def build_output_columns(scan: Column) -> dict[str, Column]:
            def with_p_value(segment: Column) -> Column:
                return segment.withField(
                    "p_value", exp(-self.law.surprise(scan.words, segment.log_odds))
                )

            passages = F.filter(
                transform(scan.segments, with_p_value),
                lambda x: x.p_value <= self.significance,
            )
            return {"passages": passages, "evidence": self.law.evidence(scan)}

        scanned_df = with_derived_columns(
            documents,
            map_texts("text", self.lexicon.scan, _SCAN_RESULT_TYPE),
            build_output_columns,
        )
        return scanned_df.withColumn("score", self.curve.apply(log1p("evidence")))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels``. It finds no passages if either class is missing."""
    labelled_df = join_labels(documents, labels, label_col, settings.max_labelled_rows)
    train_df = select_training_rows(
        labelled_df, "text", thin_copies=settings.thin_copies
    )
    lexicon_table = collect_bounded(
        _word_log_odds(train_df, settings), MAX_LEXICON_WORDS, "the lexicon"
    ).sort_by("word")
    lexicon, *leave_one_out_lexicons = (
        Lexicon(
            lexicon_table["word"].to_numpy(),
            lexicon_table[col_name].to_numpy(),
            settings,
        )
        for col_name in ("log_odds", "without_clean", "without_toxic")
    )
    clean_df, toxic_df = (
        train_df.filter(col("label") == label).select(
            "label",
            map_texts("text", class_lexicon.scan, _SCAN_RESULT_TYPE).alias("scan"),
        )
        for label, class_lexicon in enumerate(leave_one_out_lexicons)
    )
    scans_df = checkpoint(clean_df.union(toxic_df))

    totals_df = scans_df.filter("label = 0").selectExpr(
        "sum(scan.words)",
        "sum(size(scan.segments))",
        "sum(aggregate(scan.segments.log_odds, 0D, (a, b) -> a + b))",
    )
    # A pseudocount of one segment with score 1 keeps the distribution defined when clean text has no segments.
    num_words, num_segments, total_score = (
        1 + round(total or 0, 6) for total in totals_df.first()
    )
    null_model = ExtremeValueLaw(num_segments / num_words, num_segments / total_score)
    curve = IsotonicCurve.fit(
        scans_df, log1p(null_model.evidence(col("scan"))), *_LOG_EVIDENCE_RANGE
    )
    return ToxicityModel(lexicon, null_model, curve, settings.significance)


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (first index, last index, sum) for every maximal-scoring segment, in linear time."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    # Entries are (first, last, prefix sum before, prefix sum after, index of the nearest earlier entry starting lower).
    stack = []
    for last, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        first, prev_lower = last, len(stack) - 1
        while prev_lower >= 0 and stack[prev_lower][2] >= low:
            prev_lower = stack[prev_lower][4]
        while prev_lower >= 0 and stack[prev_lower][3] < high:
            merge_index = prev_lower
            first, _, low, _, prev_lower = stack[merge_index]
            del stack[merge_index:]
        stack.append((first, last, low, high, prev_lower))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def _word_log_odds(train_df: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Compute log-odds for discriminative words, plus variants that leave out one clean or one toxic document."""
    count_fn = partial(_document_frequencies, stem_length=settings.stem_length)
    partial_counts_df = train_df.select("label", "text").mapInArrow(
        count_fn, "word long, clean long, toxic long"
    )
    counts_df = checkpoint(
        partial_counts_df.groupBy("word").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    total_clean, total_toxic = (
        1 + (total or 0)
        for total in counts_df.select(F.sum("clean"), F.sum("toxic")).first()
    )
    prior_toxic = settings.prior_documents * total_toxic / (total_clean + total_toxic)
    prior_clean = settings.prior_documents - prior_toxic

    def compute_log_odds(held_out_clean: int, held_out_toxic: int) -> Column:
        clean_count = greatest(col("clean") - held_out_clean, lit(0)) + prior_clean
        toxic_count = greatest(col("toxic") - held_out_toxic, lit(0)) + prior_toxic
        estimate = log(toxic_count / prior_toxic) - log(clean_count / prior_clean)
        error_margin = settings.standard_errors * sqrt(
            1 / toxic_count + 1 / clean_count
        )
        return signum(estimate) * greatest(F.abs(estimate) - error_margin, lit(0.0))

    scored_df = counts_df.withColumns(
        {
            "log_odds": compute_log_odds(0, 0),
            "without_clean": compute_log_odds(1, 0),
            "without_toxic": compute_log_odds(0, 1),
        }
    )
    return scored_df.filter(
        "log_odds != 0 OR without_clean != 0 OR without_toxic != 0"
    ).drop("clean", "toxic")


def _document_frequencies(
    batches: Iterable[pa.RecordBatch], stem_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch document frequencies of each word and stem for the clean and toxic classes."""
    for batch in batches:
        for label in (0, 1):
            doc_terms = [np.zeros(0, np.int64)]
            for texts in iter_text_chunks(
                batch["text"].filter(batch["label"].to_numpy() == label)
            ):
                words = tokenize_words(encode_characters(texts), stem_length)
                tokens = np.column_stack([words.hashes, words.stems]).view(np.int64)
                doc_terms += [
                    np.unique_counts(tokens[start:end]).values
                    for start, end in pairwise(words.bounds)
                ]
            hashes, counts = np.unique_counts(np.concatenate(doc_terms))
            yield pa.record_batch(
                {"word": hashes, "clean": counts * (1 - label), "toxic": counts * label}
            )
