"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are trained on a bounded sample of each
language using follow-the-regularised-leader (FTRL) with elastic-net penalties (McMahan et al. 2013). In each epoch,
a fixed number of shards start from the same state and their results are averaged, so the model does not depend on
cluster size. Part of the sample is held out to calibrate the softmax temperature.

An n-gram has a weight only for the languages whose training texts contain it. Adding a language therefore adds
weights for its own n-grams only, rather than for every n-gram of every script.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, pmod, xxhash64

from cellwear.functions.arrays import to_list_array, to_matrix
from cellwear.llm.frames import (
    CHUNK_ROWS,
    limit_text_batches,
    map_texts,
    iter_text_chunks,
    with_derived_columns,
)
from cellwear.llm.labelled import uniform_draw
from cellwear.llm.text import LETTER, MARK, encode_characters, span_indices
from cellwear.runtime import checkpoint, collect_bounded

UNDETERMINED = "und"
# The model is sent to every task, so its size is checked before training.
MAX_LANGUAGES = 1000
MAX_WEIGHTS = 1 << 24
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_INTERVAL = 5
_TEMPERATURES = np.geomspace(0.02, 50, 161)
# Shard states are averaged in chunks of this many values, so that no task has to hold every state in memory.
_VALUES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class LanguageSettings:
    """Hyperparameters. N-grams of up to ``longest_gram`` characters are hashed to ``2 ** hash_bits`` features.

    The training sample is capped at approximately ``max_rows_per_language`` documents per language.
    """

    longest_gram: int = 3
    hash_bits: int = 18
    learning_rate: float = 1.0
    rate_smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    shards: int = 8
    max_rows_per_language: int = 2500

    def __post_init__(self):
        if CHUNK_ROWS << self.hash_bits > 1 << 32:
            raise ValueError("hash_bits must be 20 or less")


@dataclass(frozen=True)
class Vocabulary:
    """Hashed n-grams seen in training. ``columns`` maps a hash to its feature index; unseen hashes map to 0."""

    columns: np.ndarray
    idf: np.ndarray
    settings: LanguageSettings

    def vectors(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's L2-normalised TF-IDF vector as (indices, values), empty if the text has no letters."""
        hashes, counts, offsets = count_ngrams(texts, self.settings)
        columns = self.columns[hashes]
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf[columns]
        for start, end in pairwise(offsets.tolist()):
            row_values = values[start:end].astype(np.float64)
            yield columns[start:end], row_values / (
                np.sqrt(row_values @ row_values) or 1.0
            )


@dataclass(frozen=True)
class WeightLayout:
    """Sparse (CSC) weight layout. Column ``i`` spans ``starts[i]:starts[i + 1]``; ``targets`` holds language indices."""

    starts: np.ndarray
    targets: np.ndarray
    n_languages: int

    def terms(
        self, columns: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight indices for a sparse vector's features, and the feature value for each weight."""
        column_starts = self.starts.take(columns)
        counts = self.starts.take(columns + 1) - column_starts
        offsets = np.repeat(column_starts + counts - counts.cumsum(), counts)
        return offsets + np.arange(len(offsets)), values.repeat(counts)

    def per_language(
        self, weight_indices: np.ndarray, products: np.ndarray
    ) -> np.ndarray:
        """Sum the feature-weight products by language."""
        return np.bincount(
            self.targets.take(weight_indices), products, self.n_languages
        ).astype(np.float64, copy=False)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier, with ``weights`` stored in ``layout`` order."""

    languages: tuple[str, ...]
    vocabulary: Vocabulary
    layout: WeightLayout
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred`` and its probability ``score``, without a shuffle.

        The full ``text`` is the only input. Null texts and texts without letters get ``und`` with score 0, as do all
        texts if the model has no languages. Ties resolve to the first language in code point order. All rows,
        including duplicates, and all other columns are preserved, and empty input gives empty output. Existing
        ``lang_pred`` and ``score`` columns are overwritten.
        """
        prediction = map_texts(
            "text", self._best, "struct<language: string, probability: double>"
        )
        return with_derived_columns(
            documents,
            prediction,
            lambda pred: {"lang_pred": pred.language, "score": pred.probability},
        )

    def logits(self, texts: list[str]) -> list[np.ndarray | None]:
        """Return each text's uncalibrated per-language scores, or None for a text without letters."""
        return [
            (
                self._logits_of(columns, values)
                if len(columns) and self.languages
                else None
            )
            for columns, values in self.vocabulary.vectors(texts)
        ]

    def _logits_of(self, columns: np.ndarray, values: np.ndarray) -> np.ndarray:
        weight_indices, values = self.layout.terms(columns, values)
        return self.layout.per_language(
            weight_indices, values * self.weights.take(weight_indices)
        )

    def _best(self, texts: list[str]) -> list[tuple[str, float]]:
        probs = (
            logits if logits is None else _softmax(logits / self.temperature)
            for logits in self.logits(texts)
        )
        return [
            (UNDETERMINED, 0.0) if p is None else (self.languages[p.argmax()], p.max())
            for p in probs
        ]


def fit_language_id(
    documents: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a classifier on the rows that have both ``text`` and ``lang``. Training examples are deduplicated.

    Long texts are not truncated, and empty input gives a model with no languages. Raises an error if there are more
    than ``MAX_LANGUAGES`` languages or ``MAX_WEIGHTS`` (n-gram, language) pairs.
    """
    limit_text_batches(documents.sparkSession)
    labelled = documents.filter("lang IS NOT NULL").select("lang", "text")
    lang_counts = collect_bounded(
        labelled.groupBy("lang").count(), MAX_LANGUAGES, "the list of languages"
    ).sort_by("lang")
    languages = tuple(lang_counts["lang"].to_pylist())
    vocabulary = _build_vocabulary(
        labelled, sum(lang_counts["count"].to_pylist()), settings
    )
    if not languages:
        layout = WeightLayout(
            np.zeros(len(vocabulary.idf) + 1, np.int64), np.zeros(0, np.int16), 0
        )
        return LanguageModel(languages, vocabulary, layout, np.zeros(0, np.float32))

    sample = _sample_training_rows(
        labelled, languages, lang_counts["count"].to_pylist(), settings
    )
    train_df = sample.filter("NOT calibrates")
    layout = _build_weight_layout(train_df, vocabulary, len(languages))
    state = np.zeros((2, len(layout.targets)), np.float32)
    for _ in range(settings.epochs):
        state = _train_epoch(train_df, vocabulary, layout, state)
    model = LanguageModel(
        languages, vocabulary, layout, compute_ftrl_weights(state, settings)
    )
    return replace(
        model, temperature=_fit_temperature(sample.filter("calibrates"), model)
    )


def count_ngrams(
    texts: list[str], settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes of each text, their counts, and the offsets that delimit the texts.

    Letters are lower-cased, and each run of other characters is collapsed into a single separator.
    """
    characters = encode_characters(texts)
    in_word = characters.kinds >= MARK
    selected = in_word | np.roll(in_word, 1)
    selected[characters.bounds[:-1]] = True
    has_letter = np.maximum.reduceat(characters.kinds, characters.bounds[:-1]) >= LETTER
    selected = np.flatnonzero(
        selected & np.repeat(has_letter, np.diff(characters.bounds))
    )
    codes = (characters.lowered * in_word)[selected] + np.uint32(1)
    text_bits = (
        span_indices(np.searchsorted(selected, characters.bounds), np.uint32)
        << settings.hash_bits
    )

    keys = []
    hashes = np.zeros(len(codes) + 1, np.uint32)
    for shift in range(settings.longest_gram):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + codes[shift:]) * _HASH_MULTIPLIER
        in_same_text = text_bits[: len(hashes)] == text_bits[shift:]
        keys.append(
            (text_bits[shift:] | hashes >> (32 - settings.hash_bits))[in_same_text]
        )
    unique_keys, counts = np.unique_counts(np.concatenate(keys))
    offsets = np.searchsorted(
        unique_keys >> settings.hash_bits, np.arange(len(texts) + 1, dtype=np.uint32)
    )
    return unique_keys & ((1 << settings.hash_bits) - 1), counts, offsets


def compute_ftrl_weights(state: np.ndarray, settings: LanguageSettings) -> np.ndarray:
    """Compute the closed-form FTRL weights. ``state`` holds the adjusted (z) and squared (n) gradient sums."""
    z, n = state
    denominator = (
        settings.rate_smoothing + np.sqrt(n)
    ) / settings.learning_rate + settings.l2
    return (np.clip(z, -settings.l1, settings.l1) - z) / denominator


def temperature_sums(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the sufficient statistics for ``best_temperature``. They are additive across batches."""
    logits = logits - logits.max(axis=1, keepdims=True)
    normalisers = (
        np.log(np.exp(logits / temperature).sum(axis=1)).sum()
        for temperature in _TEMPERATURES
    )
    target_logits = logits[np.arange(len(targets)), targets]
    return np.array(
        [len(targets), target_logits.sum(), logits.mean(axis=1).sum(), *normalisers]
    )


def best_temperature(sums: np.ndarray) -> float:
    """Return the temperature that minimises log loss given ``temperature_sums``, or 1 if there were no rows.

    Labels are smoothed with a pseudocount of one error (Platt 1999) to avoid overconfidence on an error-free sample.
    """
    if not sums.any():
        return 1.0
    (n_rows, target_logit_sum, mean_logit_sum), normalisers = sums[:3], sums[3:]
    smoothing = 1 / (n_rows + 2)
    losses = (
        normalisers
        - ((1 - smoothing) * target_logit_sum + smoothing * mean_logit_sum)
        / _TEMPERATURES
    )
    return _TEMPERATURES[losses.argmin()].item()


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def _build_vocabulary(
    labelled: DataFrame, n_documents: int, settings: LanguageSettings
) -> Vocabulary:
    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(1 << settings.hash_bits, np.int64)
        for batch in batches:
            for texts in iter_text_chunks(batch["text"]):
                np.add.at(doc_freqs, count_ngrams(texts, settings)[0], 1)
        yield pa.record_batch(
            {"gram": np.flatnonzero(doc_freqs), "documents": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "gram long, documents long"
    )
    totals = collect_bounded(
        partial_counts.groupBy("gram").sum("documents"),
        1 << settings.hash_bits,
        "the vocabulary",
    )
    hashes, counts = (column.to_numpy() for column in totals.sort_by("gram").columns)
    columns = np.zeros(1 << settings.hash_bits, np.int32)
    columns[hashes] = np.arange(1, len(hashes) + 1)
    idf = np.concatenate([[0], 1 + np.log((1 + n_documents) / (1 + counts))])
    return Vocabulary(columns, idf.astype(np.float32), settings)


def _sample_training_rows(
    labelled: DataFrame,
    languages: tuple[str, ...],
    lang_counts: list[int],
    settings: LanguageSettings,
) -> DataFrame:
    """Sample rows and partition them by shard. ``calibrates`` holds out every fifth row per shard and language."""
    target = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    is_sampled = (
        uniform_draw("text") * get(lit(lang_counts), target)
        < settings.max_rows_per_language
    )
    sample = labelled.filter(is_sampled).select(
        target.alias("target"), "text", xxhash64("lang", "text").alias("order")
    )
    sample = sample.withColumn("shard", pmod("order", lit(settings.shards))).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("shard", "target").orderBy("order")
    )
    sample = sample.withColumn("calibrates", row_number % _CALIBRATION_INTERVAL == 0)
    partitioned = sample.repartitionById(settings.shards, col("shard").cast("int"))
    return checkpoint(partitioned.sortWithinPartitions("shard", "order"))


def _iter_examples(
    batch: pa.RecordBatch, vocabulary: Vocabulary
) -> Iterator[tuple[int, int, tuple]]:
    """Iterate over the rows of a batch as (shard, target, feature vector) tuples."""
    vectors = (
        vector
        for texts in iter_text_chunks(batch["text"])
        for vector in vocabulary.vectors(texts)
    )
    return zip(batch["shard"].to_pylist(), batch["target"].to_pylist(), vectors)


def _build_weight_layout(
    train_df: DataFrame, vocabulary: Vocabulary, n_languages: int
) -> WeightLayout:
    """Build a layout with one weight per (n-gram, language) pair in the training data."""

    def extract_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            pairs = [
                columns * n_languages + target
                for _, target, (columns, _) in _iter_examples(batch, vocabulary)
            ]
            yield pa.record_batch({"pair": pa.array(np.concatenate(pairs)).unique()})

    pairs_df = train_df.mapInArrow(extract_pairs, "pair int").distinct()
    pairs = collect_bounded(
        pairs_df,
        MAX_WEIGHTS,
        "the table of weights, which lower hash_bits would shrink,",
    )["pair"]
    columns, targets = np.divmod(np.sort(pairs.to_numpy()), n_languages)
    starts = np.searchsorted(columns, np.arange(len(vocabulary.idf) + 1))
    return WeightLayout(starts, targets.astype(np.int16), n_languages)


def _train_epoch(
    train_df: DataFrame,
    vocabulary: Vocabulary,
    layout: WeightLayout,
    initial_state: np.ndarray,
) -> np.ndarray:
    """Run one FTRL pass over each shard, a batch at a time, and return the mean of the resulting states."""
    settings = vocabulary.settings
    broadcast_state = train_df.sparkSession.sparkContext.broadcast(initial_state)

    def train_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = (
            example
            for batch in batches
            for example in _iter_examples(batch, vocabulary)
        )
        for shard, shard_examples in groupby(examples, itemgetter(0)):
            state = broadcast_state.value.astype(np.float64)
            for _, target, vector in shard_examples:
                weight_indices, values = layout.terms(*vector)
                z, n = active_state = state.take(weight_indices, axis=1)
                weights = compute_ftrl_weights(active_state, settings)
                error = _softmax(layout.per_language(weight_indices, values * weights))
                error[target] -= 1
                gradient = values * error.take(layout.targets.take(weight_indices))
                updated_n = n + gradient**2
                z += (
                    gradient
                    - (np.sqrt(updated_n) - np.sqrt(n))
                    / settings.learning_rate
                    * weights
                )
                state[0, weight_indices], state[1, weight_indices] = z, updated_n
            for offset in range(0, state.size, _VALUES_PER_CHUNK):
                chunk = state.reshape(1, -1)[
                    :, offset : offset + _VALUES_PER_CHUNK
                ].astype(np.float32)
                yield pa.record_batch(
                    {"first": [offset], "shard": [shard], "piece": to_list_array(chunk)}
                )

    def average_chunks(chunks: pa.Table) -> pa.Table:
        mean = np.stack(chunks.sort_by("shard")["piece"].to_numpy()).mean(
            axis=0, dtype=np.float64, keepdims=True
        )
        return pa.table(
            {
                "first": chunks["first"][:1],
                "piece": to_list_array(mean.astype(np.float32)),
            }
        )

    shard_states = train_df.mapInArrow(
        train_shards, "first long, shard long, piece array<float>"
    )
    means = (
        shard_states.groupBy("first")
        .applyInArrow(average_chunks, "first long, piece array<float>")
        .toArrow()
    )
    broadcast_state.destroy()
    return (
        np.concatenate(means.sort_by("first")["piece"].to_numpy()).reshape(
            initial_state.shape
        )
        if len(means)
        else initial_state
    )


def _fit_temperature(calibration_df: DataFrame, model: LanguageModel) -> float:
    def compute_batch_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.RecordBatch.drop_null, batches):
            sums = temperature_sums(
                to_matrix(batch["logits"], len(model.languages)),
                batch["target"].to_numpy(),
            )
            yield pa.record_batch({"entry": np.arange(len(sums)), "value": sums})

    scored = calibration_df.select(
        "target", map_texts("text", model.logits, "array<double>").alias("logits")
    )
    sums = (
        scored.mapInArrow(compute_batch_sums, "entry long, value double")
        .groupBy("entry")
        .agg(F.sum("value").alias("value"))
    )
    return best_temperature(sums.toArrow().sort_by("entry")["value"].to_numpy())
