"""A quality classifier: kernel ridge regression on document statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel. Each partition computes a partial sum
of the normal equations, whose size depends only on the number of features. The ridge scores are calibrated by
isotonic regression on their exact leave-one-out values, so no separate calibration set is needed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, stddev_pop

from cellwear.functions.arrays import to_list_array, to_matrix
from cellwear.llm.document_statistics import STATISTICS, compute_document_statistics
from cellwear.llm.frames import map_texts, with_derived_columns
from cellwear.llm.isotonic import IsotonicCurve
from cellwear.llm.labelled import select_training_rows, join_labels

_PARTITIONS = 8
# Lower bound on the standard deviation, so scaling does not over-amplify near-constant statistics.
_MIN_SCALE = 0.05


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality classifier.

    ``bandwidth`` is the kernel bandwidth in standard deviations. ``max_labelled_rows`` is an approximate cap on the
    training set size. ``thin_copies`` deduplicates labelled rows with the same text before fitting.
    """

    features: int = 512
    bandwidth: float = 6.0
    ridge: float = 0.1
    max_labelled_rows: int = 100_000
    seed: int = 42
    thin_copies: bool = True


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, num_features: int, seed: int) -> "FourierMap":
        """Sample a random feature map, given one kernel bandwidth per input dimension."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), num_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            inputs @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Its size is independent of the training data."""

    features: FourierMap
    weights: np.ndarray
    base_rate: float
    curve: IsotonicCurve

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1 based only on the full ``text``, without a shuffle.

        Null text is treated as empty, and texts with equal statistics get equal scores. All rows, including duplicates,
        and other columns are preserved. Empty input gives empty output. An existing ``score`` column is replaced.
        """
        ridge_score = map_texts("text", self._ridge_scores, "double")
        return with_derived_columns(
            documents,
            ridge_score,
            lambda raw_score: {"score": self.curve.apply(raw_score)},
        )

    def _ridge_scores(self, texts: list[str]) -> np.ndarray:
        return (
            self.base_rate
            + self.features(compute_document_statistics(texts)) @ self.weights
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a classifier on the documents labelled 0 or 1 in ``labels``. If there are none, every text scores 0.5."""
    stats_col = map_texts(
        "text", lambda texts: list(compute_document_statistics(texts)), "array<double>"
    ).alias("statistics")
    labelled_df = join_labels(documents, labels, label_col, settings.max_labelled_rows)
    train_df = select_training_rows(
        labelled_df, stats_col, thin_copies=settings.thin_copies
    )
    stddevs = (stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS)))
    count, positives, *scales = (
        value or 0
        for value in train_df.select(F.count("*"), F.sum("label"), *stddevs).first()
    )
    base_rate = (positives + 1) / (count + 2)
    bandwidths = settings.bandwidth * np.maximum(np.round(scales, 6), _MIN_SCALE)
    feature_map = FourierMap.draw(bandwidths, settings.features, settings.seed)

    def featurize_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return (
            feature_map(to_matrix(batch["statistics"], len(STATISTICS))),
            batch["label"].to_numpy() - base_rate,
        )

    def sum_normal_equations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((settings.features, settings.features + 1))
        for inputs, targets in map(featurize_batch, batches):
            total += np.column_stack([inputs.T @ inputs, inputs.T @ targets])
        yield pa.record_batch({"sums": to_list_array(total.reshape(1, -1))})

    partial_sums = (
        train_df.repartition(_PARTITIONS)
        .mapInArrow(sum_normal_equations, "sums array<double>")
        .toArrow()
    )
    equations = sum(
        partial_sums["sums"].to_numpy(),
        np.zeros(settings.features * (settings.features + 1)),
    )
    equations = equations.reshape(settings.features, -1)
    # Avoid ``linalg.inv``: OpenBLAS's threaded LU can deadlock in a process that has forked to start the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + settings.ridge) @ eigenvectors.T
    weights = inverse @ equations[:, -1]

    def predict_leave_one_out(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs, targets = featurize_batch(batch)
            leverage = np.einsum("ij,ij->i", inputs @ inverse, inputs)
            raw_scores = base_rate + (inputs @ weights - leverage * targets) / (
                1 - leverage
            )
            yield pa.record_batch({"raw": raw_scores, "label": batch["label"]})

    curve = IsotonicCurve.fit(
        train_df.mapInArrow(predict_leave_one_out, "raw double, label int"),
        col("raw"),
        0.0,
        1.0,
    )
    return QualityModel(feature_map, weights, base_rate, curve)
