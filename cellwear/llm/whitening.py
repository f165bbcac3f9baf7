"""PCA whitening for embeddings: project onto the principal components and scale each to unit variance.

The covariance matrix is never materialized. Valid vectors are checkpointed once to shared storage as packed blocks.
Each matrix product that ``jacobi_davidson`` requests is one pass over those blocks: every task centres its rows and
computes a partial product, and Spark sums the partial results element-wise.
"""

import io
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from cellwear.functions.arrays import to_list_array, to_matrix
from cellwear.llm.jacobi_davidson import leading_eigenpairs
from cellwear.runtime import checkpoint
from cellwear.sources import storage

BLOCK_VALUES = 1 << 18
# Rounding-error tolerance for an eigenvalue relative to the largest, or a standard deviation relative to the mean.
NEGLIGIBLE = 1e-11


@dataclass(frozen=True)
class WhiteningSettings:
    """``inner_steps`` caps the MINRES passes per round. The seed and iteration limits do not affect the result."""

    components: int = 32
    inner_steps: int = 4
    max_rounds: int = 500
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.components, self.inner_steps, self.max_rounds) < 1:
            raise ValueError("components, inner_steps and max_rounds must be positive")


@dataclass(frozen=True, eq=False)
class Covariance:
    """Matrix-free population covariance (divisor ``n_rows``) of the valid vectors in a DataFrame."""

    blocks: DataFrame
    n_rows: int
    mean: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Covariance":
        """Checkpoint the finite vectors of the most common length, breaking ties by the larger length."""
        vectors = df.select(col(column).cast("array<double>").alias("vector"))
        blocks = checkpoint(
            vectors.mapInArrow(_packed, "width bigint, n_rows bigint, data binary")
        )
        width_mode = (
            blocks.groupBy("width")
            .agg(F.sum("n_rows").alias("n"))
            .selectExpr("max(struct(n, width))")
        )
        n_rows, width = width_mode.collect()[0][0] or (0, 0)
        blocks = blocks.filter(col("width") == width)
        return cls(
            blocks,
            n_rows,
            _sum_over_blocks(blocks, lambda matrix: matrix.sum(axis=0))
            / max(n_rows, 1),
        )

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the covariance by column vectors. Rows are centred first to keep precision with a large mean."""
        mean = self.mean

        def multiply_block(matrix: np.ndarray) -> np.ndarray:
            centred = matrix - mean
            return centred.T @ (centred @ vectors)

        return _sum_over_blocks(self.blocks, multiply_block).reshape(
            vectors.shape
        ) / max(self.n_rows, 1)

    def trace(self) -> float:
        """Return the total variance across all dimensions."""
        mean = self.mean
        return float(
            _sum_over_blocks(
                self.blocks, lambda matrix: np.square(matrix - mean).sum()
            ).sum()
        ) / max(self.n_rows, 1)


@dataclass(frozen=True, eq=False)
class Whitening:
    """A whitening model fitted on ``n_rows`` vectors. ``components`` has unit columns, by descending ``variances``."""

    n_rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load the model that ``save`` wrote to ``path``."""
        content = storage.read_bytes(spark, path)
        if content is None:
            raise FileNotFoundError(f"no whitening at {path}")
        arrays = np.load(io.BytesIO(content))
        return cls(
            **{
                name: values if values.ndim else values.item()
                for name, values in arrays.items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single file, so new vectors, such as search queries, get exactly the same transform."""
        buffer = io.BytesIO()
        np.savez(buffer, **asdict(self))
        storage.write_bytes(spark, path, buffer.getvalue())

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(
        self, df: DataFrame, column: str = "embedding", output_column: str = "whitened"
    ) -> DataFrame:
        """Add the whitened vector of each row, without a shuffle.

        The result is null if the input is null, contains a null or non-finite element, or differs from the fitted
        length. Duplicate rows and other columns are preserved, but an existing ``output_column`` is overwritten.
        """
        mean = self.mean
        projection = self.components / np.sqrt(self.variances)

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            valid_indices, matrix = _filter_valid_vectors(vectors, len(mean))
            take_indices = np.full(len(vectors), -1)
            take_indices[valid_indices] = np.arange(len(valid_indices))
            return to_list_array((matrix - mean) @ projection).take(
                pa.array(take_indices, mask=take_indices < 0)
            )

        return df.withColumn(output_column, whiten(col(column).cast("array<double>")))


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    settings: WhiteningSettings = WhiteningSettings(),
) -> Whitening:
    """Compute the leading principal components of all valid vectors, to double precision.

    Vectors that are null or empty, contain a null or non-finite element, or differ from the most common length are
    excluded. Rows are not deduplicated, and other columns are ignored. Zero-variance components are dropped, so there
    may be fewer than requested, and empty or constant input yields none. Repeated eigenvalues get an arbitrary
    orthonormal basis of their eigenspace. The largest-magnitude element of each component is positive.
    """
    covariance = Covariance.of(df, column)
    mean = covariance.mean
    total_variance = covariance.trace()
    if not total_variance:
        return Whitening(
            covariance.n_rows,
            mean,
            np.empty((len(mean), 0)),
            np.empty(0),
            total_variance,
        )
    n_components = min(settings.components, len(mean))
    eigenvalues, eigenvectors, _ = leading_eigenpairs(
        covariance.times,
        len(mean),
        n_components,
        settings.inner_steps,
        settings.max_rounds,
        settings.seed,
    )
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(n_components)]
    )
    has_variance = eigenvalues > max(
        NEGLIGIBLE * eigenvalues[0], np.square(NEGLIGIBLE * mean).sum()
    )
    return Whitening(
        covariance.n_rows,
        mean,
        eigenvectors[:, has_variance],
        eigenvalues[has_variance],
        total_variance,
    )


def identity_error(whitened_df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity; 0 for empty input."""
    covariance = Covariance.of(whitened_df, column)
    identity = np.eye(len(covariance.mean))
    return float(np.abs(covariance.times(identity) - identity).max(initial=0))


def _filter_valid_vectors(
    vectors: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the non-empty, finite vectors of length ``width``, and those vectors as matrix rows."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    indices = np.flatnonzero((lengths == width) & (lengths > 0))
    matrix = to_matrix(vectors.take(indices), width)
    is_finite = np.isfinite(matrix).all(axis=1)
    return indices[is_finite], matrix[is_finite]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack equal-length vectors into binary blocks, downcasting to float32 when that is lossless."""
    for batch in batches:
        for width in filter(None, batch["vector"].value_lengths().unique().to_pylist()):
            _, matrix = _filter_valid_vectors(batch["vector"], width)
            block_size = max(BLOCK_VALUES // width, 1)
            for start in range(0, len(matrix), block_size):
                block = matrix[start : start + block_size]
                block_f32 = block.astype(np.float32)
                data = (block_f32 if (block_f32 == block).all() else block).tobytes()
                yield pa.record_batch(
                    {"width": [width], "n_rows": [len(block)], "data": [data]}
                )


def _sum_over_blocks(
    blocks: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the flattened ``block_fn`` results. Each task emits one partial sum, and the final reduce is distributed."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for width, n_rows, data in zip(
                batch["width"].to_pylist(), batch["n_rows"].to_pylist(), batch["data"]
            ):
                buffer = data.as_buffer()
                values = np.frombuffer(buffer, f"f{len(buffer) // (n_rows * width)}")
                block_result = np.ravel(
                    block_fn(values.reshape(n_rows, width).astype(np.float64))
                )
                total = block_result if total is None else total + block_result
        if total is not None:
            yield pa.record_batch({"entry": np.arange(len(total)), "value": total})

    sums = (
        blocks.mapInArrow(sum_partition, "entry bigint, value double")
        .groupBy("entry")
        .agg(F.sum("value").alias("value"))
    )
    return sums.toArrow().sort_by("entry")["value"].to_numpy()
