"""Persistence and inference for the sequence network."""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exists, expr, lit, size, xxhash64

from cellwear.functions import convolution
from cellwear.functions.arrays import (
    ScratchBuffers,
    retain_freed_memory,
    to_list_array,
    to_matrix,
)
from cellwear.functions.dropout_passes import dropout_passes
from cellwear.operators.intervals import summarise_draws
from cellwear.operators.sequences import sliding_sequences
from cellwear.runtime import collect_bounded, get_task_count
from cellwear.schemas import CYCLE_KEY, NETWORK_WEIGHTS, REQUEST_FIELDS
from cellwear.settings import IntervalSettings, NetworkSettings
from cellwear.sources import storage
from cellwear.sources.tables import read_table, write_table

# The model is serialized to every task, so size limits are enforced on load.
MAX_TENSORS = 200
MAX_TENSOR_VALUES = 1_000_000


@dataclass(frozen=True, eq=False)
class NetworkModel:
    """Network weights and input scaling keyed by tensor name, plus the input columns of each time step."""

    version: str
    tensors: convolution.Tensors
    inputs: tuple[str, ...] = REQUEST_FIELDS
    sequence_length: int = NetworkSettings.sequence_length
    dropout: float = NetworkSettings.dropout

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NetworkModel":
        """Load from a directory written by ``save``, or from a standalone weights table for the request fields."""
        if not storage.exists(spark, path):
            raise FileNotFoundError(f"no network at {path}")
        metadata = storage.read_json(spark, f"{path}/model.json")
        weights_df = read_table(
            spark, f"{path}/weights" if metadata else path, NETWORK_WEIGHTS
        )
        size_check = f"IF(size(weights) <= {MAX_TENSOR_VALUES}, weights, raise_error('a tensor is too large'))"
        weights_pdf = collect_bounded(
            weights_df.withColumn("weights", expr(size_check)),
            MAX_TENSORS,
            "the network",
        ).to_pandas()
        if weights_pdf.model_version.nunique() != 1:
            raise ValueError(
                f"expected one network at {path}, found {weights_pdf.model_version.nunique()}"
            )
        tensors = {
            row.tensor_name: row.weights.reshape(row.shape)
            for row in weights_pdf.itertuples()
        }
        model_args = (
            (
                tuple(metadata["inputs"]),
                metadata["sequence_length"],
                metadata["dropout"],
            )
            if metadata
            else ()
        )
        return cls(weights_pdf.model_version[0], tensors, *model_args)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tensors as a table, followed by the model metadata."""
        columns = {
            "tensor_name": list(self.tensors),
            "model_version": [self.version] * len(self.tensors),
            "shape": [tensor.shape for tensor in self.tensors.values()],
            "weights": [
                tensor.ravel().astype(np.float64) for tensor in self.tensors.values()
            ],
        }
        write_table(
            spark.createDataFrame(pa.table(columns), NETWORK_WEIGHTS).coalesce(1),
            f"{path}/weights",
        )
        metadata = {
            name: getattr(self, name)
            for name in ("version", "inputs", "sequence_length", "dropout")
        }
        storage.write_json(spark, f"{path}/model.json", {"kind": "network"} | metadata)

    def digest(self) -> str:
        """Return a hash of all tensors that is stable across a save/load round trip."""
        values = np.concatenate(
            [self.tensors[name].ravel() for name in sorted(self.tensors)],
            dtype=np.float64,
        )
        return hashlib.sha256(values.tobytes()).hexdigest()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_rul`` to each feature row that ends a full sequence; the other rows are dropped."""
        sequences = sliding_sequences(df, self.inputs, self.sequence_length)
        return sequences.select(
            *df.columns, self.estimate(col("sequence")).alias("predicted_rul")
        )

    def predict_intervals(
        self,
        df: DataFrame,
        settings: IntervalSettings = IntervalSettings(),
        min_length: int | None = None,
    ) -> DataFrame:
        """Like ``predict``, but with the mean, spread and interval of Monte Carlo dropout passes.

        If ``min_length`` is set, shorter sequences are padded and scored too.
        """
        sequences = sliding_sequences(
            df, self.inputs, self.sequence_length, min_length=min_length
        )
        return self.sequence_intervals(
            sequences.select(*df.columns, "sequence"), settings
        )

    def sequence_intervals(
        self, df: DataFrame, settings: IntervalSettings
    ) -> DataFrame:
        """Replace each cycle's ``sequence`` with summary statistics of its dropout passes, seeded by the cycle key."""
        # Dropout passes cost far more than a shuffle, so repartition first to balance the load.
        repartitioned = df.repartition(get_task_count(df.sparkSession), *CYCLE_KEY)
        draws = self.dropout_draws(col("sequence"), xxhash64(*CYCLE_KEY), settings)
        return summarise_draws(
            repartitioned.withColumn("draws", draws).drop("sequence"),
            settings.confidence,
        )

    def estimate(self, sequence: Column) -> Column:
        """Return the prediction, without dropout, for an array of input vectors ordered oldest first."""

        @arrow_udf("double")
        def network_estimate(sequences: pa.Array) -> pa.Array:
            windows = Windows(self, sequences, np.float64)
            return pa.array(windows.estimates(self.layers(np.float64)))

        return network_estimate(sequence)

    def extrapolates(self, sequence: Column) -> Column:
        """Return whether any input is outside the training range, or null if the model has no recorded range."""
        if "input_min" not in self.tensors:
            return lit(None).cast("boolean")
        input_min, input_max = (
            lit(self.tensors[name].tolist()) for name in ("input_min", "input_max")
        )

        def is_out_of_range(value: Column, index: Column) -> Column:
            return ~value.cast("float").between(input_min[index], input_max[index])

        return exists(sequence, lambda step: size(F.filter(step, is_out_of_range)) > 0)

    def dropout_draws(
        self, sequence: Column, key: Column, settings: IntervalSettings
    ) -> Column:
        """Return one prediction per dropout pass. The masks depend only on the seed and the row's integer ``key``."""

        @arrow_udf("array<double>")
        def network_draws(sequences: pa.Array, keys: pa.Array) -> pa.Array:
            retain_freed_memory()
            windows = Windows(self, sequences, np.float64)
            layers = self.layers(np.float32)
            biases = {
                name: tensor
                for name, tensor in layers.items()
                if name.endswith(".bias")
            }
            draws = np.empty((len(windows), settings.passes))
            scratch = ScratchBuffers()
            for row_index, row_key in enumerate(keys.to_numpy().view(np.uint64)):
                window = windows.take(slice(row_index, row_index + 1))
                # Scaling inputs and biases by a power of two scales the output by the same factor, and keeps any
                # finite input within float32 range.
                scale = 0.5 ** math.frexp(np.abs(window).max(initial=1))[1]
                scaled_layers = layers | {
                    name: bias * scale for name, bias in biases.items()
                }
                steps = np.float32(window[:, 0] * scale)
                rng = np.random.Generator(np.random.SFC64([settings.seed, row_key]))
                draws[row_index] = dropout_passes(
                    scaled_layers, steps, settings.passes, self.dropout, rng, scratch
                )
                draws[row_index] /= scale
            return to_list_array(draws)

        return network_draws(sequence, key)

    def layers(self, dtype: type) -> convolution.Tensors:
        """Cast the tensors to ``dtype`` and apply weight normalization, as ``convolution.forward`` expects."""
        return convolution.with_normalized_weights(
            {name: tensor.astype(dtype) for name, tensor in self.tensors.items()}
        )


class Windows:
    """Sliding windows of scaled network inputs, sliced lazily from an Arrow batch of sequences.

    One window ends at each of the last ``ends`` steps of a sequence (by default, only the final step). Windows that
    extend before the start of their sequence are zero-padded, and missing values are imputed with the mean.
    """

    BLOCK = 128

    def __init__(
        self,
        model: NetworkModel,
        steps: pa.Array,
        dtype: type,
        ends: np.ndarray | None = None,
    ):
        values = to_matrix(steps.flatten(), len(model.inputs))
        scaled = (values - model.tensors["input_mean"]) / model.tensors["input_scale"]
        padding = np.zeros((1, len(model.inputs)))
        self._steps = np.vstack(
            [np.where(np.isfinite(scaled), scaled, 0), padding]
        ).astype(dtype)
        lengths = steps.value_lengths().to_numpy()
        ends = np.ones_like(lengths) if ends is None else ends
        end_offsets = np.cumsum(lengths)
        self._first = np.repeat(end_offsets - lengths, ends)
        self._last = np.repeat(end_offsets - np.cumsum(ends), ends) + np.arange(
            ends.sum()
        )
        self._steps_back = np.arange(model.sequence_length)[:, None]

    def __len__(self) -> int:
        return len(self._last)

    def take(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the selected windows with shape (step, window, input), newest step first."""
        step_indices = self._last[indices] - self._steps_back
        return self._steps.take(
            np.where(step_indices >= self._first[indices], step_indices, -1), axis=0
        )

    def estimates(self, layers: convolution.Tensors) -> np.ndarray:
        """Return the prediction for every window, without dropout."""
        predictions = np.empty(len(self))
        scratch = ScratchBuffers()
        for start in range(0, len(self), self.BLOCK):
            block = slice(start, start + self.BLOCK)
            predictions[block], _ = convolution.forward(
                layers, self.take(block), scratch=scratch
            )
        return predictions
