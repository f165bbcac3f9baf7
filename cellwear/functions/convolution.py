"""Forward and backward passes of a dilated causal convolutional network (Bai et al., 2018) on one minibatch.

The prediction uses only the last time step, so block B needs only every 2^B-th step, counted from the end.
Computing only those turns each dilated convolution into a regular one, with stride 2 in each block's second layer,
at a fifth of the compute cost. Activations have shape (step, sequence, channel), latest step first.

A training loop passes the same ``scratch`` for every minibatch of a network. Buffers are then allocated
only once, and each call overwrites the results of the previous call, except for the predictions.
"""

import math
from collections.abc import Iterator
from itertools import count, takewhile

import numpy as np

from cellwear.functions.arrays import ScratchBuffers, with_short_buffers
from cellwear.functions.products import ColumnSums, CrossProduct

Tensors = dict[str, np.ndarray]

_DERIVED_SUFFIXES = (".norms", ".taps")
# At or above this batch size, it is faster to copy the transposed weights and multiply per time step.
_LARGE_BATCH_THRESHOLD = 32


class Convolution:
    """A strided convolution over ``x`` with preallocated buffers, reusable as the input values and weights change."""

    def __init__(
        self,
        layers: Tensors,
        name: str,
        x: np.ndarray,
        stride: int,
        scratch: ScratchBuffers,
        into: str = "",
    ):
        self.name = name
        self.x = x
        taps = layers[f"{name}.taps"]
        self.output = scratch.array(
            into or name, (*x[::stride].shape[:-1], taps.shape[-1]), x.dtype
        )
        self._temporary, self._zeros = scratch.like(
            "temporary", self.output
        ), scratch.like("zeros", self.output[0])
        self._zeros.fill(0)
        self._bias = scratch.like("bias", self.output[0])
        # Per kernel tap: its input view, its output view and a buffer for its products.
        self._read = [x[lag::stride] for lag in range(min(len(taps), len(x)))]
        self._reached = [self.output[: len(inputs)] for inputs in self._read]
        self._products = [
            scratch.like("temporary", outputs) for outputs in self._reached
        ]

    def activate(self, layers: Tensors) -> np.ndarray:
        """Apply the convolution, bias and ReLU, writing to the output buffer."""
        taps = layers[f"{self.name}.taps"]
        output = np.matmul(self._read[0], taps[0], out=self.output)
        for lag in range(1, len(self._read)):
            self._reached[lag] += np.matmul(
                self._read[lag], taps[lag], out=self._products[lag]
            )
        output += _broadcast_into(layers[f"{self.name}.bias"], self._bias)
        return self.cut_off(output)

    def cut_off(self, values: np.ndarray) -> np.ndarray:
        """Apply ReLU in place to an array shaped like the output."""
        return np.maximum(values, self._zeros, out=values)

    def drop(self, dropout: float, rng: np.random.Generator | None) -> np.ndarray:
        """Apply inverted dropout to the output in place."""
        if dropout:
            self.output *= _broadcast_into(
                sample_dropout_mask(self.output.shape, dropout, rng).view(np.uint8),
                self._temporary,
            )
            self.output *= 1 / (1 - dropout)
        return self.output


class TrainableConvolution(Convolution):
    """A convolution with additional buffers for the backward pass."""

    def __init__(
        self,
        layers: Tensors,
        name: str,
        x: np.ndarray,
        stride: int,
        scratch: ScratchBuffers,
    ):
        super().__init__(layers, name, x, stride, scratch)
        taps = layers[f"{name}.taps"]
        self._stride = stride
        self._at_sums = scratch.like("at_sums", self.output)
        self._at_input = scratch.like("at_input", x)
        self._at_weights = scratch.like("at_weights", taps)
        self._filters = scratch.like("temporary", taps)
        self._positive = scratch.array("positive", self.output.shape, np.dtype(bool))
        self._transposed = scratch.like("at_weights", taps[: len(self._read)].mT)
        self._over_steps, self._over_filters = ColumnSums(
            _flatten_leading_axes(self._at_sums)
        ), ColumnSums(_flatten_leading_axes(self._filters))
        # Per kernel tap: its input and output gradient views, a buffer for its products, and its weight gradient.
        self._at_read = [self._at_input[lag::stride] for lag in range(len(self._read))]
        self._at_reached = [self._at_sums[: len(inputs)] for inputs in self._read]
        self._at_products = [scratch.like("temporary", inputs) for inputs in self._read]
        self._at_taps = [
            CrossProduct(inputs, _flatten_leading_axes(grad_output), grad_tap, scratch)
            for inputs, grad_output, grad_tap in zip(
                self._read, self._at_reached, self._at_weights[::-1]
            )
        ]

    def where_positive(
        self, activations: np.ndarray, values: np.ndarray, out: np.ndarray
    ) -> np.ndarray:
        """Return ``values`` where ``activations`` (shaped like the output) is positive, and zero elsewhere."""
        mask = np.greater(activations, 0, out=self._positive)
        return np.multiply(_broadcast_into(mask.view(np.uint8), out), values, out=out)

    def learn(
        self,
        layers: Tensors,
        grad_output: np.ndarray,
        dropout: float,
        gradients: Tensors,
    ) -> None:
        """Backpropagate ``grad_output`` and write this layer's parameter gradients to ``gradients``."""
        name = self.name
        filters = self._filters
        grad_weights = self._at_weights
        # Positive activations passed through both ReLU and dropout, so one mask covers both.
        grad_preactivation = self.where_positive(
            self.output, grad_output, out=self._at_sums
        )
        grad_preactivation /= 1 - dropout
        gradients[f"{name}.bias"][...] = self._over_steps()
        if len(self._read) < len(grad_weights):
            grad_weights[: -len(self._read)] = 0
        for compute_tap_gradient in self._at_taps:
            compute_tap_gradient()
        direction = layers[f"{name}.v"].T
        norms = layers[f"{name}.norms"]
        np.multiply(grad_weights, direction, out=filters)
        grad_gain = np.divide(self._over_filters(), norms, out=gradients[f"{name}.g"])
        grad_weights -= np.multiply(
            direction, _broadcast_into(grad_gain / norms, filters), out=filters
        )
        np.multiply(
            grad_weights,
            _broadcast_into(layers[f"{name}.g"] / norms, filters),
            out=gradients[f"{name}.v"].T,
        )

    def at_input(self, layers: Tensors) -> np.ndarray:
        """Return the gradient with respect to ``x``. Must be called immediately after ``learn``."""
        taps = layers[f"{self.name}.taps"][: len(self._read)].mT
        is_large_batch = self.x.shape[1] >= _LARGE_BATCH_THRESHOLD
        if is_large_batch:
            taps = _broadcast_into(taps, self._transposed)
        if not is_large_batch or len(taps) < self._stride:
            self._at_input.fill(0)
        for lag, (grad_output, product) in enumerate(
            zip(self._at_reached, self._at_products)
        ):
            if not is_large_batch:
                np.matmul(
                    _flatten_leading_axes(grad_output),
                    taps[lag],
                    out=_flatten_leading_axes(product),
                )
                self._at_read[lag] += product
            elif lag < self._stride:
                np.matmul(grad_output, taps[lag], out=self._at_read[lag])
            else:
                self._at_read[lag] += np.matmul(grad_output, taps[lag], out=product)
        return self._at_input


def with_normalized_weights(
    tensors: Tensors, scratch: ScratchBuffers | None = None
) -> Tensors:
    """Add each convolution's normalized weights, g * v / |v|, as ``.taps`` with shape (lag, input, output)."""
    filters, scratch = {}, scratch or ScratchBuffers()
    for layer, squares, sum_squares, taps in scratch.once(
        "filters", lambda: _allocate_filter_buffers(tensors, scratch)
    ):
        direction = tensors[f"{layer}.v"].T
        np.multiply(direction, direction, out=squares)
        norms = filters[f"{layer}.norms"] = np.sqrt(sum_squares())
        gains = _broadcast_into(tensors[f"{layer}.g"] / norms, squares)
        filters[f"{layer}.taps"] = np.multiply(direction, gains, out=taps)[::-1]
    return tensors | filters


@with_short_buffers
def forward(
    layers: Tensors,
    x: np.ndarray,
    dropout: float = 0.0,
    rng: np.random.Generator | None = None,
    scratch: ScratchBuffers | None = None,
) -> tuple[np.ndarray, list[tuple]]:
    """Return the prediction for each sequence and the activations that ``backward`` needs."""
    scratch = scratch or ScratchBuffers()
    input_buffer, activations = scratch.once(
        ("forward", x.shape), lambda: _allocate_buffers(layers, x, scratch)
    )
    input_buffer[...] = x
    for block, conv1, conv2, output, _ in activations:
        for convolution in (conv1, conv2):
            convolution.activate(layers)
            convolution.drop(dropout, rng)
        x = np.add(
            conv2.output,
            apply_skip_connection(layers, block, conv1.x, out=output),
            out=output,
        )
        # The previous block's output is non-negative, so ReLU is redundant after an identity skip connection.
        if conv1.x is input_buffer or f"{block}.skip.weight" in layers:
            conv2.cut_off(x)
    return x[0] @ layers["head.weight"] + layers["head.bias"], activations


@with_short_buffers
def backward(
    layers: Tensors,
    activations: list[tuple],
    grad_predictions: np.ndarray,
    dropout: float,
    out: Tensors | None = None,
) -> Tensors:
    """Return all parameter gradients from the loss gradient of each prediction, writing to ``out`` if given."""
    gradients = out or {
        name: np.zeros_like(tensor, order="F")
        for name, tensor in layers.items()
        if not name.endswith(_DERIVED_SUFFIXES)
    }
    *_, final_output, _ = activations[-1]
    gradients["head.weight"][:], gradients["head.bias"][:] = (
        grad_predictions @ final_output[0],
        grad_predictions.sum(),
    )
    grad_output = np.zeros_like(final_output)
    grad_output[0] = np.outer(grad_predictions, layers["head.weight"])
    for block, conv1, conv2, output, grad_sum in reversed(activations):
        conv2.learn(
            layers,
            conv2.where_positive(output, grad_output, out=grad_sum),
            dropout,
            gradients,
        )
        conv1.learn(layers, conv2.at_input(layers), dropout, gradients)
        if f"{block}.skip.weight" in layers:
            gradients[f"{block}.skip.weight"][:] = _flatten_leading_axes(
                grad_sum
            ).T @ _flatten_leading_axes(conv1.x[::2])
            gradients[f"{block}.skip.bias"][:] = _flatten_leading_axes(grad_sum).sum(
                axis=0
            )
        # No trainable parameters precede the first block, so its input gradient is not needed.
        if block != "block0":
            grad_output = conv1.at_input(layers)
            grad_output[::2] += (
                grad_sum @ layers[f"{block}.skip.weight"]
                if f"{block}.skip.weight" in layers
                else grad_sum
            )
    return gradients


def blocks(layers: Tensors) -> Iterator[str]:
    """Iterate over the names of the residual blocks, from input to output."""
    return takewhile(
        lambda block: f"{block}.conv1.v" in layers,
        (f"block{index}" for index in count()),
    )


def apply_skip_connection(
    layers: Tensors, block: str, x: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Return the block's downsampled input, projected if it has skip weights. Only a projection writes to ``out``."""
    if f"{block}.skip.weight" in layers:
        projected = np.matmul(x[::2], layers[f"{block}.skip.weight"].T, out=out)
        return np.add(projected, layers[f"{block}.skip.bias"], out=out)
    return x[::2]


def sample_dropout_mask(
    shape: tuple[int, ...], dropout: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a boolean mask that is true for the activations to keep."""
    size = math.prod(shape)
    samples = (
        rng.bit_generator.random_raw(size // 4 + 1)
        .view(np.uint16)[:size]
        .reshape(shape)
    )
    return samples >= round(dropout * 2**16)


def _allocate_buffers(
    layers: Tensors, x: np.ndarray, scratch: ScratchBuffers
) -> tuple[np.ndarray, list[tuple]]:
    """Return an input buffer shaped like ``x`` and each block's (name, conv1, conv2, output, residual sum gradient)."""
    input_buffer = x = scratch.array(
        "steps", x.shape, np.result_type(x, layers["head.weight"])
    )
    activations = []
    for block in blocks(layers):
        conv1 = TrainableConvolution(layers, f"{block}.conv1", x, 1, scratch)
        conv2 = TrainableConvolution(layers, f"{block}.conv2", conv1.output, 2, scratch)
        x = scratch.like(block, conv2.output)
        activations.append((block, conv1, conv2, x, scratch.like("at_block", x)))
    return input_buffer, activations


def _allocate_filter_buffers(tensors: Tensors, scratch: ScratchBuffers) -> list[tuple]:
    """Return each convolution's (name, squared weights buffer, its column sums, taps buffer)."""
    buffers = []
    for layer in (name.removesuffix(".v") for name in tensors if name.endswith(".v")):
        squares = scratch.like("squares", tensors[f"{layer}.v"].T)
        buffers.append(
            (
                layer,
                squares,
                ColumnSums(_flatten_leading_axes(squares)),
                scratch.like(f"{layer}.taps", squares),
            )
        )
    return buffers


def _broadcast_into(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Broadcast ``values`` into ``out``. NumPy arithmetic is slow when it broadcasts short rows or casts on the fly."""
    out[...] = values
    return out


def _flatten_leading_axes(x: np.ndarray) -> np.ndarray:
    return x.reshape(-1, x.shape[-1])
