"""Monte Carlo dropout for the convolutional network on a single sequence.

Equivalent to ``convolution.forward`` on copies of the sequence with the same masks, but cheaper. Everything
before the first dropout mask is computed once, and no activations are saved for a backward pass.
"""

import numpy as np

from cellwear.functions.arrays import ScratchBuffers, with_short_buffers
from cellwear.functions.convolution import (
    Convolution,
    Tensors,
    blocks,
    apply_skip_connection,
    sample_dropout_mask,
)


@with_short_buffers
def dropout_passes(
    layers: Tensors,
    x: np.ndarray,
    num_passes: int,
    dropout: float,
    rng: np.random.Generator,
    scratch: ScratchBuffers | None = None,
) -> np.ndarray:
    """Return one prediction per pass for a sequence with shape (step, feature), latest step first."""
    scratch = scratch or ScratchBuffers()
    input_buffer, convolutions = scratch.once(
        ("passes", x.shape, num_passes),
        lambda: _allocate_buffers(layers, x, num_passes, scratch),
    )
    input_buffer[...] = x
    for block, conv1, conv2 in convolutions:
        hidden = conv1.activate(layers)
        residual = apply_skip_connection(layers, block, conv1.x)
        if conv1.x is input_buffer:
            conv2.x[...] = sample_dropout_mask(conv2.x.shape, dropout, rng).view(
                np.uint8
            )
            conv2.x *= (hidden * (1 / (1 - dropout)))[:, None]
            residual = residual[:, None]
        else:
            conv1.drop(dropout, rng)
        conv2.activate(layers)
        x = conv2.drop(dropout, rng)
        x += residual
        # The previous block's output is non-negative, so ReLU is redundant after an identity skip connection.
        if conv1.x is input_buffer or f"{block}.skip.weight" in layers:
            conv2.cut_off(x)
    return x[0] @ layers["head.weight"] + layers["head.bias"]


def _allocate_buffers(
    layers: Tensors, x: np.ndarray, num_passes: int, scratch: ScratchBuffers
) -> tuple[np.ndarray, list[tuple]]:
    """Return an input buffer shaped like ``x`` and each block's (name, conv1, conv2)."""
    input_buffer = x = scratch.array(
        "steps", x.shape, np.result_type(x, layers["head.weight"])
    )
    convolutions = []
    for index, block in enumerate(blocks(layers)):
        conv1 = Convolution(
            layers, f"{block}.conv1", x, 1, scratch, into="inner" if index else "shared"
        )
        hidden = (
            conv1.output
            if index
            else scratch.array(
                "inner", (len(x), num_passes, conv1.output.shape[-1]), x.dtype
            )
        )
        # Each block reads only the previous block's output, so alternate between two buffers.
        conv2 = Convolution(
            layers, f"{block}.conv2", hidden, 2, scratch, into=f"output{index % 2}"
        )
        convolutions.append((block, conv1, conv2))
        x = conv2.output
    return input_buffer, convolutions
