"""Tests for network input and target scaling."""

import numpy as np
import pytest
from cellwear.settings import NetworkSettings

HISTORY = 3


@pytest.fixture(scope="module")
def noisy():
    """Return spans with four inputs of varying scale and sign, each less correlated with the target than the last."""
    rng = np.random.default_rng(0)
    rul = rng.normal(80, 30, (40, HISTORY + 5))
    steps = (rul[..., None] + rng.normal(size=(*rul.shape, 4)) * [3, 20, 40, 3000]) * [
        0.01,
        -5,
        1,
        1,
    ]
    return steps, rul[:, HISTORY:]


def test_rejects_negative_relevance_power():
    with pytest.raises(ValueError, match="relevance power"):
        NetworkSettings(serving_relevance_power=-1)
