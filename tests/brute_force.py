"""Brute-force reference implementations, per curve or row, of calculations that cannot be expressed in SQL."""

import json
import math
import re
from collections import defaultdict
from itertools import combinations

import numpy as np

from cellwear.schemas import REQUEST_FIELDS

TOLERANCE = 1e-8


def extract_curves(samples):
    """Return the sorted points of each valid curve, keyed by series, cell, cycle and kind."""
    curves = defaultdict(list)
    for row in samples:
        for kind, sign, x_col, y_col in (
            ("ica", 1, "voltage_v", "charge_capacity_ah"),
            ("dva", -1, "discharge_capacity_ah", "voltage_v"),
        ):
            values = (row.get("current_a"), row.get(x_col), row.get(y_col))
            all_finite = all(
                value is not None and math.isfinite(value) for value in values
            )
            if all_finite and row["cycle_index"] is not None and sign * values[0] > 0:
                curves[row["series"], row["cell_id"], row["cycle_index"], kind].append(
                    values[1:]
                )
    return {
        key: sorted(points)
        for key, points in curves.items()
        if len({x for x, _ in points}) > 1
    }


def resample_curve(points, bins=1000):
    step = (points[-1][0] - points[0][0]) / (bins - 1)
    grid = [points[0][0] + i * step for i in range(bins - 1)]
    values, segment = [], 0
    for x in grid:
        while points[segment + 1][0] <= x:
            segment += 1
        (x0, y0), (x1, y1) = points[segment : segment + 2]
        values.append(y0 + (y1 - y0) * (x - x0) / (x1 - x0))
    return np.array([*grid, points[-1][0]]), np.array([*values, points[-1][1]])


def compute_smoothed_derivative(grid, values):
    step = (grid[-1] - grid[0]) / (len(grid) - 1)
    central_diffs = (values[2:] - values[:-2]) / (2 * step)
    slopes = np.array(
        [
            (values[1] - values[0]) / step,
            *central_diffs,
            (values[-1] - values[-2]) / step,
        ]
    )
    offsets = np.arange(-5, 6)
    coeffs = np.polyfit(
        offsets, np.lib.stride_tricks.sliding_window_view(slopes, 11).T, 3
    )
    return np.array(
        [
            *np.polyval(coeffs[:, 0], offsets[:5]),
            *coeffs[-1],
            *np.polyval(coeffs[:, -1], offsets[6:]),
        ]
    )


def detect_peaks(signal):
    """Scan the signal and return (index, height, prominence, width) for each peak."""
    signal = list(map(float, signal))
    peaks, start = [], 0
    for end in range(len(signal) - 1):
        if abs(signal[end + 1] - signal[end]) <= TOLERANCE:
            continue
        if (
            start > 0
            and signal[start] > signal[start - 1]
            and signal[end] > signal[end + 1]
        ):
            index = (start + end) // 2
            sides = (signal[index::-1], signal[index:])
            prominence = signal[index] - max(_find_base_height(side) for side in sides)
            width = sum(
                _distance_to_crossing(side, signal[index] - prominence / 2)
                for side in sides
            )
            if signal[index] >= -TOLERANCE and width >= 1 - TOLERANCE:
                peaks.append((index, signal[index], prominence, width))
        start = end + 1
    return peaks


def _find_base_height(side):
    lowest = side[0]
    for value in side:
        if value > side[0] + TOLERANCE:
            break
        lowest = min(lowest, value)
    return lowest


def _distance_to_crossing(side, level):
    """Return the distance to where the signal crosses below ``level``, or otherwise first reaches it."""
    for offset, (value, next_value) in enumerate(zip(side, side[1:])):
        if (
            offset
            and value <= level + TOLERANCE
            and (value <= level or next_value >= level - TOLERANCE)
        ):
            return offset
        if next_value < level:
            return offset + (value - level) / (value - next_value)
    return len(side) - 1


def get_highest_peak(peaks):
    max_height = max((peak["height"] for peak in peaks), default=None)
    return next(
        (peak for peak in peaks if peak["height"] >= max_height - TOLERANCE),
        defaultdict(float),
    )


def validate_request(body):
    """Return the comma-separated rejection reasons and the parsed request (``None`` if invalid)."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        request = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        request = None
    if not isinstance(request, dict):
        return "malformed", None
    sequence = request["sequence"] if isinstance(request.get("sequence"), list) else []
    cycles = [
        [
            _number(item.get(name)) if isinstance(item, dict) else None
            for name in REQUEST_FIELDS
        ]
        for item in sequence
    ]
    confidence = _number(request.get("confidence_level", 0.9))
    violations = {
        "cell_id": not isinstance(request.get("cell_id"), str),
        "sequence": len(cycles) < 10,
        "field": any(None in cycle or not cycle[0].is_integer() for cycle in cycles),
        "soh": any(cycle[2] is not None and not 0 <= cycle[2] <= 1 for cycle in cycles),
        "confidence": confidence is None or not 0.5 <= confidence <= 0.99,
    }
    reasons = ",".join(
        reason for reason, is_violated in violations.items() if is_violated
    )
    if reasons:
        return reasons, None
    return "", {
        "cell_id": request["cell_id"],
        "cycles": cycles,
        "confidence_level": confidence,
    }


def _number(value):
    numeric_match = isinstance(value, str) and re.fullmatch(
        r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", value.strip(" ")
    )
    return float(value) if numeric_match or type(value) in (int, float) else None


def run_forward_passes(tensors, cycles, passes=1, dropout=0.0, seq_len=30):
    """Return predictions from the full dilated convolutional network, computing every time step of every block."""
    rng = np.random.default_rng(1)
    scaled = (np.array(cycles[-seq_len:]) - tensors["input_mean"]) / tensors[
        "input_scale"
    ]
    x = np.tile(np.pad(scaled, ((seq_len - len(scaled), 0), (0, 0))), (passes, 1, 1))

    def apply_conv(name, inputs, dilation):
        v = tensors[f"{name}.v"]
        weights = (
            v
            * (tensors[f"{name}.g"] / np.linalg.norm(v.reshape(len(v), -1), axis=1))[
                :, None, None
            ]
        )
        padded = np.pad(inputs, ((0, 0), ((v.shape[2] - 1) * dilation, 0), (0, 0)))
        output = sum(
            padded[:, k * dilation : k * dilation + seq_len] @ weights[:, :, k].T
            for k in range(v.shape[2])
        )
        keep_mask = rng.random(output.shape) >= dropout
        return (
            np.maximum(output + tensors[f"{name}.bias"], 0) * keep_mask / (1 - dropout)
        )

    for block in range(sum(name.endswith("conv1.v") for name in tensors)):
        hidden = apply_conv(
            f"block{block}.conv2",
            apply_conv(f"block{block}.conv1", x, 2**block),
            2**block,
        )
        x = np.maximum(
            hidden
            + (
                x
                if block
                else x @ tensors["block0.skip.weight"].T + tensors["block0.skip.bias"]
            ),
            0,
        )
    return x[:, -1] @ tensors["head.weight"] + tensors["head.bias"]


def expected_tree_value(tree, row, coalition, node_no=0):
    """Return the expected leaf value given only the features in ``coalition``. ``tree`` maps node numbers to nodes."""
    node = tree[node_no]
    if node["left_no"] == -1:
        return node["leaf_value"]
    if node["feature"] in coalition:
        value = row[node["feature"]]
        go_left = node["missing_left"] if value is None else value < node["threshold"]
        return expected_tree_value(
            tree, row, coalition, node["left_no" if go_left else "right_no"]
        )
    children = (node["left_no"], node["right_no"])
    return (
        sum(
            tree[child]["cover"] * expected_tree_value(tree, row, coalition, child)
            for child in children
        )
        / node["cover"]
    )


def compute_shapley_values(trees, row):
    """Compute exact Shapley values by enumerating every feature subset of each tree."""
    shapley_values = defaultdict(float)
    for tree in trees:
        features = sorted(
            {node["feature"] for node in tree.values() if node["left_no"] != -1}
        )
        subsets = (
            frozenset(subset)
            for size in range(len(features) + 1)
            for subset in combinations(features, size)
        )
        coalition_values = {
            coalition: expected_tree_value(tree, row, coalition)
            for coalition in subsets
        }
        for coalition in coalition_values:
            for feature in set(features) - coalition:
                contribution = (
                    coalition_values[coalition | {feature}]
                    - coalition_values[coalition]
                )
                shapley_values[feature] += contribution / (
                    len(features) * math.comb(len(features) - 1, len(coalition))
                )
    return shapley_values
