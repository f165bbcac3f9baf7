"""Signal processing helpers for batches of curves. Each row of a 2D array is one curve."""

from typing import NamedTuple

import numpy as np

# Savitzky-Golay smoothing: a least-squares cubic fit over an 11-point window.
SMOOTHING_POINTS = 11
SMOOTHING_DEGREE = 3

# Values within this tolerance count as equal, so rounding noise on flat segments does not create spurious peaks.
TOLERANCE = 1e-8
MIN_PEAK_HEIGHT = 0.0
MIN_PEAK_WIDTH = 1.0


class Peaks(NamedTuple):
    """Parallel arrays with one entry per peak, ordered by curve and position."""

    curve: np.ndarray
    index: np.ndarray
    height: np.ndarray
    prominence: np.ndarray
    width: np.ndarray


def resample(
    x: np.ndarray, y: np.ndarray, sizes: np.ndarray, num_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interpolate each curve onto a uniform grid spanning its x range; return the grids and the values.

    ``x`` and ``y`` hold the sorted points of each curve, concatenated. ``sizes`` holds the length of each curve.
    """
    stops = np.cumsum(sizes)
    starts = stops - sizes
    x_min, x_max = x[starts, None], x[stops - 1, None]
    grid = x_min + np.arange(num_points) * ((x_max - x_min) / (num_points - 1))
    grid[:, -1:] = x_max
    values = np.empty_like(grid)
    for curve_grid, curve_values, start, stop in zip(
        grid, values, starts.tolist(), stops.tolist()
    ):
        curve_values[:] = np.interp(curve_grid, x[start:stop], y[start:stop])
    return grid, values


def differentiate(grid: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Differentiate each curve using central differences, with one-sided differences at the endpoints."""
    return np.gradient(values, axis=1) / _grid_spacing(grid)[:, None]


def integrate(grid: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Integrate each curve using the trapezoidal rule."""
    return (values.sum(axis=1) - (values[:, 0] + values[:, -1]) / 2) * _grid_spacing(
        grid
    )


def _grid_spacing(grid: np.ndarray) -> np.ndarray:
    return (grid[:, -1] - grid[:, 0]) / (grid.shape[1] - 1)


def _smoothing_weights() -> np.ndarray:
    """Return the Savitzky-Golay coefficients. Row i evaluates the polynomial fitted to a window at position i."""
    vandermonde = np.vander(np.linspace(-1, 1, SMOOTHING_POINTS), SMOOTHING_DEGREE + 1)
    return vandermonde @ np.linalg.pinv(vandermonde)


SMOOTHING_WEIGHTS = _smoothing_weights()


def smooth(values: np.ndarray) -> np.ndarray:
    """Smooth without padding, fitting the edges from the first and last windows. Short curves are left unchanged."""
    if values.shape[1] <= SMOOTHING_POINTS or not values.size:
        return values
    half_window = SMOOTHING_POINTS // 2
    smoothed = np.correlate(
        values.ravel(), SMOOTHING_WEIGHTS[half_window], "same"
    ).reshape(values.shape)
    smoothed[:, :half_window] = (
        values[:, :SMOOTHING_POINTS] @ SMOOTHING_WEIGHTS[:half_window].T
    )
    smoothed[:, -half_window:] = (
        values[:, -SMOOTHING_POINTS:] @ SMOOTHING_WEIGHTS[-half_window:].T
    )
    return smoothed


def find_peaks(signal: np.ndarray) -> Peaks:
    """Find interior local maxima that meet the minimum height and width. Width is measured at half prominence."""
    curve, index = _find_local_maxima(signal)
    flat = signal.ravel()
    peak_indices = curve * signal.shape[1] + index
    height = flat[peak_indices]
    prominence = height - _find_base_heights(
        flat, peak_indices, np.arange(0, len(flat), signal.shape[1])
    )
    width = sum(
        _distance_to_level(flat, peak_indices, direction, height - prominence / 2)
        for direction in (-1, 1)
    )
    valid = (height >= MIN_PEAK_HEIGHT - TOLERANCE) & (
        width >= MIN_PEAK_WIDTH - TOLERANCE
    )
    return Peaks(
        curve[valid],
        index[valid],
        height[valid].clip(MIN_PEAK_HEIGHT),
        prominence[valid],
        width[valid],
    )


def find_highest_peaks(
    peaks: Peaks, num_curves: int, eligible: np.ndarray | bool = True
) -> np.ndarray:
    """Return the index in ``peaks`` of each curve's highest eligible peak, or ``len(peaks.curve)`` if it has none.

    Heights within the tolerance are treated as ties, which resolve to the first peak.
    """
    max_heights = np.full(num_curves, -np.inf)
    np.maximum.at(max_heights, peaks.curve, np.where(eligible, peaks.height, -np.inf))
    candidates = np.flatnonzero(
        eligible & (peaks.height >= max_heights[peaks.curve] - TOLERANCE)
    )
    highest_indices = np.full(num_curves, len(peaks.curve))
    np.minimum.at(highest_indices, peaks.curve[candidates], candidates)
    return highest_indices


def _find_local_maxima(signal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the curve and sample index of each local maximum, using the midpoint for plateaus."""
    diffs = np.diff(signal, axis=1).ravel()
    change_indices = np.flatnonzero(np.abs(diffs) > TOLERANCE)
    rising = diffs[change_indices] > 0
    turning_points = np.flatnonzero(rising[:-1] & ~rising[1:])
    curve, rising_edge = np.divmod(change_indices[turning_points], signal.shape[1] - 1)
    next_curve, falling_edge = np.divmod(
        change_indices[turning_points + 1], signal.shape[1] - 1
    )
    same_curve = curve == next_curve
    return (
        curve[same_curve],
        (rising_edge[same_curve] + 1 + falling_edge[same_curve]) // 2,
    )


def _find_base_heights(
    flat: np.ndarray, peak_indices: np.ndarray, curve_starts: np.ndarray
) -> np.ndarray:
    """Return each peak's base height: the larger of the minima between it and the nearest higher peak on each side.

    The search runs outward from all peaks at once, one peak at a time. Curve boundaries count as infinitely high.
    """
    segment_starts = np.sort(np.concatenate([curve_starts, peak_indices]))
    peak_segments = np.searchsorted(segment_starts, peak_indices)
    heights = np.full(len(segment_starts) + 1, np.inf)
    heights[peak_segments] = flat[peak_indices]
    segment_minima = np.minimum.reduceat(flat, segment_starts)
    minima_by_side = np.tile(flat[peak_indices], (2, 1))
    for direction, minima in zip((-1, 1), minima_by_side):
        active = np.arange(len(peak_indices))
        position = peak_segments
        while len(active):
            minima[active] = np.minimum(
                minima[active], segment_minima[position + min(direction, 0)]
            )
            can_advance = (
                heights[position + direction]
                <= heights[peak_segments[active]] + TOLERANCE
            )
            active = active[can_advance]
            position = position[can_advance] + direction
    return minima_by_side.max(axis=0)


def _distance_to_level(
    flat: np.ndarray, peak_indices: np.ndarray, direction: int, level: np.ndarray
) -> np.ndarray:
    """Return the interpolated distance in samples from each peak to its ``level``, searching in growing windows."""
    steps = np.zeros(len(peak_indices), np.intp)
    active, start = np.arange(len(peak_indices)), 1
    while len(active):
        window = flat.take(
            peak_indices[active, None] + direction * np.arange(start, 3 * start + 3),
            mode="clip",
        )
        reached_level = ~(window > level[active, None] + TOLERANCE)
        steps[active] = start + reached_level.argmax(axis=1)
        active = active[~reached_level.any(axis=1)]
        start = 3 * start + 3
    # A sample just above the level (within tolerance) ends the search unless the next one is clearly below it.
    next_value = flat.take(peak_indices + direction * (steps + 1), mode="clip")
    steps += (flat[peak_indices + direction * steps] > level) & (
        next_value < level - TOLERANCE
    )
    value = flat[peak_indices + direction * steps]
    previous_value = flat[peak_indices + direction * (steps - 1)]
    return steps - np.divide(
        level - value,
        previous_value - value,
        out=np.zeros_like(level),
        where=value < level,
    )
