"""Incremental-capacity (ICA) and differential-voltage (DVA) analysis of every cycle.

Spark filters, groups and sorts the points. The resampled grids (a thousand values per curve) are
materialised only inside the task that uses them.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellwear.functions import signals
from cellwear.functions.arrays import to_list_array
from cellwear.functions.expressions import double_literal, aliased_columns
from cellwear.operators.curve_points import DVA, ICA, CurveKind, aggregate_curves
from cellwear.schemas import CELL_KEY, CYCLE_KEY

# For each curve kind, maps feature column names to curve summary fields.
FEATURES_BY_KIND = {
    "ica": {
        "ica_peak_height": "height",
        "ica_peak_voltage": "x",
        "ica_peak_width": "width",
        "ica_area": "area",
    },
    "dva": {
        "dva_valley_depth": "height",
        "dva_valley_capacity": "x",
        "dva_area": "area",
    },
}
CURVE_FEATURES = tuple(
    name for features in FEATURES_BY_KIND.values() for name in features
)
# A local maximum closer than this to the dominant ICA peak is treated as noise, not as a second peak.
PEAK_SEPARATION_V = 0.1

_TOLERANCE = double_literal(signals.TOLERANCE)
_GRID_FIELDS = "x_min: double, x_max: double, values: array<double>"
_PEAKS_FIELD = "peaks: array<struct<grid_index: bigint, x: double, height: double, prominence: double, width: double>>"
_CURVE_SUMMARY_SCHEMA = (
    "height: double, x: double, width: double, second_height: double, area: double"
)
_CURVES_PER_BLOCK = 256

_CurveExtractor = Callable[[CurveKind, np.ndarray, np.ndarray], dict[str, pa.Array]]


def resample_curves(
    samples: DataFrame, kinds: Sequence[CurveKind] = (ICA, DVA)
) -> DataFrame:
    """Return one row per curve, with ``y_grid`` resampled on a uniform grid from ``x_min`` to ``x_max``."""
    curves = _map_resampled_curves(
        samples,
        kinds,
        lambda kind, grid, values: _build_grid_columns(grid, values),
        _GRID_FIELDS,
    )
    return (
        _unpivot_curves(curves, kinds)
        .select(*CYCLE_KEY, "kind", "curve.*")
        .withColumnRenamed("values", "y_grid")
    )


def compute_derivative_curves(
    samples: DataFrame, kind: CurveKind, smoothed: bool = True
) -> DataFrame:
    """Return one row per curve, with its derivative in ``values`` on a uniform grid from ``x_min`` to ``x_max``."""

    def extract_derivatives(
        _: CurveKind, grid: np.ndarray, values: np.ndarray
    ) -> dict[str, pa.Array]:
        derivatives = signals.differentiate(grid, values)
        return _build_grid_columns(
            grid, signals.smooth(derivatives) if smoothed else derivatives
        )

    return _map_resampled_curves(
        samples, [kind], extract_derivatives, _GRID_FIELDS
    ).select(*CYCLE_KEY, f"{kind.name}.*")


def find_curve_peaks(
    samples: DataFrame, kinds: Sequence[CurveKind] = (ICA, DVA)
) -> DataFrame:
    """Return one row per ICA peak or DVA valley. A valley's ``height`` is its depth; ``width`` is in grid steps."""
    curves = _unpivot_curves(
        _map_resampled_curves(samples, kinds, _extract_peak_lists, _PEAKS_FIELD), kinds
    )
    return curves.selectExpr(*CYCLE_KEY, "kind", "inline(curve.peaks)")


def extract_curve_features(
    samples: DataFrame,
    kinds: Sequence[CurveKind] = (ICA, DVA),
    count_points: bool = False,
    selected_cycles: DataFrame | None = None,
) -> DataFrame:
    """Extract each curve kind's dominant peak and area per cycle, optionally limited to ``selected_cycles``.

    Peak features are 0 if the curve has no peak. All of a curve's features are null if it is missing.
    """
    count_exprs = [
        f"{kind.name}.n_points AS {kind.name}_points" for kind in kinds if count_points
    ]
    feature_exprs = [
        f"{kind.name}.{field} AS {name}"
        for kind in kinds
        for name, field in FEATURES_BY_KIND[kind.name].items()
    ]
    return _map_resampled_curves(
        samples, kinds, _summarise_curves, _CURVE_SUMMARY_SCHEMA, selected_cycles
    ).selectExpr(*CYCLE_KEY, *count_exprs, *feature_exprs)


def extract_request_peak_features(
    samples: DataFrame,
    ica: CurveKind = ICA,
    dva: CurveKind = DVA,
    selected_cycles: DataFrame | None = None,
) -> DataFrame:
    """Extract a prediction request's four curve fields per cycle, optionally limited to ``selected_cycles``."""
    return _map_resampled_curves(
        samples, [ica, dva], _summarise_curves, _CURVE_SUMMARY_SCHEMA, selected_cycles
    ).selectExpr(
        *CYCLE_KEY,
        "ica.height AS ica_peak1_height",
        "ica.x AS ica_peak1_position",
        "ica.second_height AS ica_peak2_height",
        "dva.height AS dva_peak1_height",
    )


def join_to_cycles(cycles: DataFrame, *tables: DataFrame) -> DataFrame:
    """Left join each table to ``cycles`` on the cycle key. Unmatched cycles get nulls."""
    for table in tables:
        cycles = cycles.join(table, list(CYCLE_KEY), "left")
    return cycles


def compute_ica_peak_drift(cycles: DataFrame) -> DataFrame:
    """Return the first and last height and voltage of each cell's dominant ICA peak, and their slopes per cycle."""
    return (
        cycles.filter(f"ica_peak_height > {_TOLERANCE}")
        .groupBy(*CELL_KEY)
        .agg(
            *aliased_columns(
                n_cycles="count(*)",
                first_height="min_by(ica_peak_height, cycle_index)",
                first_voltage="min_by(ica_peak_voltage, cycle_index)",
                last_height="max_by(ica_peak_height, cycle_index)",
                last_voltage="max_by(ica_peak_voltage, cycle_index)",
                height_slope="regr_slope(ica_peak_height, cycle_index)",
                voltage_slope="regr_slope(ica_peak_voltage, cycle_index)",
            )
        )
    )


def compute_curve_health_correlation(cycles: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each curve feature with ``soh`` and ``rul``, per series."""
    agg_exprs = {}
    for target in ("soh", "rul"):
        non_null_filter = f"FILTER (WHERE value IS NOT NULL AND {target} IS NOT NULL)"
        both_vary = " AND ".join(
            f"max({column}) {non_null_filter} - min({column}) {non_null_filter} >= {_TOLERANCE}"
            for column in ("value", target)
        )
        # corr() raises on a constant column in ANSI mode, so compute it from the covariance and standard deviations.
        stddev_product = f"stddev_pop(value) {non_null_filter} * stddev_pop({target}) {non_null_filter}"
        agg_exprs[f"n_{target}"] = f"count(value, {target})"
        agg_exprs[f"corr_{target}"] = (
            f"IF({both_vary}, try_divide(covar_pop(value, {target}), {stddev_product}), NULL)"
        )
    values = cycles.unpivot(
        ["series", "soh", "rul"], list(CURVE_FEATURES), "feature", "value"
    )
    return values.groupBy("series", "feature").agg(*aliased_columns(**agg_exprs))


def _unpivot_curves(cycles: DataFrame, kinds: Sequence[CurveKind]) -> DataFrame:
    return cycles.unpivot(
        list(CYCLE_KEY), [kind.name for kind in kinds], "kind", "curve"
    ).filter("curve IS NOT NULL")


def _map_resampled_curves(
    samples: DataFrame,
    kinds: Sequence[CurveKind],
    extractor: _CurveExtractor,
    output_fields: str,
    selected_cycles: DataFrame | None = None,
) -> DataFrame:
    """Resample each curve and replace its points with the ``output_fields`` computed by ``extractor``."""

    def process_block(kind: CurveKind, curves: pa.StructArray) -> pa.StructArray:
        non_null_curves = curves.drop_null()
        points = non_null_curves.field("points")
        x, y = (axis.to_numpy() for axis in points.flatten().flatten())
        grid, values = signals.resample(
            x, y, points.value_lengths().to_numpy(), kind.bins
        )
        columns = {
            "n_points": non_null_curves.field("n_points"),
            **extractor(kind, grid, values),
        }
        result = pa.record_batch(columns).to_struct_array()
        null_mask = curves.is_null().to_numpy(zero_copy_only=False)
        return (
            result.take(pa.array(np.cumsum(~null_mask) - 1, mask=null_mask))
            if null_mask.any()
            else result
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CURVES_PER_BLOCK):
                block = batch.slice(start, _CURVES_PER_BLOCK)
                results_by_kind = {
                    kind.name: process_block(kind, block[kind.name]) for kind in kinds
                }
                yield pa.record_batch(
                    {name: block[name] for name in CYCLE_KEY} | results_by_kind
                )

    curves = aggregate_curves(samples, kinds, selected_cycles)
    result_ddl = ", ".join(
        f"{kind.name} struct<n_points: bigint, {output_fields}>" for kind in kinds
    )
    return curves.mapInArrow(
        process_batches, f"{curves.select(*CYCLE_KEY).schema.toDDL()}, {result_ddl}"
    )


def _build_grid_columns(grid: np.ndarray, values: np.ndarray) -> dict[str, pa.Array]:
    return {
        "x_min": pa.array(grid[:, 0]),
        "x_max": pa.array(grid[:, -1]),
        "values": to_list_array(values),
    }


def _find_derivative_peaks(
    kind: CurveKind, grid: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, signals.Peaks, np.ndarray]:
    """Return the smoothed derivatives, their peaks (or valleys), and the x coordinate of each peak."""
    derivatives = signals.smooth(signals.differentiate(grid, values))
    peaks = signals.find_peaks(-derivatives if kind.valleys else derivatives)
    return derivatives, peaks, grid[peaks.curve, peaks.index]


def _extract_peak_lists(
    kind: CurveKind, grid: np.ndarray, values: np.ndarray
) -> dict[str, pa.Array]:
    _, peaks, x = _find_derivative_peaks(kind, grid, values)
    fields = dict(
        grid_index=peaks.index,
        x=x,
        height=peaks.height,
        prominence=peaks.prominence,
        width=peaks.width,
    )
    offsets = np.searchsorted(peaks.curve, np.arange(len(grid) + 1)).astype(np.int32)
    return {
        "peaks": pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )
    }


def _summarise_curves(
    kind: CurveKind, grid: np.ndarray, values: np.ndarray
) -> dict[str, pa.Array]:
    derivatives, peaks, x = _find_derivative_peaks(kind, grid, values)
    # Append a zero sentinel, which is selected for curves with no peak.
    height, position, width = (
        np.append(field, 0.0) for field in (peaks.height, x, peaks.width)
    )
    dominant_indices = signals.find_highest_peaks(peaks, len(grid))
    is_separated = (
        np.abs(x - position[dominant_indices][peaks.curve])
        >= PEAK_SEPARATION_V - signals.TOLERANCE
    )
    return {
        "height": pa.array(height[dominant_indices]),
        "x": pa.array(position[dominant_indices]),
        "width": pa.array(width[dominant_indices]),
        "second_height": pa.array(
            height[signals.find_highest_peaks(peaks, len(grid), is_separated)]
        ),
        "area": pa.array(
            signals.integrate(
                grid,
                np.abs(derivatives) if kind.valleys else np.maximum(derivatives, 0),
            )
        ),
    }
