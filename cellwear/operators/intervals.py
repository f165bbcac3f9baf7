"""Prediction intervals from dropout passes or from held-out residuals, and their calibration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cellwear.functions.expressions import (
    array_mean,
    array_stddev,
    double_literal,
    all_finite,
    aliased_columns,
    sorted_quantile,
)
from cellwear.operators.ordered import compute_exact_quantiles
from cellwear.runtime import checkpoint
from cellwear.schemas import CYCLE_KEY
from cellwear.settings import IntervalSettings

# A true value this close to a bound counts as covered, since interpolating between tied draws is not exact.
BOUND_TOLERANCE = 1e-9

_FINITE_DRAWS = f"filter(coalesce(draws, array()), draw -> {all_finite('draw')})"


def _interval_bound_exprs(sorted_array: str, confidence: str) -> dict[str, str]:
    return {
        "lower_bound": sorted_quantile(sorted_array, f"(1 - {confidence}) / 2"),
        "upper_bound": sorted_quantile(sorted_array, f"(1 + {confidence}) / 2"),
    }


def summarise_draws(
    df: DataFrame, confidence: float | str = IntervalSettings.confidence
) -> DataFrame:
    """Replace the ``draws`` array with the count, mean, standard deviation and central interval of its finite values.

    ``confidence`` is a number or a column name. No shuffle is needed, so this also works on streaming DataFrames.
    """
    confidence_expr = (
        confidence if isinstance(confidence, str) else double_literal(confidence)
    )
    return (
        df.select("*", *aliased_columns(ordered=f"sort_array({_FINITE_DRAWS})"))
        .select(
            "*",
            *aliased_columns(
                n_draws="bigint(size(ordered))", rul_mean=array_mean("ordered")
            ),
        )
        .select(
            "*",
            *aliased_columns(
                rul_std=array_stddev("ordered", "rul_mean"),
                **_interval_bound_exprs("ordered", confidence_expr),
            ),
        )
        .drop("draws", "ordered")
    )


def evaluate_calibration(
    df: DataFrame, confidence_pcts: Sequence[int] = (50, 80, 90, 95, 99)
) -> DataFrame:
    """Compute empirical coverage per model and confidence level. A negative ``gap`` means overconfidence."""
    tolerance = double_literal(BOUND_TOLERANCE)
    coverage_expr = f"avg(double(y_true >= lower_bound - {tolerance} AND y_true <= upper_bound + {tolerance}))"
    return (
        df.filter(
            f"{all_finite('y_true')} AND exists(draws, draw -> {all_finite('draw')})"
        )
        .select(
            "model_version",
            "y_true",
            *aliased_columns(ordered=f"sort_array({_FINITE_DRAWS})"),
        )
        .select(
            "*",
            *aliased_columns(
                confidence_pct=f"explode({_long_array_literal(confidence_pcts)})"
            ),
        )
        .select(
            "*",
            *aliased_columns(
                **_interval_bound_exprs("ordered", "confidence_pct / 100")
            ),
        )
        .groupBy("model_version", "confidence_pct")
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                coverage=coverage_expr,
                gap=f"{coverage_expr} - confidence_pct / 100",
                mean_width="avg(upper_bound - lower_bound)",
            )
        )
    )


def pass_count_convergence(
    df: DataFrame,
    pass_counts: Sequence[int] = (10, 25, 50, 100),
    confidence: float = IntervalSettings.confidence,
) -> DataFrame:
    """Measure, per model and pass count, how far the mean and bounds deviate from those at the highest pass count."""
    sorted_counts = sorted(pass_counts)
    bound_exprs = _interval_bound_exprs("part", double_literal(confidence))
    prefixes_expr = f"transform({_long_array_literal(sorted_counts)}, n -> sort_array(slice(usable, 1, int(n))))"
    estimate_expr = f"""struct(bigint(size(part)) AS n_passes, {array_mean("part")} AS mean,
                          {bound_exprs["lower_bound"]} AS lower, {bound_exprs["upper_bound"]} AS upper)"""
    shift_exprs = {
        f"{name}_shift": f"avg(abs({name} - settled.{name}))"
        for name in ("mean", "lower", "upper")
    }
    return (
        df.select("model_version", *aliased_columns(usable=_FINITE_DRAWS))
        .filter(f"size(usable) >= {sorted_counts[-1]}")
        .select(
            "model_version",
            *aliased_columns(
                estimates=f"transform({prefixes_expr}, part -> {estimate_expr})"
            ),
        )
        .selectExpr(
            "model_version",
            "element_at(estimates, -1) AS settled",
            "inline_outer(estimates)",
        )
        .groupBy("model_version", "n_passes")
        .agg(
            *aliased_columns(
                n_rows="count(*)", mean_width="avg(upper - lower)", **shift_exprs
            )
        )
    )


def with_residual_intervals(
    predictions: DataFrame,
    holdout_predictions: DataFrame,
    confidence: float = IntervalSettings.confidence,
) -> DataFrame:
    """Add intervals for a model without dropout by offsetting predictions by exact quantiles of held-out residuals.

    ``predicted_rul`` is renamed to ``rul_cycles``. The bounds are null if there are no labelled held-out rows.
    """
    residuals = checkpoint(
        holdout_predictions.filter("rul IS NOT NULL").selectExpr(
            *CYCLE_KEY, "rul - predicted_rul AS residual"
        )
    )
    offsets = compute_exact_quantiles(
        residuals,
        [],
        "residual",
        CYCLE_KEY,
        lower_bound=(1 - confidence) / 2,
        upper_bound=(1 + confidence) / 2,
    ).first()
    bound_exprs = {
        name: (
            "double(NULL)"
            if offset is None
            else f"rul_cycles + {double_literal(offset)}"
        )
        for name, offset in offsets.asDict().items()
    }
    estimates = predictions.withColumnRenamed("predicted_rul", "rul_cycles")
    return estimates.select(
        "*",
        *aliased_columns(**bound_exprs, confidence_level=double_literal(confidence)),
    )


def _long_array_literal(values: Sequence[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"
