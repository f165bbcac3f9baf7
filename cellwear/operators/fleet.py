"""Fleet-level degradation analysis and model applicability checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, explode, expr, lit, product, when

from cellwear.functions.expressions import (
    approximate_quantiles,
    double_literal,
    aliased_columns,
    quantile_sketch,
    sketch_quantiles,
)
from cellwear.operators.cycles import eol_cycle_expr
from cellwear.operators.ordered import compute_exact_quantiles
from cellwear.runtime import checkpoint
from cellwear.schemas import CELL_KEY
from cellwear.settings import IngestSettings

# Operating conditions supported by the models.
MIN_TEMPERATURE_C = 5
MAX_TEMPERATURE_C = 40
EARLY_LIFE_CYCLES = 20
TRAINED_CHEMISTRY = "LiCoO2"

# Slopes within this tolerance are treated as equal, so identical cells are not flagged as outliers.
SLOPE_TOLERANCE = 1e-12
# Number of approximate quantiles used to compare distributions. Keeps the KS distance error below 0.005.
SHIFT_QUANTILE_STEPS = 500
SHIFT_SKETCH_SIZE = 3000


def with_applicability(cycles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flag cycles outside the models' supported operating conditions. A flag is null if its input is unknown."""
    flags = {
        "too_cold": f"temp_mean < {MIN_TEMPERATURE_C}",
        "too_hot": f"temp_mean > {MAX_TEMPERATURE_C}",
        "early_life": f"cycle_index <= {EARLY_LIFE_CYCLES}",
        "other_chemistry": f"chemistry != '{TRAINED_CHEMISTRY}'",
    }
    return (
        cycles.join(catalog.select("series", "chemistry"), "series", "left")
        .select("*", *aliased_columns(**flags))
        .select(
            "*",
            *aliased_columns(in_range=f"coalesce(NOT ({' OR '.join(flags)}), false)"),
        )
        .drop("chemistry")
    )


def cohort_survival(
    cycles: DataFrame, threshold: float = IngestSettings.eol_threshold
) -> DataFrame:
    """Estimate the Kaplan-Meier curve per series. Cells that have not failed are censored at their last cycle.

    Each window partition has one row per distinct lifetime, regardless of the number of cells in the series.
    """
    lifetimes = cycles.groupBy(*CELL_KEY).agg(
        *aliased_columns(
            failed_at=eol_cycle_expr(threshold), last_cycle="max(cycle_index)"
        )
    )
    event_counts = lifetimes.groupBy(
        "series", *aliased_columns(cycle_index="coalesce(failed_at, last_cycle)")
    ).agg(
        *aliased_columns(
            n_failed="count(failed_at)", n_censored="count_if(failed_at IS NULL)"
        )
    )
    at_risk_expr = "sum(n_failed + n_censored) OVER (PARTITION BY series ORDER BY cycle_index DESC) AS n_at_risk"
    cumulative_window = Window.partitionBy("series").orderBy("cycle_index")
    return event_counts.selectExpr(
        "series", "cycle_index", at_risk_expr, "n_failed", "n_censored"
    ).withColumn(
        "survival", product(expr("1 - n_failed / n_at_risk")).over(cumulative_window)
    )


def fade_outlier_cells(cycles: DataFrame, mad_threshold: float = 5.0) -> DataFrame:
    """Flag cells whose fade rate is more than ``mad_threshold`` median absolute deviations from the series median."""
    slopes = checkpoint(
        cycles.groupBy(*CELL_KEY)
        .agg(*aliased_columns(fade_slope="regr_slope(soh, cycle_index)"))
        .filter("fade_slope IS NOT NULL")
    )
    medians = compute_exact_quantiles(
        slopes, ["series"], "fade_slope", ["cell_id"], series_median=0.5
    )
    abs_deviations = checkpoint(
        slopes.join(medians, "series").selectExpr(
            "*", "abs(fade_slope - series_median) AS distance"
        )
    )
    series_mads = compute_exact_quantiles(
        abs_deviations, ["series"], "distance", ["cell_id"], series_mad=0.5
    )
    outlier_condition = f"distance > {double_literal(mad_threshold)} * series_mad + {double_literal(SLOPE_TOLERANCE)}"
    return (
        abs_deviations.join(series_mads, "series")
        .select("*", *aliased_columns(is_outlier=outlier_condition))
        .drop("distance")
    )


def compute_soh_percentile_bands(cycles: DataFrame, band_cycles: int = 25) -> DataFrame:
    """Compute the approximate cell count and ``soh`` percentiles (p10, p50, p90) per series and cycle band."""
    quantile_array = approximate_quantiles("soh", (0.1, 0.5, 0.9))
    quantile_exprs = {
        name: f"{quantile_array}[{index}]"
        for index, name in enumerate(("soh_p10", "soh_p50", "soh_p90"))
    }
    cell_count_expr = "hll_sketch_estimate(hll_sketch_agg(xxhash64(cell_id), 14))"
    return cycles.groupBy(
        "series",
        *aliased_columns(band_start=f"cycle_index - pmod(cycle_index, {band_cycles})"),
    ).agg(
        *aliased_columns(
            n_rows="count(*)", approx_cells=cell_count_expr, **quantile_exprs
        )
    )


def compute_feature_shift(
    features: DataFrame,
    input_columns: Sequence[str],
    splits: Sequence[str] = ("test", "validation"),
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov distance between the 'train' split and each of ``splits``, per input column.

    A single pass reduces each split and column to a fixed number of quantiles, which are then compared.
    """
    comparison_splits = lit(list(splits))
    quantiles = _compute_feature_quantiles(
        features.filter(col("split").isin("train", *splits)), input_columns
    )
    # Replicate the training quantiles so that they are compared with every split.
    comparison_quantiles = quantiles.selectExpr(
        "*", "split = 'train' AS is_train"
    ).withColumn(
        "split",
        explode(when(col("is_train"), comparison_splits).otherwise(array("split"))),
    )
    distances = (
        comparison_quantiles.select(
            "*",
            *aliased_columns(
                lead="sum(IF(is_train, 1, -1)) OVER (PARTITION BY split, feature ORDER BY value)"
            ),
        )
        .groupBy("split", "feature")
        .agg(
            *aliased_columns(
                n_train="max(IF(is_train, n_values, 0))",
                n_split="max(IF(is_train, 0, n_values))",
                ks_distance=f"IF(min(is_train) != max(is_train), max(abs(lead)) / {SHIFT_QUANTILE_STEPS}, NULL)",
            )
        )
    )
    split_feature_pairs = features.sparkSession.range(1).select(
        explode(comparison_splits).alias("split")
    )
    split_feature_pairs = split_feature_pairs.withColumn(
        "feature", explode(lit(list(input_columns)))
    )
    return split_feature_pairs.join(distances, ["split", "feature"], "left").fillna(
        0, ["n_train", "n_split"]
    )


def _compute_feature_quantiles(
    features: DataFrame, input_columns: Sequence[str]
) -> DataFrame:
    """Compute evenly spaced quantiles per split and column, rounded to nine decimals so noise does not break ties."""
    sketches = ", ".join(
        f"""struct('{name}' AS feature, count({name}) AS n_values,
                   {quantile_sketch(f"double({name})", SHIFT_SKETCH_SIZE)} AS sketch)"""
        for name in input_columns
    )
    midpoints = [
        (step + 0.5) / SHIFT_QUANTILE_STEPS for step in range(SHIFT_QUANTILE_STEPS)
    ]
    return (
        features.groupBy("split")
        .agg(*aliased_columns(sketches=f"array({sketches})"))
        .selectExpr("split", "inline(sketches)")
        .selectExpr(
            "split",
            "feature",
            "n_values",
            f"explode({sketch_quantiles('sketch', midpoints)}) AS value",
        )
        .withColumn("value", expr("round(value, 9)"))
    )
