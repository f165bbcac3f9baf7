"""Rolling, lag and cumulative features of a cycle table.

Windows and lags are row-based, so gaps in ``cycle_index`` left by cleaning are ignored.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cellwear.functions.expressions import (
    balanced_sum,
    aliased_exprs,
    double_literal,
    aliased_columns,
)
from cellwear.operators.ordered import (
    POSITION_EXPRS,
    OrderedGroups,
    build_cell_histories,
    lag_expr,
)
from cellwear.schemas import CELL_KEY, CYCLES, build_double_schema, build_schema
from cellwear.settings import FeatureSettings

CUMULATIVE_COLUMNS = ("cumulative_capacity", "cycle_norm")
# Avoids division by zero in cycle_norm for a cell with a single cycle.
NORM_EPSILON = 1e-8

# Neither column is ever null. Coalescing marks them non-nullable, which removes a null check per term and keeps
# the generated code small enough for the JVM to compile.
_SOH_OR_NAN = "coalesce(soh, double('nan'))"
_CAPACITY_OR_NAN = "coalesce(discharge_capacity, double('nan'))"


def rolling_columns(settings: FeatureSettings = FeatureSettings()) -> list[str]:
    """Return the names of the rolling features."""
    return [
        name
        for window_size in settings.windows
        for name in _rolling_feature_exprs(window_size)
    ]


def lag_columns(settings: FeatureSettings = FeatureSettings()) -> list[str]:
    """Return the names of the lag features."""
    return list(_lag_exprs(settings.lags))


def lookback_columns(settings: FeatureSettings = FeatureSettings()) -> list[str]:
    """Return the names of the features that depend only on a cell's last ``settings.history`` rows."""
    return rolling_columns(settings) + lag_columns(settings)


def feature_schema(settings: FeatureSettings = FeatureSettings()) -> StructType:
    """Return the schema of the training table."""
    return build_schema(
        CYCLES, build_double_schema(*lookback_columns(settings), *CUMULATIVE_COLUMNS)
    )


def model_input_columns(settings: FeatureSettings = FeatureSettings()) -> list[str]:
    """Return the numeric columns that can be used as model inputs.

    ``cycle_norm`` is excluded to prevent label leakage: it depends on a cell's last stored cycle, which for
    a labelled cell is its end of life.
    """
    return [
        name
        for name in feature_schema(settings).names
        if name not in (*CELL_KEY, "rul", "cycle_norm")
    ]


def with_features(
    cycles: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    histories: OrderedGroups | None = None,
) -> DataFrame:
    """Add all features and ``position``, the 1-based row number within the cell, without dropping rows.

    All features share one shuffle and one sort. Rolling statistics are computed from lags, which is several
    times faster than sliding window frames because Spark re-aggregates the frame for every row.
    """
    annotated = (histories or build_cell_histories(cycles)).annotate(
        cycles,
        totals={"first_cycle": "min(cycle_index)", "last_cycle": "max(cycle_index)"},
        running_sums=POSITION_EXPRS | {"cumulative_capacity": "discharge_capacity"},
        lookback=_lag_exprs(settings.lags)
        | _window_lag_exprs(max(settings.windows, default=1)),
        reach=settings.history - 1,
    )
    sum_exprs, rolling_exprs = {}, {}
    for window_size in settings.windows:
        sum_exprs |= _window_sum_exprs(window_size)
        rolling_exprs |= _rolling_feature_exprs(window_size)
    cycle_norm_expr = f"(cycle_index - first_cycle) / (last_cycle - first_cycle + {double_literal(NORM_EPSILON)})"
    return annotated.selectExpr("*", *aliased_exprs(**sum_exprs)).selectExpr(
        *cycles.columns,
        *aliased_exprs(**rolling_exprs),
        *lag_columns(settings),
        "cumulative_capacity",
        f"{cycle_norm_expr} AS cycle_norm",
        "position",
    )


def build_scoring_features(
    cycles: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    histories: OrderedGroups | None = None,
) -> DataFrame:
    """Build features for cycles that have all their lags. Dropped warm-up rows still contribute to the windows."""
    return (
        with_features(cycles, settings, histories)
        .filter(f"position > {settings.warmup}")
        .drop("position")
    )


def feature_matrix(
    cycles: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    histories: OrderedGroups | None = None,
) -> DataFrame:
    """Build the training table from the labelled rows of ``build_scoring_features``."""
    return build_scoring_features(cycles, settings, histories).filter("rul IS NOT NULL")


def select_training_cycles(
    cycles: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    histories: OrderedGroups | None = None,
) -> DataFrame:
    """Select the same rows as ``feature_matrix`` without computing the features."""
    numbered_cycles = (histories or build_cell_histories(cycles)).with_position(cycles)
    return numbered_cycles.filter(
        f"position > {settings.warmup} AND rul IS NOT NULL"
    ).drop("position")


def feature_report(
    cycles: DataFrame, series: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Count the cycles kept and those dropped as unlabelled or warm-up, for each row of ``series``."""
    per_cell = (
        build_cell_histories(cycles)
        .with_position(cycles)
        .groupBy(*CELL_KEY)
        .agg(
            *aliased_columns(
                n_input="count(*)",
                n_unlabelled="count_if(rul IS NULL)",
                n_warmup=f"count_if(rul IS NOT NULL AND position <= {settings.warmup})",
                n_kept=f"count_if(rul IS NOT NULL AND position > {settings.warmup})",
            )
        )
    )
    sum_exprs = {
        name: f"sum({name})"
        for name in ("n_input", "n_unlabelled", "n_warmup", "n_kept")
    }
    per_series = per_cell.groupBy("series").agg(
        *aliased_columns(**sum_exprs, n_cells_kept="count_if(n_kept > 0)")
    )
    return series.select("series").join(per_series, "series", "left").fillna(0)


def _lag_exprs(offsets: Iterable[int]) -> dict[str, str]:
    exprs = {}
    for offset in offsets:
        exprs[f"soh_lag_{offset}"] = lag_expr("soh", offset)
        exprs[f"capacity_lag_{offset}"] = lag_expr("discharge_capacity", offset)
    return exprs


def _window_lag_exprs(window_size: int) -> dict[str, str]:
    """Build lag expressions for a window's preceding rows. Lags before a cell's first row add zero to every sum."""
    soh_lags = {
        f"soh_at_{offset}": lag_expr(_SOH_OR_NAN, offset, _SOH_OR_NAN)
        for offset in range(1, window_size)
    }
    return soh_lags | {
        f"capacity_at_{offset}": lag_expr(_CAPACITY_OR_NAN, offset, "0D")
        for offset in range(1, window_size)
    }


def _window_sum_exprs(window_size: int) -> dict[str, str]:
    """Build window sum expressions. ``soh`` is centred on the current row to keep the variance numerically stable."""
    soh_deltas = {
        offset: f"(soh_at_{offset} - {_SOH_OR_NAN})" for offset in range(1, window_size)
    }
    return {
        f"rows_{window_size}": f"double(least(position, {window_size}))",
        f"health_{window_size}": balanced_sum(list(soh_deltas.values())),
        f"squares_{window_size}": balanced_sum(
            [f"{delta} * {delta}" for delta in soh_deltas.values()]
        ),
        f"by_age_{window_size}": balanced_sum(
            [f"{offset}D * {delta}" for offset, delta in soh_deltas.items()]
        ),
        f"capacity_{window_size}": balanced_sum(
            ["discharge_capacity", *(f"capacity_at_{offset}" for offset in soh_deltas)]
        ),
    }


def _rolling_feature_exprs(window_size: int) -> dict[str, str]:
    """Build rolling features from ``_window_sum_exprs``. The fade rate is the least-squares slope on row position."""
    n, delta_sum, squared_delta_sum, lag_weighted_sum, capacity_sum = _window_sum_exprs(
        window_size
    )
    stddev = (
        f"sqrt(({squared_delta_sum} - {delta_sum} * {delta_sum} / {n}) / ({n} - 1))"
    )
    slope = f"12 * ({delta_sum} * ({n} - 1) / 2 - {lag_weighted_sum}) / ({n} * ({n} * {n} - 1))"
    return {
        f"soh_roll_mean_{window_size}": f"soh + {delta_sum} / {n}",
        f"soh_roll_std_{window_size}": f"IF({n} > 1, {stddev}, 0D)",
        f"capacity_roll_mean_{window_size}": f"{capacity_sum} / {n}",
        f"soh_fade_rate_{window_size}": f"IF({n} > 1, {slope}, 0D)",
    }
