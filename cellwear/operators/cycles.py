"""Aggregate raw samples into cycles labelled with state of health (``soh``) and remaining useful life (``rul``)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cellwear.functions.expressions import double_literal, aliased_columns, nan_as_null
from cellwear.operators.catalog import join_catalog
from cellwear.operators.ordered import OrderedGroups, build_cell_histories
from cellwear.runtime import MAX_BROADCAST_ROWS, checkpoint
from cellwear.schemas import CELL_KEY, CYCLE_KEY, CYCLES
from cellwear.settings import IngestSettings

# A valid discharge capacity is above 0.1 Ah and below 110% of the nominal capacity.
MIN_CAPACITY_AH = 0.1
MAX_CAPACITY_RATIO = 1.1

IS_DISCHARGE = "current_a < 0 AND cycle_index IS NOT NULL"
_CAPACITY_TOO_LOW = f"discharge_capacity <= {double_literal(MIN_CAPACITY_AH)}"
_CAPACITY_TOO_HIGH = (
    f"discharge_capacity >= nominal_capacity_ah * {double_literal(MAX_CAPACITY_RATIO)}"
)
_CAPACITY_IN_RANGE = f"NOT ({_CAPACITY_TOO_LOW} OR {_CAPACITY_TOO_HIGH})"

# Discharge statistics that can be merged across files and batches. Each entry holds the aggregate
# expression over samples and the function that merges partial results.
_CYCLE_AGGREGATES = {
    "n_samples": ("count(*)", "sum"),
    "discharge_capacity": (f"max({nan_as_null('discharge_capacity_ah')})", "max"),
    "voltage_sum": (f"sum({nan_as_null('voltage_v')})", "sum"),
    "voltage_count": (f"count({nan_as_null('voltage_v')})", "sum"),
    "voltage_min": (f"min({nan_as_null('voltage_v')})", "min"),
    "voltage_max": (f"max({nan_as_null('voltage_v')})", "max"),
    "temp_sum": (f"sum({nan_as_null('temperature_c')})", "sum"),
    "temp_count": (f"count({nan_as_null('temperature_c')})", "sum"),
    "temp_max": (f"max({nan_as_null('temperature_c')})", "max"),
}
_PARTIAL_AGG_EXPRS = {name: sql for name, (sql, _) in _CYCLE_AGGREGATES.items()}
_MERGE_AGG_EXPRS = {
    name: f"{merge_func}({name})" for name, (_, merge_func) in _CYCLE_AGGREGATES.items()
}


def filter_discharge_samples(samples: DataFrame) -> DataFrame:
    """Keep samples with a cycle index and a negative (discharge) current of any magnitude."""
    return samples.filter(IS_DISCHARGE)


def summarise_cycles(samples: DataFrame) -> DataFrame:
    """Compute capacity, voltage and temperature statistics per discharge, for batch or streaming input.

    Samples with the same cell and cycle index are merged across files. Means are not time-weighted.
    """
    return _with_means(
        filter_discharge_samples(samples)
        .groupBy(*CYCLE_KEY)
        .agg(*aliased_columns(**_PARTIAL_AGG_EXPRS))
    )


def compute_partial_aggregates(
    samples: DataFrame, by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Aggregate a subset of the samples into partial results for ``merge_partial_aggregates``.

    Non-discharge rows are grouped under a null ``cycle_index``, so every cell and every group of the
    additional ``by`` columns appears in the output with its ``extra_aggs``.
    """
    cycle_columns = aliased_columns(
        cycle_index=f"IF({IS_DISCHARGE}, cycle_index, NULL)"
    )
    return samples.groupBy(*CELL_KEY, *by, *cycle_columns).agg(
        *aliased_columns(**_PARTIAL_AGG_EXPRS, **extra_aggs)
    )


def merge_partial_aggregates(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates into the same output as ``summarise_cycles``."""
    return _with_means(
        totals.filter("cycle_index IS NOT NULL")
        .groupBy(*CYCLE_KEY)
        .agg(*aliased_columns(**_MERGE_AGG_EXPRS))
    )


def _with_means(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        *CYCLE_KEY,
        "n_samples",
        "discharge_capacity",
        "try_divide(voltage_sum, voltage_count) AS voltage_mean",
        "voltage_min",
        "voltage_max",
        "try_divide(temp_sum, temp_count) AS temp_mean",
        "temp_max",
    )


def with_health(summary: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the nominal capacity, a validation ``status`` and, for valid cycles, ``soh``."""
    status = f"""CASE WHEN discharge_capacity IS NULL THEN 'missing' WHEN {_CAPACITY_TOO_LOW} THEN 'too_low'
                      WHEN {_CAPACITY_TOO_HIGH} THEN 'too_high' ELSE 'ok' END"""
    soh = f"IF({_CAPACITY_IN_RANGE}, least(discharge_capacity / nominal_capacity_ah, 1D), NULL)"
    return join_catalog(summary, catalog, "nominal_capacity_ah").select(
        "*", *aliased_columns(status=status, soh=soh)
    )


def filter_valid_cycles(summary: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return valid cycles with their ``soh``. Filtering first stops invalid readings from triggering end of life."""
    return with_health(summary, catalog).filter(_CAPACITY_IN_RANGE).drop("status")


def eol_cycle_expr(threshold: float) -> str:
    """Build the end-of-life aggregate: the first cycle with ``soh`` below ``threshold``, even if it later recovers."""
    return f"min(IF(soh < {double_literal(threshold)}, cycle_index, NULL))"


def through_eol_expr(eol_cycle: str = "eol_cycle") -> str:
    """Build a predicate matching cycles up to and including end of life, or all cycles if it was not reached."""
    return f"({eol_cycle} IS NULL OR cycle_index <= {eol_cycle})"


def label_cycles(
    summary: DataFrame,
    catalog: DataFrame,
    settings: IngestSettings = IngestSettings(),
    histories: OrderedGroups | None = None,
) -> DataFrame:
    """Keep valid cycles through each cell's end of life, label ``rul`` and drop cells with too few cycles left.

    A cell that has not reached end of life keeps all its valid cycles, with a null label.
    """
    histories = histories or build_cell_histories(summary)
    valid_cycles = filter_valid_cycles(summary, catalog)
    labelled = (
        histories.with_totals(
            valid_cycles, eol_cycle=eol_cycle_expr(settings.eol_threshold)
        )
        .filter(through_eol_expr())
        .selectExpr("*", "eol_cycle - cycle_index AS rul")
    )
    if settings.min_cycles > 1:
        labelled = histories.with_totals(labelled, n_cycles="count(*)").filter(
            f"n_cycles >= {settings.min_cycles}"
        )
    return labelled.selectExpr(*CYCLES.names)


def extract_cycles(
    samples: DataFrame,
    catalog: DataFrame,
    settings: IngestSettings = IngestSettings(min_cycles=0),
) -> DataFrame:
    """Build the labelled cycle table from raw samples. No minimum cycle count applies by default."""
    return label_cycles(
        summarise_cycles(samples), catalog, settings, build_cell_histories(samples)
    )


def filter_samples_to_cycle_range(samples: DataFrame, cycles: DataFrame) -> DataFrame:
    """Prefilter samples to each cell's cycle range in ``cycles``, for results that are later joined to that table.

    If there are too many cells to broadcast, skip the filter: a shuffle by cell would cost more than it saves.
    """
    cycle_ranges = checkpoint(
        cycles.groupBy(*CELL_KEY).agg(
            *aliased_columns(_first="min(cycle_index)", _last="max(cycle_index)")
        )
    )
    if cycle_ranges.count() > MAX_BROADCAST_ROWS:
        return samples
    matched_samples = samples.join(cycle_ranges.hint("broadcast"), list(CELL_KEY))
    return matched_samples.filter("cycle_index BETWEEN _first AND _last").drop(
        "_first", "_last"
    )


def end_of_life(
    summary: DataFrame,
    catalog: DataFrame,
    threshold: float = IngestSettings.eol_threshold,
    histories: OrderedGroups | None = None,
) -> DataFrame:
    """Return each cell's end-of-life cycle (if any), latest ``soh`` and count of recovered cycles after end of life."""
    histories = histories or build_cell_histories(summary)
    cycles_with_eol = histories.with_totals(
        filter_valid_cycles(summary, catalog), eol_cycle=eol_cycle_expr(threshold)
    )
    return cycles_with_eol.groupBy(*CELL_KEY, "eol_cycle").agg(
        *aliased_columns(
            eol_soh="max(IF(cycle_index = eol_cycle, soh, NULL))",
            last_cycle="max(cycle_index)",
            last_soh="max_by(soh, cycle_index)",
            n_recovered=f"count_if(cycle_index > eol_cycle AND soh >= {double_literal(threshold)})",
        )
    )


def sweep_thresholds(
    samples: DataFrame,
    catalog: DataFrame,
    threshold_pcts: Sequence[int] = (70, 75, 80, 85, 90),
    min_cycles: int = IngestSettings.min_cycles,
) -> DataFrame:
    """Count the cells that reach end of life and the resulting labelled rows, per series and threshold."""
    eol_exprs = {
        f"eol_{percent}": eol_cycle_expr(percent / 100) for percent in threshold_pcts
    }
    cycles_with_eol = build_cell_histories(samples).with_totals(
        filter_valid_cycles(summarise_cycles(samples), catalog), **eol_exprs
    )
    outcome_structs = ", ".join(
        f"struct({percent}L AS threshold_pct, max({eol_column}) AS eol_cycle, count_if({through_eol_expr(eol_column)}) AS n_rows)"
        for percent, eol_column in zip(threshold_pcts, eol_exprs)
    )
    cells = cycles_with_eol.groupBy(*CELL_KEY).agg(
        *aliased_columns(outcomes=f"array({outcome_structs})")
    )
    return (
        cells.selectExpr("series", "inline(outcomes)")
        .groupBy("series", "threshold_pct")
        .agg(
            *aliased_columns(
                n_cells="count(*)",
                n_reached="count(eol_cycle)",
                mean_eol_cycle="avg(eol_cycle)",
                n_accepted=f"count_if(n_rows >= {min_cycles})",
                n_labelled_rows=f"sum(IF(n_rows >= {min_cycles} AND eol_cycle IS NOT NULL, n_rows, 0))",
            )
        )
    )
