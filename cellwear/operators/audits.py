"""Audit reports for the raw data and data quality checks for the derived tables."""

from dataclasses import replace

from pyspark.sql import DataFrame

from cellwear.functions.expressions import (
    approximate_quantiles,
    all_finite,
    aliased_columns,
    nan_as_null,
)
from cellwear.operators.catalog import join_catalog
from cellwear.operators.cycles import (
    through_eol_expr,
    eol_cycle_expr,
    summarise_cycles,
    with_health,
)
from cellwear.operators.ordered import build_cell_histories, lag_expr, with_rank
from cellwear.runtime import checkpoint
from cellwear.schemas import CELL_KEY, CYCLE_KEY, FILE_KEY, MEASUREMENTS
from cellwear.settings import IngestSettings


def number_files(files: DataFrame) -> DataFrame:
    """Rank each cell's workbooks by load order (.xlsx before .xls, then by name) and by modification time."""
    df = checkpoint(
        files.selectExpr(
            *FILE_KEY,
            "size_bytes",
            "modified_at",
            "endswith(file_name, '.xls') AS legacy",
        )
    )
    df = with_rank(df, CELL_KEY, ["legacy", "file_name"], "file_seq").drop("group_rows")
    df = with_rank(df, CELL_KEY, ["modified_at", "file_name"], "time_seq")
    return df.selectExpr(*FILE_KEY, "size_bytes", "file_seq", "time_seq")


def profile_samples(samples: DataFrame) -> DataFrame:
    """Profile each measurement per series: missing count, and min, max and approximate quantiles of finite values."""
    readings = samples.select(
        "series",
        *aliased_columns(
            **{name: f"IF({all_finite(name)}, {name}, NULL)" for name in MEASUREMENTS}
        ),
    )
    profile_exprs = ", ".join(
        f"""struct('{name}' AS measurement, count({name}) AS n_values, count_if({name} IS NULL) AS n_missing,
                   min({name}) AS min_value, max({name}) AS max_value,
                   {approximate_quantiles(name, (0.01, 0.5, 0.99))} AS quantiles)"""
        for name in MEASUREMENTS
    )
    return (
        readings.groupBy("series")
        .agg(*aliased_columns(profiles=f"array({profile_exprs})"))
        .selectExpr("series", "inline(profiles)")
        .select(
            "*",
            *aliased_columns(
                p01="quantiles[0]", p50="quantiles[1]", p99="quantiles[2]"
            ),
        )
        .drop("quantiles")
    )


def overlapping_cycles(samples: DataFrame) -> DataFrame:
    """Find cycle numbers that occur in multiple files of a cell, and the capacity spread across those files."""
    capacity_expr = (
        f"max(IF(current_a < 0, {nan_as_null('discharge_capacity_ah')}, NULL))"
    )
    per_file = (
        samples.filter("cycle_index IS NOT NULL")
        .groupBy(*CYCLE_KEY, "file_id")
        .agg(*aliased_columns(n_samples="count(*)", capacity=capacity_expr))
    )
    per_cycle = per_file.groupBy(*CYCLE_KEY).agg(
        *aliased_columns(
            n_files="count(*)",
            first_file_id="min(file_id)",
            last_file_id="max(file_id)",
            n_samples="sum(n_samples)",
            capacity_spread="IF(count(capacity) > 1, max(capacity) - min(capacity), NULL)",
        )
    )
    return per_cycle.filter("n_files > 1")


def ingest_report(
    samples: DataFrame, catalog: DataFrame, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Report each cell's sample and file counts, cycle counts after each filter, and whether it is accepted."""
    raw_counts = (
        join_catalog(samples, catalog)
        .groupBy(*CELL_KEY)
        .agg(*aliased_columns(n_samples="count(*)", n_files="count(DISTINCT file_id)"))
    )
    cycle_health = with_health(summarise_cycles(samples), catalog)
    cycle_counts = (
        build_cell_histories(samples)
        .with_totals(cycle_health, eol_cycle=eol_cycle_expr(settings.eol_threshold))
        .groupBy(*CELL_KEY)
        .agg(
            *aliased_columns(
                n_discharge_cycles="count(*)",
                n_plausible="count(soh)",
                n_cycles=f"count_if(soh IS NOT NULL AND {through_eol_expr()})",
                eol_cycle="max(eol_cycle)",
            )
        )
    )
    return (
        raw_counts.join(cycle_counts, list(CELL_KEY), "left")
        .fillna(0, ["n_discharge_cycles", "n_plausible", "n_cycles"])
        .select(
            "*",
            *aliased_columns(
                reached_eol="eol_cycle IS NOT NULL",
                accepted=f"n_cycles >= {settings.min_cycles}",
            ),
        )
        .drop("eol_cycle")
    )


def series_report(cycles: DataFrame) -> DataFrame:
    """Count the rows, cells and cells that reached end of life for each series in a cycle table."""
    per_cell = cycles.groupBy(*CELL_KEY).agg(
        *aliased_columns(n_rows="count(*)", worn_out="min(rul) = 0")
    )
    return per_cell.groupBy("series").agg(
        *aliased_columns(
            n_rows="sum(n_rows)", n_cells="count(*)", n_worn_out="count_if(worn_out)"
        )
    )


def validate_cycle_table(cycles: DataFrame) -> DataFrame:
    """Report per-cell violations of the invariants that ingestion guarantees and training relies on."""
    # Partition by ``labelled`` too, so each labelled row is compared with the previous labelled row.
    histories = replace(build_cell_histories(cycles), keys=(*CELL_KEY, "labelled"))
    flagged_cycles = cycles.selectExpr("*", "rul IS NOT NULL AS labelled")
    lagged_cycles = histories.annotate(
        flagged_cycles, lookback={"previous_rul": lag_expr("rul", 1)}, reach=1
    )
    count_exprs = {
        "n_bad_soh": "count_if(soh < 0 OR soh > 1)",
        "n_bad_capacity": "count_if(discharge_capacity <= 0)",
        "n_negative_rul": "count_if(rul < 0)",
        "n_rul_rises": "count_if(rul > previous_rul)",
    }
    flag_exprs = {
        "partly_labelled": "bool_or(labelled) AND NOT bool_and(labelled)",
        "misses_zero": "coalesce(min(rul) != 0, false)",
    }
    per_cell = lagged_cycles.groupBy(*CELL_KEY).agg(
        *aliased_columns(n_rows="count(*)", **count_exprs, **flag_exprs)
    )
    return per_cell.select(
        "*",
        *aliased_columns(
            passed=f"{' + '.join(count_exprs)} = 0 AND NOT ({' OR '.join(flag_exprs)})"
        ),
    )
