"""Tests for cycle cleaning, state of health and RUL labels, using synthetic cells for each rule."""

import math

import pytest

from cellwear.operators import audits, cycles
from cellwear.settings import IngestSettings
from tests.support import (
    assert_same_rows,
    collect_column,
    make_cycles_df,
    make_cell_cycles,
    sample,
    make_samples_df,
)


def make_linear_fade_samples(n_cycles, fade_per_cycle):
    """Return ten discharge samples per cycle for a 1.1 Ah cell that loses ``fade_per_cycle`` Ah each cycle."""
    return [
        sample(cycle, 1.1 - fade_per_cycle * cycle, voltage_v=3.8 - 0.02 * step)
        for cycle in range(1, n_cycles + 1)
        for step in range(10)
    ]


@pytest.mark.parametrize(
    ("count", "fade", "eol"),
    [
        (100, 0.003, 74),
        (200, 0.003, 74),
        (100, 0.005, 45),
        (50, 0.003, None),
        (50, 0, None),
    ],
)
def test_eol_is_first_cycle_strictly_below_threshold(spark, catalog, count, fade, eol):
    rows = (
        cycles.extract_cycles(
            make_samples_df(spark, make_linear_fade_samples(count, fade)), catalog
        )
        .sort("cycle_index")
        .collect()
    )

    assert [row.rul for row in rows] == (
        list(range(eol - 1, -1, -1)) if eol else [None] * count
    )
    assert [row.soh for row in rows] == pytest.approx(
        [1 - fade * row.cycle_index / 1.1 for row in rows]
    )
    assert all(0 <= row.soh <= 1 and row.discharge_capacity > 0 for row in rows)
    assert (
        rows[0].voltage_mean,
        rows[0].voltage_min,
        rows[0].voltage_max,
    ) == pytest.approx((3.71, 3.62, 3.8))


def test_summary_includes_only_discharge_samples_with_cycle_index(spark):
    non_discharge_rows = [
        sample(1, 9.0, current_a=current)
        for current in (0.5, 0.0, -0.0, None, math.nan)
    ]
    rows = [
        *non_discharge_rows,
        sample(None, 9.0),
        sample(1, 1.0, current_a=-1e-9, temperature_c=math.nan),
        sample(1, math.nan),
    ]

    [summary] = cycles.summarise_cycles(make_samples_df(spark, rows)).collect()

    assert (summary.n_samples, summary.discharge_capacity, summary.temp_mean) == (
        2,
        1.0,
        25.0,
    )


def test_capacity_limits_are_exclusive_and_compared_as_doubles(spark, catalog):
    capacities = [0.1, 1.15, 1.21, 1.1 * 1.1, None]
    samples_df = make_samples_df(
        spark, [sample(cycle, capacity) for cycle, capacity in enumerate(capacities)]
    )

    health_df = cycles.with_health(cycles.summarise_cycles(samples_df), catalog)

    assert collect_column(health_df, "status") == [
        "too_low",
        "ok",
        "ok",
        "too_high",
        "missing",
    ]
    assert collect_column(health_df, "soh") == [None, 1.0, 1.0, None, None]


def test_eol_ignores_invalid_capacity_but_triggers_on_single_valid_dip(spark, catalog):
    capacities = [1.0, 0.05, 0.95, 0.85, 0.95]
    samples_df = make_samples_df(
        spark,
        [sample(cycle, capacity) for cycle, capacity in enumerate(capacities, start=1)],
    )

    assert collect_column(cycles.extract_cycles(samples_df, catalog), "rul") == [
        3,
        1,
        0,
    ]
    [cell] = cycles.end_of_life(cycles.summarise_cycles(samples_df), catalog).collect()
    assert (cell.eol_cycle, cell.last_cycle, cell.n_recovered) == (4, 5, 1)


def test_minimum_cycle_count_applies_after_eol_truncation(spark, catalog):
    rows = [
        sample(cycle, cell_id=f"n{n_cycles}")
        for n_cycles in (49, 50)
        for cycle in range(n_cycles)
    ]
    rows += [
        sample(cycle, 0.5 if cycle == 30 else 1.0, cell_id="dips")
        for cycle in range(200)
    ]
    samples_df = make_samples_df(spark, rows)

    assert set(
        collect_column(
            cycles.extract_cycles(samples_df, catalog, IngestSettings()), "cell_id"
        )
    ) == {"n50"}
    assert collect_column(
        audits.ingest_report(samples_df, catalog), "n_cycles", ["cell_id"]
    ) == [31, 49, 50]


def test_cell_key_includes_series_and_unknown_series_are_skipped(spark, catalog):
    samples_df = make_samples_df(
        spark, [sample(1, 0.85, series=series) for series in ("A", "B", "a")]
    )

    assert collect_column(cycles.extract_cycles(samples_df, catalog), "rul") == [
        0,
        None,
    ]


def test_ingest_report_includes_cell_without_discharge_samples(spark, catalog):
    [cell] = audits.ingest_report(
        make_samples_df(spark, [sample(1, current_a=0.5)] * 2), catalog
    ).collect()

    assert cell[2:] == (2, 1, 0, 0, 0, False, False)


@pytest.mark.parametrize(
    ("edit", "fault"),
    [
        ({"soh": 1.01}, "n_bad_soh"),
        ({"discharge_capacity": 0.0}, "n_bad_capacity"),
        ({"rul": -1}, "n_negative_rul"),
        ({"rul": 5}, "n_rul_rises"),
        ({"rul": None}, "partly_labelled"),
        ({"rul": 1}, "misses_zero"),
    ],
)
def test_rule_violation_fails_only_affected_cell(spark, edit, fault):
    *leading_rows, last_row = make_cell_cycles("edited", 6)
    cycles_df = make_cycles_df(
        spark,
        [
            *leading_rows,
            last_row | edit,
            *make_cell_cycles("sound", 6),
            *make_cell_cycles("unlabelled", 6, labelled=False),
        ],
    )

    invalid_cell, *valid_cells = (
        audits.validate_cycle_table(cycles_df).sort("cell_id").collect()
    )

    assert invalid_cell[fault] and not invalid_cell.passed
    assert all(cell.passed for cell in valid_cells)


@pytest.mark.parametrize("few_cells", [True, False])
def test_cycle_range_filter_applies_only_within_broadcast_limit(
    spark, monkeypatch, few_cells
):
    monkeypatch.setattr(cycles, "MAX_BROADCAST_ROWS", 2 if few_cells else 1)
    cycles_df = make_cycles_df(
        spark, make_cell_cycles("c1", 4)[1:] * 2 + make_cell_cycles("c1", 1, series="B")
    )
    in_range_rows = [sample(2), sample(2), sample(3), sample(4), sample(1, series="B")]
    out_of_range_rows = [
        sample(None),
        sample(1),
        sample(5),
        sample(2, series="B"),
        sample(3, cell_id="c2"),
    ]

    filtered_df = cycles.filter_samples_to_cycle_range(
        make_samples_df(spark, in_range_rows + out_of_range_rows), cycles_df
    )

    expected_df = make_samples_df(
        spark, in_range_rows if few_cells else in_range_rows + out_of_range_rows
    )
    assert_same_rows(filtered_df.select(*expected_df.columns), expected_df, tolerance=0)
