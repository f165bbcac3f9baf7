"""Tests for features, sequences, dataset splits and the underlying ordered-group operators."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwear import schemas
from cellwear.operators import features, sequences, splits
from cellwear.operators.ordered import (
    MAX_GROUP_ROWS_OPTION,
    build_cell_histories,
    compute_exact_quantiles,
)
from cellwear.queries.features import split_random_cells
from cellwear.settings import FeatureSettings
from tests.support import collect_column, make_cycles_df, make_cell_cycles, make_df

# Cycle indices may have gaps, be negative, or be large enough to trigger the plan for long histories.
HISTORY_STRATEGY = st.dictionaries(
    st.integers(-5, 40) | st.integers(0, 10**7),
    st.floats(0.5, 1.0),
    min_size=1,
    max_size=15,
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(first=HISTORY_STRATEGY, second=HISTORY_STRATEGY)
def test_features_match_row_by_row_reference(spark, first, second):
    history_by_series = {"A": first, "B": second}
    rows = [
        {
            "series": series,
            "cell_id": "c",
            "cycle_index": cycle,
            "soh": soh,
            "discharge_capacity": 2 * soh,
        }
        for series, history in history_by_series.items()
        for cycle, soh in history.items()
    ]

    result = features.with_features(
        make_cycles_df(spark, rows), FeatureSettings(windows=(4,), lags=(2,))
    ).collect()

    assert len(result) == len(rows)
    for row in result:
        history = history_by_series[row.series]
        soh_to_date = [
            history[cycle] for cycle in sorted(history) if cycle <= row.cycle_index
        ]
        window = soh_to_date[-4:]
        expected = {
            "soh_roll_mean_4": np.mean(window),
            "soh_roll_std_4": np.std(window, ddof=1) if len(window) > 1 else 0,
            "capacity_roll_mean_4": 2 * np.mean(window),
            "soh_fade_rate_4": (
                np.polyfit(np.arange(len(window)), window, 1)[0]
                if len(window) > 1
                else 0
            ),
            "soh_lag_2": soh_to_date[-3] if len(soh_to_date) > 2 else None,
            "cumulative_capacity": 2 * sum(soh_to_date),
            "cycle_norm": (row.cycle_index - min(history))
            / (max(history) - min(history) + 1e-8),
        }
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, abs=1e-9
        )


def test_dropped_warmup_rows_contribute_to_features(spark):
    rows = make_cell_cycles("worn", 20)

    features_df = features.feature_matrix(
        make_cycles_df(
            spark, rows[::-1] + make_cell_cycles("in service", 20, labelled=False)
        )
    )

    assert features_df.columns == features.feature_schema().names
    assert collect_column(features_df, "cycle_index") == list(range(6, 21))
    assert collect_column(features_df, "cumulative_capacity")[0] == pytest.approx(
        sum(row["discharge_capacity"] for row in rows[:6])
    )


def test_model_inputs_exclude_target_leakage_columns():
    assert len(features.model_input_columns()) == 27
    assert not {"rul", "cycle_norm"} & set(features.model_input_columns())


def test_only_long_histories_are_sliced(spark, session_options):
    cycles_df = make_cycles_df(spark, make_cell_cycles("c", 20))

    assert build_cell_histories(cycles_df).slice_by is None
    with session_options({MAX_GROUP_ROWS_OPTION: "10"}):
        assert build_cell_histories(cycles_df).slice_by is not None


@pytest.mark.parametrize("limit", ["5", "1000"])
def test_exact_quantiles_handle_skewed_group_with_ties(spark, session_options, limit):
    groups = {
        "hot": [1.0] * 90 + list(np.random.default_rng(3).normal(1, 2, 110)),
        "one": [4.0],
        "two": [1.0, 2.0],
    }
    rows = [
        (name, index, float(value))
        for name, values in groups.items()
        for index, value in enumerate(values)
    ]
    df = make_df(spark, rows, "name string, place bigint, value double")

    with session_options({MAX_GROUP_ROWS_OPTION: limit}):
        result = compute_exact_quantiles(
            df, ["name"], "value", ["place"], low=0.05, middle=0.5, top=1.0
        ).collect()

    assert {row.name: row[1:] for row in result} == {
        name: pytest.approx(np.quantile(values, [0.05, 0.5, 1.0]))
        for name, values in groups.items()
    }


@pytest.mark.parametrize("min_length", [30, 10])
def test_training_spans_contain_each_sequence_exactly_once(spark, min_length):
    lengths = {"long": 131, "exact": 30, "short": 12, "tiny": 3}
    cycles_df = make_cycles_df(
        spark,
        [
            row
            for cell_id, length in lengths.items()
            for row in make_cell_cycles(cell_id, length)
        ],
    )

    actual = []
    for span in sequences.build_training_spans(
        cycles_df, ["cycle_index"], 30, min_length
    ).collect():
        cycle_indices = [step[0] for step in span.steps]
        for end, target in enumerate(
            span.targets, start=len(cycle_indices) - len(span.targets) + 1
        ):
            actual.append((span.cell_id, cycle_indices[:end][-30:], target))

    assert sorted(actual) == sorted(
        (cell_id, list(range(1, end + 1))[-30:], length - end)
        for cell_id, length in lengths.items()
        for end in range(min_length, length + 1)
    )


def test_temporal_folds_exclude_cells_with_too_few_cycles(spark):
    folds = splits.temporal_folds(
        make_cycles_df(
            spark, make_cell_cycles("five", 5) + make_cell_cycles("eight", 8)
        )
    ).collect()

    assert {row.cell_id for row in folds} == {"eight"}
    assert sorted(
        (row.fold, row.cycle_index) for row in folds if row.fold_role == "valid"
    ) == list(enumerate(range(4, 9)))


def test_holdout_split_requires_exact_cell_id_and_matching_purpose(spark, catalog):
    cell_keys = [
        ("A", "t"),
        ("A", "T"),
        ("A", "v"),
        ("B", "t"),
        ("X", "t"),
        ("X", "v"),
        ("unlisted", "t"),
    ]
    cycles_df = make_cycles_df(
        spark,
        [
            row
            for series, cell_id in cell_keys
            for row in make_cell_cycles(cell_id, 1, series)
        ],
    )
    holdout_rows = [
        ("t", "test"),
        ("t", "test"),
        ("T ", "test"),
        ("v", "validation"),
        ("gone", "test"),
    ]

    split_df = splits.split_named_cells(
        cycles_df, catalog, make_df(spark, holdout_rows, schemas.HOLDOUT_CELLS)
    )

    assert collect_column(split_df, "split") == [
        "train",
        "test",
        "train",
        "test",
        "unused",
        "validation",
    ]


def test_random_split_has_exact_size_and_is_balanced_across_series(spark, small_dir):
    cells_pdf = (
        split_random_cells(spark, small_dir)
        .toPandas()
        .assign(drawn=lambda pdf: pdf.split == "test")
    )

    assert cells_pdf.drawn.sum() == math.ceil(len(cells_pdf) / 5)
    for _, group in cells_pdf.groupby("series"):
        assert abs(group.drawn.mean() - 0.2) <= 2 / math.sqrt(len(group))


def test_random_split_depends_on_seed_but_not_partitioning(spark, session_options):
    cycles_df = make_cycles_df(
        spark, [row for index in range(35) for row in make_cell_cycles(f"c{index}", 2)]
    )

    def get_test_cell_ids(df, seed=42):
        return {
            row.cell_id
            for row in splits.split_random_cells(df, seed=seed)
            .where("split = 'test'")
            .collect()
        }

    baseline_ids = get_test_cell_ids(cycles_df)
    assert len(baseline_ids) == 7
    assert get_test_cell_ids(cycles_df, seed=1) != baseline_ids
    with session_options({MAX_GROUP_ROWS_OPTION: "4"}):
        assert get_test_cell_ids(cycles_df.repartition(5)) == baseline_ids


def test_sampled_holdout_includes_fraction_of_primary_cells_and_all_external_cells(
    spark, catalog
):
    cycles_df = make_cycles_df(
        spark,
        [row for index in range(10) for row in make_cell_cycles(f"c{index}", 1)]
        + make_cell_cycles("far", 2, "X"),
    )

    split_df = splits.split_named_cells(
        cycles_df, catalog, splits.sample_holdout_cells(cycles_df, catalog)
    )

    assert dict(split_df.groupBy("split").count().collect()) == {
        "train": 8,
        "test": 2,
        "validation": 2,
    }
