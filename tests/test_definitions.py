"""Tests comparing Spark query results with their reference SQL definitions."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cellwear import schemas
from cellwear.operators.ordered import MAX_GROUP_ROWS_OPTION
from cellwear.queries import (
    cycles,
    evaluation,
    features,
    fleet,
    ingestion,
    streams,
    trees,
)
from tests.support import assert_same_rows, run_sql_definition

# Queries that use ordered windows and therefore have an alternative plan for oversized groups.
WINDOWED_QUERIES = {
    ingestion.discover_files: "discover_files",
    ingestion.overwrite_series_cycles: "overwrite_series_cycles",
    cycles.extract_cycles: "extract_cycles",
    cycles.end_of_life: "end_of_life",
    cycles.eol_threshold_sweep: "eol_threshold_sweep",
    cycles.ingest_report: "ingest_report",
    cycles.resistance_proxy: "resistance_proxy",
    features.validate_cycle_table: "validate_cycle_table",
    features.build_feature_matrix: "feature_matrix",
    features.feature_report: "feature_report",
    features.sliding_sequences: "sliding_sequences",
    features.temporal_folds: "temporal_folds",
    fleet.fade_outlier_cells: "fade_outlier_cells",
    trees.replacement_watchlist: "replacement_watchlist",
}
SQL_DEFINED_QUERIES = WINDOWED_QUERIES | {
    ingestion.upsert_late_files: "upsert_late_files",
    cycles.overlapping_cycles: "overlapping_cycles",
    cycles.cycle_summary: "cycle_summary",
    cycles.state_of_health: "state_of_health",
    cycles.series_report: "series_report",
    cycles.charge_time: "charge_time",
    features.rolling_features: "rolling_features",
    features.lag_features: "lag_features",
    features.cumulative_features: "cumulative_features",
    features.read_feature_sets: "feature_sets",
    features.upsert_cycle_features: "upsert_cycle_features",
    features.latest_sequence: "latest_sequence",
    features.split_named_cells: "split_named_cells",
    evaluation.evaluation_report: "evaluation_report",
    evaluation.cell_error_metrics: "cell_error_metrics",
    evaluation.interval_coverage: "interval_coverage",
    evaluation.early_warning_leads: "early_warning_leads",
    evaluation.generalization_check: "generalization_check",
    evaluation.compare_models: "compare_models",
    evaluation.early_life_errors: "early_life_errors",
    evaluation.prediction_intervals: "prediction_intervals",
    evaluation.calibration: "calibration",
    evaluation.pass_count_convergence: "pass_count_convergence",
    fleet.applicability_flags: "applicability_flags",
    fleet.cohort_survival: "cohort_survival",
    trees.predict_rul: "predict_rul",
    trees.early_stopping_curve: "early_stopping_curve",
    trees.tree_residual_intervals: "tree_residual_intervals",
    trees.deployed_tree_report: "deployed_tree_report",
    trees.forecast_replacements: "forecast_replacements",
    streams.stream_cycle_summary: "cycle_summary",
    streams.stream_end_of_life: "end_of_life",
    streams.stream_latest_features: "latest_features",
    streams.stream_model_errors: "daily_model_errors",
}

# Nullable columns, and tables that may contain duplicate rows and NaN values.
NULLABLE_COLUMNS = {
    "cell_samples": schemas.READING.names,
    "stored_cycles": [
        "voltage_mean",
        "voltage_min",
        "voltage_max",
        "temp_mean",
        "temp_max",
        "rul",
    ],
    "prediction_log": [
        "y_true",
        "y_pred",
        "lower_bound",
        "upper_bound",
        "confidence_level",
    ],
    "dropout_draws": ["y_true", "draws"],
}
RAW_TABLES = ("cell_samples", "prediction_log", "holdout_cells")


@pytest.fixture(scope="module")
def damaged_dir(small_dir, tmp_path_factory):
    """Copy the small dataset in random row order, injecting nulls, NaN values and duplicate rows."""
    output_dir = tmp_path_factory.mktemp("damaged")
    rng = np.random.default_rng(7)
    for table_name in schemas.TABLES:
        table = pq.read_table(f"{small_dir}/{table_name}.parquet")
        for column in NULLABLE_COLUMNS.get(table_name, ()):
            values = pc.if_else(rng.random(len(table)) < 0.03, None, table[column])
            if table_name in RAW_TABLES and pa.types.is_floating(values.type):
                values = pc.if_else(rng.random(len(table)) < 0.02, float("nan"), values)
            table = table.set_column(table.column_names.index(column), column, values)
        row_indices = np.arange(len(table))
        if table_name in RAW_TABLES:
            row_indices = np.concatenate(
                [row_indices, rng.choice(row_indices, len(row_indices) // 10)]
            )
        pq.write_table(
            table.take(rng.permutation(row_indices)),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("query", WINDOWED_QUERIES, ids=lambda query: query.__name__)
def test_slicing_large_groups_preserves_results(
    spark, damaged_dir, session_options, query
):
    with session_options({MAX_GROUP_ROWS_OPTION: "3"}):
        assert_same_rows(
            query(spark, damaged_dir),
            run_sql_definition(WINDOWED_QUERIES[query], damaged_dir),
        )
