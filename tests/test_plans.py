"""Tests that guard physical plans against scalability regressions."""

import re

import pytest

from cellwear.operators.features import feature_matrix
from cellwear.operators.ordered import MAX_GROUP_ROWS_OPTION
from cellwear.queries import cycles, evaluation, features, serving, trees
from cellwear.sources.tables import load_table
from tests.support import make_cycles_df, make_cell_cycles

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT_BYTES = 8000


def explained(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (evaluation.prediction_intervals, 0),
        (cycles.cycle_summary, 1),
        (cycles.extract_cycles, 2),
        (features.rolling_features, 1),
        (features.sliding_sequences, 1),
        (features.split_random_cells, 1),
        (trees.tree_residual_intervals, 1),
        (serving.score_sequences, 1),
    ],
)
def test_queries_have_expected_shuffle_count(spark, tiny_dir, capsys, query, shuffles):
    plan = explained(query(spark, tiny_dir), capsys)

    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|BatchEvalPython", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, capsys):
    plan = explained(cycles.end_of_life(spark, tiny_dir), capsys)

    assert "LessThan(current_a,0.0)" in plan
    assert "voltage_v" not in plan


def test_request_body_is_parsed_once(spark, tiny_dir, capsys):
    assert (
        explained(serving.score_sequences(spark, tiny_dir), capsys).count("parseJson")
        == 1
    )


def test_feature_codegen_stays_below_jit_limit(
    spark, tiny_dir, capsys, session_options
):
    with session_options({"spark.sql.adaptive.enabled": "false"}):
        generated_code = explained(
            feature_matrix(load_table(spark, tiny_dir, "stored_cycles")),
            capsys,
            "codegen",
        )

    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < 0.8 * JIT_LIMIT_BYTES
    )


def test_long_cell_history_is_distributed_across_partitions(spark, session_options):
    options = {
        MAX_GROUP_ROWS_OPTION: "50",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    with session_options(options):
        features_df = feature_matrix(
            make_cycles_df(spark, make_cell_cycles("huge", 5000))
        )
        partition_fractions = (
            features_df.selectExpr("spark_partition_id() AS task")
            .toPandas()
            .task.value_counts(normalize=True)
        )

    assert partition_fractions.max() < 0.25
