"""Forecast near-term failures of in-service cells, accounting for the model's held-out residuals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from cellwear.functions.expressions import double_literal, aliased_columns
from cellwear.operators.ordered import OrderedGroups
from cellwear.runtime import checkpoint, get_task_count
from cellwear.schemas import CELL_KEY

# A failure at most this far past a horizon still counts as within it.
HORIZON_TOLERANCE = 1e-9


def estimate_failure_risks(
    cells: DataFrame, holdout_predictions: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Return one row per cell and ``horizon_cycles``, with the ``risk`` of failure within that many cycles.

    The risk is the fraction of residuals on the labelled ``holdout_predictions`` that, added to the cell's
    ``rul_cycles``, fall within the horizon; it is null if there are no residuals. To avoid a cross join, cells
    and residuals are range-partitioned and sorted together, and a running sum counts the residuals at or below
    each cell's threshold (the horizon minus ``rul_cycles``).
    """
    cell_horizons = cells.withColumn(
        "horizon_cycles", explode(lit(list(horizons)).cast("array<bigint>"))
    )
    thresholds = cell_horizons.select(
        "*",
        *aliased_columns(
            _at=f"horizon_cycles + {double_literal(HORIZON_TOLERANCE)} - rul_cycles",
            _errors="0L",
        ),
    )
    labelled_df = holdout_predictions.filter("rul IS NOT NULL")
    residual_counts = labelled_df.groupBy(
        *aliased_columns(_at="rul - predicted_rul")
    ).agg(*aliased_columns(_errors="count(*)"))
    # Residual rows have a null cell key, so they sort before cell rows on ties.
    order_cols = ("_at", *CELL_KEY)
    combined_df = checkpoint(
        thresholds.unionByName(residual_counts, allowMissingColumns=True)
    )
    partitioned_df = combined_df.repartitionByRange(
        get_task_count(cells.sparkSession), *order_cols
    )
    cumulative_df = OrderedGroups((), order_cols, "_range").annotate(
        checkpoint(partitioned_df.selectExpr("*", "spark_partition_id() AS _range")),
        totals={"_all": "sum(_errors)"},
        running_sums={"_within": "_errors"},
    )
    return cumulative_df.filter("_errors = 0").selectExpr(
        *cell_horizons.columns, "try_divide(_within, _all) AS risk"
    )


def compute_expected_failures(risks: DataFrame) -> DataFrame:
    """Aggregate the cell count, out-of-range cell count and expected failures per series and horizon."""
    agg_cols = aliased_columns(
        n_cells="count(*)",
        n_out_of_range="count_if(NOT in_range)",
        expected_failures="sum(risk)",
        failure_share="sum(risk) / count(*)",
    )
    return risks.groupBy("series", "horizon_cycles").agg(*agg_cols)
