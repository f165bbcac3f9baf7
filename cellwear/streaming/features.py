"""Streaming job that maintains the latest feature vector for each cell."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from cellwear.functions.expressions import last_elements, aliased_columns
from cellwear.operators.features import lookback_columns, with_features
from cellwear.operators.ordered import OrderedGroups
from cellwear.operators.sequences import get_latest_cycles
from cellwear.schemas import (
    CELL_KEY,
    DOUBLE,
    LONG,
    STRING,
    build_double_schema,
    build_schema,
)
from cellwear.settings import FeatureSettings, Settings
from cellwear.sources.batches import KeyedTable
from cellwear.streaming.runner import run_stream

_RECENT_CYCLE_SCHEMA = build_schema(
    cycle_index=LONG, soh=DOUBLE, discharge_capacity=DOUBLE
)


def follow_latest_features(
    cycles: DataFrame,
    output_folder: str,
    settings: Settings = Settings(),
    trigger_interval: str | None = None,
) -> DataFrame:
    """Upsert the features at each cell's highest cycle index into ``latest_features``. Input cycles must be unique.

    Each stored row also holds the recent cycles needed by the window features. These and the running total are
    the only state required per cell, regardless of history length or arrival order.
    """
    feature_settings = settings.features
    schema = build_schema(
        build_schema(series=STRING, cell_id=STRING, cycle_index=LONG),
        build_double_schema(
            "soh", *lookback_columns(feature_settings), "cumulative_capacity"
        ),
        recent=ArrayType(_RECENT_CYCLE_SCHEMA),
    )
    table = KeyedTable(
        cycles.sparkSession, f"{output_folder}/latest_features", schema, CELL_KEY
    )

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        totals = batch_df.groupBy(*CELL_KEY).agg(
            *aliased_columns(cumulative_capacity="sum(discharge_capacity)")
        )
        new_df = get_latest_cycles(
            batch_df, feature_settings.history, _RECENT_CYCLE_SCHEMA.names
        ).join(totals, list(CELL_KEY))
        existing_df = table.read(totals.select(*CELL_KEY)).select(*new_df.columns)
        table.upsert(
            batch_id,
            _compute_latest_features(existing_df.unionByName(new_df), feature_settings),
        )

    run_stream(
        cycles.select(*CELL_KEY, *_RECENT_CYCLE_SCHEMA.names),
        output_folder,
        write_batch,
        trigger_interval,
    )
    return table.read().drop("recent")


def _compute_latest_features(
    state_df: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Merge each cell's existing and new state and compute the features at its highest cycle index."""
    recent_expr = last_elements(
        "sort_array(flatten(collect_list(recent)))", settings.history
    )
    merged = state_df.groupBy(*CELL_KEY).agg(
        *aliased_columns(recent=recent_expr, drawn="sum(cumulative_capacity)")
    )
    features = with_features(
        merged.selectExpr("*", "inline(recent)"),
        settings,
        OrderedGroups(CELL_KEY, ("cycle_index",)),
    )
    latest_df = features.filter("position = size(recent)")
    return latest_df.drop("cumulative_capacity").withColumnRenamed(
        "drawn", "cumulative_capacity"
    )
