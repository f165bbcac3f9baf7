"""Tables updated incrementally from numbered batches, recomputing only the affected cells.

Batches must be applied in ascending ID order. Applying a batch is idempotent, so to recover from an
interruption, replay all batches: completed steps are skipped.
"""

from collections.abc import Iterator
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from cellwear.functions.expressions import aliased_columns, utc_date
from cellwear.operators.catalog import join_catalog
from cellwear.operators.cycles import (
    label_cycles,
    merge_partial_aggregates,
    compute_partial_aggregates,
)
from cellwear.operators.features import feature_matrix, feature_schema
from cellwear.operators.ordered import build_cell_histories
from cellwear.runtime import broadcast_if_small, checkpoint, collect_bounded
from cellwear.schemas import (
    CELL_KEY,
    CELL_SAMPLES,
    CYCLE_KEY,
    CYCLES,
    LONG,
    TIMESTAMP,
    build_schema,
)
from cellwear.settings import FeatureSettings, IngestSettings
from cellwear.sources.batches import KeyedTable
from cellwear.sources.tables import empty_table

MAX_QUARTERS = 1000


class IncrementalCycleTable:
    """Incrementally maintained table of labelled cycles for all samples received so far.

    Samples are read once and stored only as partial aggregates per cycle and batch. A late-arriving file can
    complete a cycle or shift end of life in either direction, so affected cells are relabelled from their aggregates.
    """

    def __init__(
        self,
        folder: str,
        catalog: DataFrame,
        settings: IngestSettings = IngestSettings(),
    ):
        spark = catalog.sparkSession
        self.catalog, self.settings = catalog, settings
        self.totals = KeyedTable(
            spark,
            f"{folder}/totals",
            _aggregate_samples(empty_table(spark, CELL_SAMPLES)).schema,
            CELL_KEY,
        )
        self.cycles = KeyedTable(
            spark,
            f"{folder}/cycles",
            build_schema(CYCLES, last_delivered_at=TIMESTAMP),
            CELL_KEY,
        )

    def apply(self, batch_id: int, samples: DataFrame) -> None:
        """Merge a batch of samples, deleting any rows that it invalidates."""
        if self.cycles.has(batch_id):
            return
        if not self.totals.has(batch_id):
            new_aggregates = checkpoint(_aggregate_samples(samples))
            self.totals.upsert(
                batch_id,
                self.totals.read(
                    new_aggregates.select(*CELL_KEY).distinct()
                ).unionByName(new_aggregates),
            )
        partial_aggregates = self.totals.written_in(batch_id)
        labelled_df = label_cycles(
            merge_partial_aggregates(partial_aggregates),
            self.catalog,
            self.settings,
            build_cell_histories(partial_aggregates),
        )
        affected_cells = partial_aggregates.groupBy(*CELL_KEY).agg(
            *aliased_columns(last_delivered_at="max(delivered_at)")
        )
        self.cycles.upsert(
            batch_id,
            labelled_df.join(affected_cells, list(CELL_KEY)),
            clear=affected_cells,
        )

    def read(self) -> DataFrame:
        """Return the current cycle table, including each cell's latest delivery timestamp."""
        return self.cycles.read()


class IncrementalFeatureTable:
    """Incrementally maintained training table for all cycles received so far. Redelivered rows replace old ones.

    Window features depend on rows that the training table drops, so the source cycles are stored alongside it.
    """

    def __init__(
        self,
        folder: str,
        catalog: DataFrame,
        settings: FeatureSettings = FeatureSettings(),
    ):
        spark = catalog.sparkSession
        self.catalog, self.settings = catalog, settings
        self.cycles = KeyedTable(
            spark,
            f"{folder}/cycles",
            build_schema(CYCLES, delivered_in=LONG),
            CYCLE_KEY,
            CELL_KEY,
        )
        table_schema = build_schema(
            feature_schema(settings), delivered_in=LONG, rebuilt_in=LONG
        )
        self.features = KeyedTable(spark, f"{folder}/features", table_schema, CELL_KEY)

    def apply(self, batch_id: int, cycles: DataFrame) -> None:
        """Upsert a batch of cycle rows and rebuild the features of the affected cells."""
        if self.features.has(batch_id):
            return
        self.cycles.upsert(
            batch_id,
            join_catalog(cycles, self.catalog).select(
                "*", *aliased_columns(delivered_in=f"{batch_id}L")
            ),
        )
        affected_cells = self.cycles.written_in(batch_id).select(*CELL_KEY).distinct()
        rebuilt_features = self._features_of(
            self.cycles.read(broadcast_if_small(affected_cells))
        )
        rebuilt_features = rebuilt_features.select(
            "*", *aliased_columns(rebuilt_in=f"{batch_id}L")
        )
        self.features.upsert(
            batch_id, rebuilt_features, clear=affected_cells, rebalance=False
        )

    def read(self) -> DataFrame:
        """Return the current training table, with each row's change type in the latest batch as ``last_change``."""
        latest_batch_id = self.features.latest()
        change_type_expr = f"CASE {latest_batch_id} WHEN delivered_in THEN 'inserted' WHEN rebuilt_in THEN 'updated' ELSE 'kept' END"
        current_df = self.features.read(count_keys=True)
        return current_df.selectExpr(
            *feature_schema(self.settings).names, f"{change_type_expr} AS last_change"
        )

    def _features_of(self, cycles: DataFrame) -> DataFrame:
        """Build the training features for ``cycles``.

        Unless histories are sliced, one shuffle of the narrow cycle rows serves both windowing and bucketing,
        which avoids shuffling the wide feature rows.
        """
        histories = build_cell_histories(cycles)
        if histories.slice_by is None:
            cycles = self.features.with_lot(cycles).repartition("_lot")
            histories = replace(histories, keys=("_lot", *CELL_KEY))
        return feature_matrix(cycles, self.settings, histories)


def iter_quarterly_batches(samples: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(batch_id, samples)`` per UTC calendar quarter of ``delivered_at``, oldest first (20243 is 2024 Q3)."""
    delivery_date = utc_date("delivered_at")
    quarters_df = samples.select(
        *aliased_columns(
            year=f"year({delivery_date})", quarter=f"quarter({delivery_date})"
        )
    ).distinct()
    quarters = collect_bounded(
        quarters_df, MAX_QUARTERS, "the list of quarters"
    ).to_pydict()
    for year, quarter in sorted(zip(quarters["year"], quarters["quarter"])):
        start = datetime(year, 3 * quarter - 2, 1, tzinfo=UTC)
        end = datetime(year + quarter // 4, 3 * quarter % 12 + 1, 1, tzinfo=UTC)
        quarter_filter = f"delivered_at >= TIMESTAMP '{start.isoformat()}' AND delivered_at < TIMESTAMP '{end.isoformat()}'"
        yield 10 * year + quarter, samples.filter(quarter_filter)


def _aggregate_samples(samples: DataFrame) -> DataFrame:
    delivered_at_expr = (
        "delivered_at" if "delivered_at" in samples.columns else "timestamp(NULL)"
    )
    return compute_partial_aggregates(samples, delivered_at=f"max({delivered_at_expr})")
