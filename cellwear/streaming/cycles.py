"""Streaming jobs that incrementally update the cycle tables from workbooks or samples."""

from pyspark.sql import DataFrame

from cellwear.operators.catalog import resolve_series
from cellwear.operators.cycles import end_of_life, summarise_cycles
from cellwear.plans.incremental import IncrementalCycleTable
from cellwear.runtime import repartition_if_few_splits
from cellwear.schemas import CELL_KEY, CYCLE_KEY, CYCLES, WORKBOOK_SAMPLES
from cellwear.settings import Settings
from cellwear.sources import workbooks
from cellwear.sources.batches import AppendTable, KeyedTable
from cellwear.sources.tables import empty_table
from cellwear.streaming.runner import upsert_stream, run_stream


def run_workbook_stream(
    files: DataFrame,
    output_folder: str,
    catalog: DataFrame,
    settings: Settings = Settings(),
    trigger_interval: str | None = None,
) -> DataFrame:
    """Decode a stream of binary workbooks into ``samples`` and ``rejected_files``, and update labelled ``cycles``."""
    spark = files.sparkSession
    samples_table = AppendTable(spark, f"{output_folder}/samples", WORKBOOK_SAMPLES)
    rejected_table = AppendTable(
        spark, f"{output_folder}/rejected_files", workbooks.REJECTIONS_SCHEMA
    )
    cycle_table = IncrementalCycleTable(output_folder, catalog, settings.ingest)

    def decode_batch(batch_df: DataFrame) -> DataFrame:
        return workbooks.decode_workbooks(
            repartition_if_few_splits(batch_df), settings.ingest.first_sheet
        )

    def write_batch(batch_id: int, decoded_df: DataFrame) -> None:
        rejected_table.append(batch_id, workbooks.select_rejections(decoded_df))
        cycle_table.apply(
            batch_id,
            samples_table.append(batch_id, workbooks.select_samples(decoded_df)),
        )

    selected_files = workbooks.select_workbooks(
        files, resolve_series(catalog, settings.series)
    )
    run_stream(
        selected_files,
        output_folder,
        write_batch,
        trigger_interval,
        prepare=decode_batch,
    )
    return cycle_table.read().select(*CYCLES.names)


def follow_cycle_summary(
    samples: DataFrame, output_folder: str, trigger_interval: str | None = None
) -> DataFrame:
    """Upsert per-cycle discharge statistics into ``cycle_summary``."""
    return upsert_stream(
        summarise_cycles(samples),
        output_folder,
        "cycle_summary",
        CYCLE_KEY,
        trigger_interval,
    )


def run_end_of_life_stream(
    samples: DataFrame,
    output_folder: str,
    catalog: DataFrame,
    settings: Settings = Settings(),
    trigger_interval: str | None = None,
) -> DataFrame:
    """Upsert each cell's latest state of health and end-of-life alarm into ``end_of_life``.

    A partially ingested discharge understates capacity and can raise a false alarm. Each updated cell is therefore
    recomputed from the stored capacities of all its cycles, which clears the alarm once the remaining samples arrive.
    """
    spark = samples.sparkSession
    threshold = settings.ingest.eol_threshold
    updates = summarise_cycles(samples).select(*CYCLE_KEY, "discharge_capacity")
    capacity_table = KeyedTable(
        spark,
        f"{output_folder}/capacities",
        updates.schema,
        CYCLE_KEY,
        bucket_by=CELL_KEY,
    )
    eol_schema = end_of_life(empty_table(spark, updates.schema), catalog).schema
    eol_table = KeyedTable(spark, f"{output_folder}/end_of_life", eol_schema, CELL_KEY)

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        capacity_table.upsert(batch_id, batch_df)
        updated_keys = capacity_table.written_in(batch_id).select(*CELL_KEY).distinct()
        eol_table.upsert(
            batch_id,
            end_of_life(capacity_table.read(updated_keys), catalog, threshold),
            clear=updated_keys,
        )

    run_stream(updates, output_folder, write_batch, trigger_interval)
    return eol_table.read()
