"""Ingest workbooks or samples into the labelled cycle table.

The jobs write ``cycles``, ``samples`` and ``rejected_files``, each partitioned by series, and
``ingest_report.json`` under the output folder.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from cellwear.operators.audits import series_report
from cellwear.operators.catalog import MAX_SERIES, resolve_series, filter_by_series
from cellwear.operators.cycles import (
    extract_cycles,
    label_cycles,
    merge_partial_aggregates,
    compute_partial_aggregates,
)
from cellwear.runtime import checkpoint, collect_bounded
from cellwear.settings import Settings
from cellwear.sources import storage, workbooks
from cellwear.sources.tables import replace_series

logger = logging.getLogger(__name__)


def cycles_folder(output_folder: str) -> str:
    """Return the path of the cycle table under ``output_folder``."""
    return f"{output_folder}/cycles"


def ingest_workbooks(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    catalog: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Ingest a directory tree of workbooks as labelled cycles and return the stored rows of the configured series.

    Rejected files are recorded and skipped. A series with no input folder or no accepted cells keeps its
    existing rows.
    """
    series = resolve_series(catalog, settings.series)
    decoded_df = _read_and_decode_workbooks(spark, input_folder, series, settings)
    # Decoding is the expensive step, so checkpoint its output, aggregated per file and cycle first.
    partial_aggregates = checkpoint(
        compute_partial_aggregates(decoded_df, by=["file_name", "status"])
    )
    _record_rejections(partial_aggregates, output_folder, series)
    return _store_cycles(
        label_cycles(
            merge_partial_aggregates(partial_aggregates), catalog, settings.ingest
        ),
        output_folder,
        series,
    )


def ingest_samples(
    samples: DataFrame,
    output_folder: str,
    catalog: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Ingest a DataFrame of samples as labelled cycles, as ``ingest_workbooks`` does for workbooks."""
    series = resolve_series(catalog, settings.series)
    cycles = extract_cycles(filter_by_series(samples, series), catalog, settings.ingest)
    return _store_cycles(cycles, output_folder, series)


def store_samples(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    catalog: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Decode the workbooks and write the sample table, so that curve jobs do not have to decode them again."""
    series = resolve_series(catalog, settings.series)
    samples = workbooks.select_samples(
        _read_and_decode_workbooks(spark, input_folder, series, settings)
    )
    return filter_by_series(replace_series(samples, f"{output_folder}/samples"), series)


def check_workbooks(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    catalog: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return each workbook's data sheet or rejection reason, and record the rejected files."""
    series = resolve_series(catalog, settings.series)
    outcomes = checkpoint(
        workbooks.select_outcomes(
            _read_and_decode_workbooks(spark, input_folder, series, settings)
        )
    )
    _record_rejections(outcomes, output_folder, series)
    return outcomes


def _read_and_decode_workbooks(
    spark: SparkSession, input_folder: str, series: list[str], settings: Settings
) -> DataFrame:
    files = workbooks.read_workbooks(spark, input_folder, series)
    return workbooks.decode_workbooks(files, settings.ingest.first_sheet)


def _record_rejections(
    outcomes: DataFrame, output_folder: str, series: list[str]
) -> None:
    rejections = workbooks.select_rejections(outcomes).hint("rebalance", "series")
    replace_series(rejections, f"{output_folder}/rejected_files", processed=series)


def _store_cycles(
    cycles: DataFrame, output_folder: str, series: list[str]
) -> DataFrame:
    observation = Observation()
    observed_df = cycles.observe(observation, expr("collect_set(series) AS series"))
    stored_df = replace_series(observed_df, cycles_folder(output_folder))
    written_df = filter_by_series(stored_df, list(observation.get["series"]))
    report_rows = collect_bounded(
        series_report(written_df), MAX_SERIES, "the ingest report"
    ).to_pylist()
    counts_by_series = {row.pop("series"): row for row in report_rows}
    for name, counts in counts_by_series.items():
        logger.info(
            "Series %s: wrote %d rows of %d cells",
            name,
            counts["n_rows"],
            counts["n_cells"],
        )
    unchanged_series = [name for name in series if name not in counts_by_series]
    if unchanged_series:
        logger.info(
            "No accepted cell, stored rows left as they were: %s",
            ", ".join(unchanged_series),
        )
    report = {"written": counts_by_series, "untouched": unchanged_series}
    storage.write_json(
        cycles.sparkSession, f"{output_folder}/ingest_report.json", report
    )
    return filter_by_series(stored_df, series)
