"""Queries that ingest workbooks and maintain the stored cycle table."""

from pyspark.sql import DataFrame, SparkSession

from cellwear.operators.audits import number_files
from cellwear.operators.catalog import resolve_series
from cellwear.plans import feature_tables, ingestion
from cellwear.plans.incremental import IncrementalCycleTable, iter_quarterly_batches
from cellwear.runtime import new_work_folder
from cellwear.sources.tables import load_table, replace_series, table_path
from cellwear.sources.workbooks import list_workbooks


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cell's workbooks with their file sizes, numbered by load order and by age."""
    series = resolve_series(load_table(spark, data_dir, "cell_series"))
    return number_files(
        list_workbooks(spark, table_path(data_dir, "workbooks"), series)
    )


def skip_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each workbook and report the sheet containing its samples or the rejection reason."""
    catalog = load_table(spark, data_dir, "cell_series")
    return ingestion.check_workbooks(
        spark,
        table_path(data_dir, "workbooks"),
        new_work_folder(spark, "check"),
        catalog,
    )


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a single typed table of the samples from all readable workbooks."""
    catalog = load_table(spark, data_dir, "cell_series")
    return ingestion.store_samples(
        spark,
        table_path(data_dir, "workbooks"),
        new_work_folder(spark, "scan"),
        catalog,
    )


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the labelled cycle table built from the workbooks."""
    catalog = load_table(spark, data_dir, "cell_series")
    return ingestion.ingest_workbooks(
        spark,
        table_path(data_dir, "workbooks"),
        new_work_folder(spark, "ingest"),
        catalog,
    )


def workbooks_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the workbooks into a stored cycle table, then write and return the training table built from it."""
    catalog = load_table(spark, data_dir, "cell_series")
    work_dir = new_work_folder(spark, "prepare")
    return feature_tables.workbooks_to_features(
        spark, table_path(data_dir, "workbooks"), work_dir, catalog
    )


def overwrite_series_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the samples into a copy of the stored cycle table, fully overwriting each affected series."""
    work_dir = new_work_folder(spark, "reingest")
    replace_series(
        load_table(spark, data_dir, "stored_cycles"), ingestion.cycles_folder(work_dir)
    )
    samples = load_table(spark, data_dir, "cell_samples")
    return ingestion.ingest_samples(
        samples, work_dir, load_table(spark, data_dir, "cell_series")
    )


def upsert_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled cycle table incrementally, upserting one batch of samples per delivery quarter."""
    cycle_table = IncrementalCycleTable(
        new_work_folder(spark, "deliveries"), load_table(spark, data_dir, "cell_series")
    )
    for quarter, samples in iter_quarterly_batches(
        load_table(spark, data_dir, "cell_samples")
    ):
        cycle_table.apply(quarter, samples)
    return cycle_table.read()
