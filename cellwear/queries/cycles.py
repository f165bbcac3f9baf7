"""Queries over the raw samples."""

from pyspark.sql import DataFrame, SparkSession

from cellwear.operators import audits, cycles, electrical
from cellwear.operators.ordered import build_cell_histories
from cellwear.schemas import CYCLE_KEY
from cellwear.settings import IngestSettings
from cellwear.sources.tables import load_table, load_tables


def sample_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, min/max and quantiles per series and measurement to detect faulty sensors."""
    return audits.profile_samples(load_table(spark, data_dir, "cell_samples"))


def overlapping_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycle indices that appear in multiple files for the same cell and are merged during ingestion."""
    return audits.overlapping_cycles(load_table(spark, data_dir, "cell_samples"))


def cycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discharge statistics for each cycle, before any cleaning."""
    return cycles.summarise_cycles(load_table(spark, data_dir, "cell_samples"))


def state_of_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's full state of health (SOH) history, with the data quality status of each cycle."""
    health = cycles.with_health(
        cycle_summary(spark, data_dir), load_table(spark, data_dir, "cell_series")
    )
    return health.select(
        *CYCLE_KEY, "discharge_capacity", "nominal_capacity_ah", "status", "soh"
    )


def extract_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SOH and remaining useful life (RUL) of each valid cycle up to end of life."""
    return cycles.extract_cycles(
        *load_tables(spark, data_dir, "cell_samples", "cell_series")
    )


def end_of_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's end-of-life cycle, if reached, and its latest SOH."""
    samples, catalog = load_tables(spark, data_dir, "cell_samples", "cell_series")
    return cycles.end_of_life(
        cycles.summarise_cycles(samples),
        catalog,
        histories=build_cell_histories(samples),
    )


def eol_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cell lifetimes and labelled data volume per series across end-of-life thresholds."""
    return cycles.sweep_thresholds(
        *load_tables(spark, data_dir, "cell_samples", "cell_series")
    )


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-cell counts after each ingestion filter, and whether the cell is accepted."""
    return audits.ingest_report(
        *load_tables(spark, data_dir, "cell_samples", "cell_series")
    )


def series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, cells and end-of-life cells per series after ingestion."""
    samples, catalog = load_tables(spark, data_dir, "cell_samples", "cell_series")
    return audits.series_report(
        cycles.extract_cycles(samples, catalog, IngestSettings())
    )


def charge_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the charging time of each cycle in seconds."""
    return electrical.charge_time(load_table(spark, data_dir, "cell_samples"))


def resistance_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the internal resistance for each cycle from its first change in current."""
    return electrical.resistance_proxy(load_table(spark, data_dir, "cell_samples"))
