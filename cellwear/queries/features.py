"""Queries that build features, sequences and dataset splits from cycles."""

from pyspark.sql import DataFrame, SparkSession

from cellwear.operators import audits, features, sequences, splits
from cellwear.operators.catalog import join_catalog
from cellwear.operators.ordered import build_cell_histories
from cellwear.plans import feature_tables
from cellwear.plans.incremental import IncrementalFeatureTable
from cellwear.runtime import new_work_folder
from cellwear.schemas import CYCLE_KEY
from cellwear.settings import FeatureSettings
from cellwear.sources.tables import load_table, load_tables, table_path

FIRST_DELIVERY_CYCLES = 100


def validate_cycle_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored cell against the constraints required for training and report violations."""
    return audits.validate_cycle_table(load_table(spark, data_dir, "stored_cycles"))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling SOH mean, standard deviation and fade rate, and rolling mean capacity, per stored cycle."""
    features_df = features.with_features(load_table(spark, data_dir, "stored_cycles"))
    return features_df.selectExpr(*CYCLE_KEY, *features.rolling_columns())


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SOH and capacity lagged by 1, 2 and 5 rows for each stored cycle."""
    features_df = features.with_features(
        load_table(spark, data_dir, "stored_cycles"), FeatureSettings(windows=())
    )
    return features_df.selectExpr(*CYCLE_KEY, *features.lag_columns())


def cumulative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative discharge capacity and normalised position in the cell's history for each stored cycle."""
    features_df = features.with_features(
        load_table(spark, data_dir, "stored_cycles"),
        FeatureSettings(windows=(), lags=()),
    )
    return features_df.selectExpr(*CYCLE_KEY, *features.CUMULATIVE_COLUMNS)


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table, with all features for labelled cycles after warm-up."""
    catalog = load_table(spark, data_dir, "cell_series")
    work_dir = new_work_folder(spark, "features")
    return feature_tables.build_features(
        spark, table_path(data_dir, "stored_cycles"), work_dir, catalog
    )


def feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cycles per series that the feature build retains or drops as unlabelled or warm-up."""
    return features.feature_report(
        *load_tables(spark, data_dir, "stored_cycles", "cell_series")
    )


def read_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the primary and external training tables separately and return their union."""
    cycles, catalog = load_tables(spark, data_dir, "stored_cycles", "cell_series")
    return feature_tables.build_feature_sets(
        cycles, new_work_folder(spark, "feature-sets"), catalog
    )


def upsert_cycle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table by loading the first 100 cycles of each cell and then upserting the rest."""
    cycles, catalog = load_tables(spark, data_dir, "stored_cycles", "cell_series")
    feature_table = IncrementalFeatureTable(
        new_work_folder(spark, "feature-deliveries"), catalog
    )
    feature_table.apply(1, cycles.filter(f"cycle_index <= {FIRST_DELIVERY_CYCLES}"))
    feature_table.apply(2, cycles.filter(f"cycle_index > {FIRST_DELIVERY_CYCLES}"))
    return feature_table.read()


def full_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a single table of statistical and physical features built directly from the samples."""
    samples, catalog = load_tables(spark, data_dir, "cell_samples", "cell_series")
    return feature_tables.build_full_features(
        samples, new_work_folder(spark, "full-features"), catalog
    )


def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding windows of 30 training rows per cell, each labelled with the RUL of its last row."""
    cycles, catalog = load_tables(spark, data_dir, "stored_cycles", "cell_series")
    histories = build_cell_histories(cycles)
    training_df = features.select_training_cycles(
        join_catalog(cycles, catalog), histories=histories
    )
    return sequences.sliding_sequences(training_df, histories=histories).select(
        *CYCLE_KEY, "first_cycle_index", "rul", "sequence"
    )


def latest_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 30 cycles of each cell as the input sequence for its current prediction."""
    return sequences.latest_sequence(load_table(spark, data_dir, "stored_cycles"))


def temporal_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training rows into five folds in which each cell's training cycles precede its validation cycles."""
    cycles, catalog = load_tables(spark, data_dir, "stored_cycles", "cell_series")
    histories = build_cell_histories(cycles)
    training_df = features.select_training_cycles(
        join_catalog(cycles, catalog), histories=histories
    ).select(*CYCLE_KEY)
    return splits.temporal_folds(training_df, histories=histories)


def split_named_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset and split of each stored cycle, based on the list of holdout cell IDs."""
    split_df = splits.split_named_cells(
        *load_tables(spark, data_dir, "stored_cycles", "cell_series", "holdout_cells")
    )
    return split_df.select(*CYCLE_KEY, "dataset", "split")


def split_random_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 train/test split of the primary cells."""
    cycles, catalog = load_tables(spark, data_dir, "stored_cycles", "cell_series")
    return splits.split_random_cells(
        join_catalog(cycles, catalog.filter("dataset = 'primary'"))
    )
