"""Queries on series-level degradation and model applicability."""

from pyspark.sql import DataFrame, SparkSession

from cellwear.operators import fleet
from cellwear.operators.features import model_input_columns
from cellwear.operators.splits import build_split_features
from cellwear.schemas import CYCLE_KEY
from cellwear.sources.tables import load_table, load_tables


def applicability_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cycles the models do not support: out-of-range temperature, early life or a different chemistry."""
    flagged_df = fleet.with_applicability(
        *load_tables(spark, data_dir, "stored_cycles", "cell_series")
    )
    return flagged_df.select(
        *CYCLE_KEY, "too_cold", "too_hot", "early_life", "other_chemistry", "in_range"
    )


def cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' survival curve over cycle count as a measure of warranty risk."""
    return fleet.cohort_survival(load_table(spark, data_dir, "stored_cycles"))


def fade_outlier_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's fade rate and flag fast and slow outliers within its series."""
    return fleet.fade_outlier_cells(load_table(spark, data_dir, "stored_cycles"))


def soh_percentile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SOH percentile bands by series and cell age."""
    return fleet.compute_soh_percentile_bands(
        load_table(spark, data_dir, "stored_cycles")
    )


def feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each input feature's distribution shift from the training cells to the test and external cells."""
    features = build_split_features(
        *load_tables(spark, data_dir, "stored_cycles", "cell_series", "holdout_cells")
    )
    return fleet.compute_feature_shift(features, model_input_columns())
