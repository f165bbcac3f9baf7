"""Scoring and explainability queries for the deployed tree model."""

from pyspark.sql import DataFrame, SparkSession

from cellwear.models import attribution, trees
from cellwear.operators.splits import build_split_features
from cellwear.plans import tree_scoring
from cellwear.runtime import new_work_folder
from cellwear.schemas import CYCLE_KEY
from cellwear.settings import TreeSettings
from cellwear.sources.tables import load_tables, table_path


def predict_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the predicted RUL for each cycle after warm-up."""
    model, cycles, catalog, _ = _load_model_and_tables(spark, data_dir)
    return tree_scoring.predict_cycles(
        model, cycles, new_work_folder(spark, "predict"), catalog
    )


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation error after each tree, up to the early stopping point."""
    model, cycles, catalog, holdout = _load_model_and_tables(spark, data_dir)
    validation_df = build_split_features(cycles, catalog, holdout, only=["validation"])
    return trees.early_stopping_curve(model, validation_df, TreeSettings.patience)


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SHAP value of each feature for each test cycle."""
    model, cycles, catalog, holdout = _load_model_and_tables(spark, data_dir)
    return tree_scoring.explain_test_cells(
        model, cycles, new_work_folder(spark, "explain"), catalog, holdout
    )


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute SHAP value, separately for the test and validation splits."""
    model, cycles, catalog, holdout = _load_model_and_tables(spark, data_dir)
    features_df = build_split_features(
        cycles, catalog, holdout, only=["test", "validation"]
    )
    return attribution.shap_importance(
        attribution.shap_values(model, features_df, [*CYCLE_KEY, "split"]), by="split"
    )


def tree_residual_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction with a 90% interval derived from the model's test residuals."""
    return tree_scoring.predict_cycle_intervals(
        *_load_model_and_tables(spark, data_dir)
    )


def deployed_tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the deployed model's error metrics, interval coverage and early-warning rate on the holdout cells."""
    return tree_scoring.build_holdout_report(*_load_model_and_tables(spark, data_dir))


def replacement_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the current RUL of in-service cells and flag those that may reach end of life within 20 cycles."""
    return tree_scoring.replacement_watchlist(*_load_model_and_tables(spark, data_dir))


def forecast_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how many in-service cells per series will reach end of life within 20, 50 and 100 cycles."""
    model, cycles, catalog, holdout = _load_model_and_tables(spark, data_dir)
    return tree_scoring.forecast_replacements(
        model, cycles, new_work_folder(spark, "forecast"), catalog, holdout
    )


def _load_model_and_tables(
    spark: SparkSession, data_dir: str
) -> tuple[trees.TreeModel, DataFrame, DataFrame, DataFrame]:
    model = trees.TreeModel.load(spark, table_path(data_dir, "tree_nodes"))
    return model, *load_tables(
        spark, data_dir, "stored_cycles", "cell_series", "holdout_cells"
    )
