"""Queries that evaluate models using logged predictions and stored dropout passes."""

from pyspark.sql import DataFrame, SparkSession

from cellwear.operators import evaluation, intervals
from cellwear.plans.reporting import report_on_log
from cellwear.runtime import new_work_folder
from cellwear.sources.tables import load_table

BASELINE_VERSION = "trees-v1"


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return error metrics, interval coverage and early-warning rate per model and evaluation set."""
    return report_on_log(
        load_table(spark, data_dir, "prediction_log"),
        new_work_folder(spark, "evaluation"),
    )


def cell_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and MAPE per model and cell to identify poorly predicted cells."""
    prediction_log = load_table(spark, data_dir, "prediction_log")
    return evaluation.compute_error_metrics(
        prediction_log, [*evaluation.EVALUATION_KEYS, "cell_id"]
    )


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical coverage of logged intervals per model, evaluation set and confidence level."""
    return evaluation.interval_coverage(load_table(spark, data_dir, "prediction_log"))


def early_warning_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first alarm per model and cell, and check whether it gave enough lead time."""
    return evaluation.early_warning_leads(load_table(spark, data_dir, "prediction_log"))


def generalization_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model's error on external cells is within tolerance of its test error."""
    return evaluation.generalization_check(
        load_table(spark, data_dir, "prediction_log")
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model to deploy, keeping the tree baseline unless another clearly outperforms it on the test set."""
    return evaluation.compare_models(
        load_table(spark, data_dir, "prediction_log"), BASELINE_VERSION
    )


def early_life_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's errors separately for early-life and later cycles."""
    return evaluation.early_life_errors(load_table(spark, data_dir, "prediction_log"))


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail quantiles of each model's absolute error."""
    return evaluation.compute_error_quantiles(
        load_table(spark, data_dir, "prediction_log")
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point estimate, standard deviation and 90% interval for each stored set of dropout passes."""
    return intervals.summarise_draws(
        load_table(spark, data_dir, "dropout_draws").select("draw_set_id", "draws")
    )


def calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare empirical and nominal coverage of dropout intervals per model and confidence level."""
    return intervals.evaluate_calibration(load_table(spark, data_dir, "dropout_draws"))


def pass_count_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how predictions and interval bounds converge as the number of dropout passes increases."""
    return intervals.pass_count_convergence(
        load_table(spark, data_dir, "dropout_draws")
    )
