"""Queries that validate prediction requests and score them with the deployed network."""

from pyspark.sql import DataFrame, SparkSession

from cellwear.models.serving import RESPONSES
from cellwear.operators.cycles import extract_cycles
from cellwear.operators.request_fields import request_fields
from cellwear.plans import backtest, request_scoring
from cellwear.runtime import new_work_folder
from cellwear.settings import IntervalSettings, Settings
from cellwear.sources.tables import load_table, load_tables, table_path


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the request schema and report all validation errors."""
    requests = load_table(spark, data_dir, "predict_requests")
    validation_df = request_scoring.check_requests(
        requests, new_work_folder(spark, "validate")
    )
    return validation_df.select(
        "request_id", "accepted", "reasons", "cell_id", "n_cycles", "confidence_level"
    )


def score_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point estimate of RUL for each valid request."""
    requests = load_table(spark, data_dir, "predict_requests")
    return request_scoring.score_without_dropout(
        requests, table_path(data_dir, "network_weights")
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a prediction with a Monte Carlo dropout interval for each valid request."""
    requests = load_table(spark, data_dir, "predict_requests")
    work_dir = new_work_folder(spark, "score")
    responses = request_scoring.score_requests(
        requests, table_path(data_dir, "network_weights"), work_dir
    )
    return responses.select(*RESPONSES.names)


def derive_request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the nine request fields and the label for each cycle from the samples."""
    samples, catalog = load_tables(spark, data_dir, "cell_samples", "cell_series")
    return request_fields(extract_cycles(samples, catalog), samples)


def score_cells_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's prediction and interval for each cell in the samples that has not reached end of life."""
    samples, catalog = load_tables(spark, data_dir, "cell_samples", "cell_series")
    responses = request_scoring.score_cells_in_service(
        samples, table_path(data_dir, "network_weights"), catalog
    )
    return responses.drop("extrapolated")


def backtest_deployed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the deployed tree model and network against the actual RUL at each cycle of end-of-life cells."""
    samples, catalog = load_tables(spark, data_dir, "cell_samples", "cell_series")
    trees_path = table_path(data_dir, "tree_nodes")
    network_path = table_path(data_dir, "network_weights")
    predictions = backtest.backtest_models(
        samples, trees_path, network_path, new_work_folder(spark, "backtest"), catalog
    )
    return predictions.drop("trees_version", "network_version")


def serve_calibrated_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request with an interval at its requested confidence level, calibrated on end-of-life cells."""
    samples, catalog, requests = load_tables(
        spark, data_dir, "cell_samples", "cell_series", "predict_requests"
    )
    work_dir = new_work_folder(spark, "calibrated")
    settings = Settings(intervals=IntervalSettings(calibrated=True))
    model = backtest.calibrate_deployed_network(
        samples, table_path(data_dir, "network_weights"), work_dir, catalog
    )
    interval_columns = (
        "rul_cycles",
        "rul_std",
        "spread_factor",
        "lower_bound",
        "upper_bound",
        "confidence_level",
    )
    responses = request_scoring.score_requests(requests, model, work_dir, settings)
    return responses.select(
        "request_id", "cell_id", *interval_columns, "model_version", "n_scores"
    )
