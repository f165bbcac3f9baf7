"""Streaming queries that process all available input and return their output table."""

from pyspark.sql import DataFrame, SparkSession

from cellwear.runtime import new_work_folder
from cellwear.sources.tables import load_stream, load_table, table_path
from cellwear.streaming.cycles import (
    follow_cycle_summary,
    run_end_of_life_stream,
    run_workbook_stream,
)
from cellwear.streaming.features import follow_latest_features
from cellwear.streaming.monitoring import follow_daily_errors
from cellwear.streaming.requests import follow_latest_estimates, follow_requests


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the labelled cycle table as workbooks arrive."""
    files = load_stream(spark, data_dir, "workbooks")
    return run_workbook_stream(
        files,
        new_work_folder(spark, "workbook-stream"),
        load_table(spark, data_dir, "cell_series"),
    )


def stream_cycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update per-cycle discharge statistics as samples arrive."""
    return follow_cycle_summary(
        load_stream(spark, data_dir, "cell_samples"),
        new_work_folder(spark, "summary-stream"),
    )


def stream_end_of_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each cell's latest SOH and end-of-life alarm, correcting them for late-arriving samples."""
    samples = load_stream(spark, data_dir, "cell_samples")
    return run_end_of_life_stream(
        samples,
        new_work_folder(spark, "alarm-stream"),
        load_table(spark, data_dir, "cell_series"),
    )


def stream_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each cell's latest feature vector for scoring as cycles arrive."""
    return follow_latest_features(
        load_stream(spark, data_dir, "stored_cycles"),
        new_work_folder(spark, "feature-stream"),
    )


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each request once on arrival, producing a response or rejection reasons."""
    requests = load_stream(spark, data_dir, "predict_requests")
    return follow_requests(
        requests,
        table_path(data_dir, "network_weights"),
        new_work_folder(spark, "request-stream"),
    )


def stream_latest_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one prediction per cell, based on its latest valid request."""
    requests = load_stream(spark, data_dir, "predict_requests")
    work_dir = new_work_folder(spark, "estimate-stream")
    return follow_latest_estimates(
        requests, table_path(data_dir, "network_weights"), work_dir
    )


def stream_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's daily error metrics and interval coverage as predictions are logged."""
    return follow_daily_errors(
        load_stream(spark, data_dir, "prediction_log"),
        new_work_folder(spark, "error-stream"),
    )
