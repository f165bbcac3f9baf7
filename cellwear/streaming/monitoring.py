"""Streaming job that monitors model accuracy from the prediction log."""

from pyspark.sql import DataFrame

from cellwear.functions.expressions import aliased_columns, utc_date
from cellwear.functions.metrics import coverage, mae, rmse
from cellwear.operators.evaluation import EVALUATION_KEYS, filter_finite_predictions
from cellwear.operators.repeats import once_per_key
from cellwear.settings import StreamSettings
from cellwear.streaming.runner import upsert_stream


def follow_daily_errors(
    predictions: DataFrame,
    output_folder: str,
    trigger_interval: str | None = None,
    limits: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Deduplicate predictions and upsert metrics per model, evaluation set and UTC day into ``daily_errors``."""
    daily_metrics = (
        once_per_key(
            filter_finite_predictions(predictions),
            "prediction_id",
            limits.remember_ids_for,
        )
        .groupBy(*EVALUATION_KEYS, *aliased_columns(log_day=utc_date("logged_at")))
        .agg(
            *aliased_columns(
                n_predictions="count(*)", rmse=rmse(), mae=mae(), coverage=coverage()
            )
        )
    )
    return upsert_stream(
        daily_metrics,
        output_folder,
        "daily_errors",
        [*EVALUATION_KEYS, "log_day"],
        trigger_interval,
    )
