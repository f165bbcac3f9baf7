"""Streaming inference for prediction requests. The model is loaded once, before the stream starts."""

from pyspark.sql import DataFrame

from cellwear.functions.expressions import last_elements, aliased_columns
from cellwear.models.serving import (
    RESPONSES,
    answer_requests,
    load_serving_model,
    request_sequence,
)
from cellwear.operators.requests import distinct_requests, validate_requests
from cellwear.schemas import PREDICT_REQUESTS, STRING, build_schema
from cellwear.settings import Settings, StreamSettings
from cellwear.sources.batches import CompactedTable
from cellwear.streaming.runner import upsert_stream, run_stream

REJECTED_REQUESTS_SCHEMA = build_schema(PREDICT_REQUESTS, reasons=STRING)


def follow_requests(
    requests: DataFrame,
    model_location: str,
    output_folder: str,
    settings: Settings = Settings(),
    trigger_interval: str | None = None,
) -> DataFrame:
    """Append each request exactly once to ``responses`` or ``rejected_requests`` and return their union.

    Older batches in both tables are compacted while the stream runs.
    """
    spark = requests.sparkSession
    fan_in = settings.streams.merge_batches
    model = load_serving_model(
        spark, model_location, calibrated=settings.intervals.calibrated
    )
    responses_table = CompactedTable(
        spark, f"{output_folder}/responses", RESPONSES, fan_in
    )
    rejected_table = CompactedTable(
        spark, f"{output_folder}/rejected_requests", REJECTED_REQUESTS_SCHEMA, fan_in
    )

    def write_batch(batch_id: int, validated_df: DataFrame) -> None:
        rejected_table.append(
            batch_id,
            validated_df.filter("NOT accepted").select(*REJECTED_REQUESTS_SCHEMA.names),
        )
        responses_table.append(
            batch_id,
            answer_requests(validated_df.filter("accepted"), model, settings.intervals),
        )

    deduped_df = distinct_requests(requests, settings.streams.remember_ids_for)
    run_stream(
        validate_requests(deduped_df, settings.intervals.confidence),
        output_folder,
        write_batch,
        trigger_interval,
    )
    responses = responses_table.read().selectExpr("*", "'' AS reasons")
    return (
        rejected_table.read()
        .select("request_id", "reasons")
        .unionByName(responses, allowMissingColumns=True)
    )


def follow_latest_estimates(
    requests: DataFrame,
    model_location: str,
    output_folder: str,
    trigger_interval: str | None = None,
    limits: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Upsert each cell's request count and the estimate for its latest request into ``latest_estimates``.

    Only the latest request of each updated cell is scored. A late-arriving older request never overwrites it.
    """
    model = load_serving_model(requests.sparkSession, model_location)
    # Request IDs are unique, so the struct comparison never reaches the cycles field.
    latest_expr = f"max(struct(received_at, request_id, {last_elements('cycles', model.sequence_length)} AS cycles))"
    estimates = (
        validate_requests(distinct_requests(requests, limits.remember_ids_for))
        .filter("accepted")
        .groupBy("cell_id")
        .agg(*aliased_columns(n_requests="count(*)", newest=latest_expr))
        .select(
            "cell_id",
            "n_requests",
            "newest.request_id",
            "newest.received_at",
            "newest.cycles",
        )
        .withColumn("rul_cycles", model.estimate(request_sequence(model)))
        .drop("cycles")
    )
    return upsert_stream(
        estimates, output_folder, "latest_estimates", ["cell_id"], trigger_interval
    )
