"""Helpers for running streaming queries with idempotent ``foreachBatch`` sinks."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cellwear.runtime import get_task_count
from cellwear.sources.batches import KeyedTable

logger = logging.getLogger(__name__)

# State never expires by default, so store it on disk in RocksDB and checkpoint only the changelog.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Evict expired state in the next non-empty batch, so sinks don't receive an empty batch after each one.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def run_stream(
    stream: DataFrame,
    output_folder: str,
    write_batch: Callable[[int, DataFrame], None],
    trigger_interval: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Pass each micro-batch's new and updated rows to ``write_batch``, applying ``prepare`` first if given.

    On restart Spark replays the last micro-batch with the same batch ID, so ``write_batch`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prepared_df = (prepare(batch_df) if prepare else batch_df).persist()
        try:
            # count() materializes the batch exactly once, committing its state even if the sinks skip a replay.
            logger.info("Batch %d: %d rows", batch_id, prepared_df.count())
            write_batch(batch_id, prepared_df)
        finally:
            prepared_df.unpersist()

    spark = stream.sparkSession
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_folder}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _apply_default_options(
        spark,
        STATE_OPTIONS | {"spark.sql.shuffle.partitions": str(get_task_count(spark))},
    ):
        query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    stream: DataFrame,
    output_folder: str,
    table_name: str,
    keys: Sequence[str],
    trigger_interval: str | None = None,
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregate into ``table_name`` and return that table."""
    table = KeyedTable(
        stream.sparkSession, f"{output_folder}/{table_name}", stream.schema, keys
    )
    run_stream(stream, output_folder, table.upsert, trigger_interval)
    return table.read()


@contextmanager
def _apply_default_options(
    spark: SparkSession, options: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply options the user has not set. A query copies the session's options when it starts."""
    unset_options = [name for name in options if spark.conf.get(name, None) is None]
    for name in unset_options:
        spark.conf.set(name, options[name])
    try:
        yield
    finally:
        for name in unset_options:
            spark.conf.unset(name)
