"""Utilities for Spark sessions, shared working storage and parallelism."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which whole-stage codegen can produce with many feature columns.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Incremental loads and micro-batches rerun more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
SPLITS_PER_CORE = 3
MAX_BROADCAST_ROWS = 200_000


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the jobs. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("cellwear").config(
        map=SESSION_DEFAULTS | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_default_option(spark: SparkSession, key: str, value: str) -> None:
    """Set a session option unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="cellwear-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/cellwear/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows. Assumes narrow rows."""
    df = checkpoint(df)
    return df.hint("broadcast") if df.count() <= MAX_BROADCAST_ROWS else df


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a CPU-bound stage: the larger of default parallelism and configured shuffle partitions."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits per core to balance expensive work. Large scans are not shuffled."""
    spark = df.sparkSession
    has_few_splits = (
        df.rdd.getNumPartitions()
        < SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return df.repartition(get_task_count(spark)) if has_few_splits else df


def create_job_pool(spark: SparkSession, max_workers: int) -> ThreadPoolExecutor:
    """Create a thread pool for concurrent Spark jobs that inherits the caller's job group and scheduler pool."""
    return ThreadPoolExecutor(
        max_workers, initializer=inheritable_thread_target(spark)(lambda: None)
    )


@contextmanager
def jobs_named(spark: SparkSession, name: str) -> Iterator[None]:
    """Set the call site shown in the event log for this thread's jobs, avoiding a stack walk for each small job."""
    sc = spark.sparkContext
    previous_properties = {
        key: sc.getLocalProperty(key) for key in ("callSite.short", "callSite.long")
    }
    for key in previous_properties:
        sc.setLocalProperty(key, name)
    try:
        yield
    finally:
        for key, value in previous_properties.items():
            sc.setLocalProperty(key, value)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small DataFrame, such as a model, as an Arrow table. Raise ValueError if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"{description} has more than {max_rows} rows")
    return table
