"""Helpers for adding computed columns to a DataFrame without affecting its other columns."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cellwear.runtime import set_default_option

# Process texts in chunks so that per-character arrays fit in the CPU cache. Individual texts are never split.
CHUNK_CHARS = 1 << 17
CHUNK_ROWS = 1 << 12
# Keep text batches small, because the JVM and the Python worker each hold several copies of a batch.
BATCH_BYTES = 1 << 21


def iter_text_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[str]]:
    """Yield chunks of texts in order. Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD."""
    chunk, num_chars = [], 0
    for value in texts.cast(pa.large_binary()):
        chunk.append((value.as_py() or b"").decode(errors="replace"))
        num_chars += len(chunk[-1])
        if num_chars >= CHUNK_CHARS or len(chunk) == CHUNK_ROWS:
            yield chunk
            chunk, num_chars = [], 0
    if chunk:
        yield chunk


def limit_text_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to ``BATCH_BYTES``, unless the user has configured a size."""
    set_default_option(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


def map_texts(
    column: str, func: Callable[[list[str]], Sequence], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It maps a list of texts to one value per text, of SQL type ``return_type``."""
    limit_text_batches(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk), arrow_type) for chunk in iter_text_chunks(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(map_batch, spark_type)(col(column).cast("string"))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Compute ``value`` once per row and add the columns derived from it, replacing any with the same names."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, value).withColumns(derive(col(temp_col))).drop(temp_col)
    )


def document_key() -> Column:
    """Return a key that distinguishes documents even with null or duplicate ids. Sorts by ``doc_id``, nulls last."""
    max_long = lit(2**63 - 1)
    return struct(
        coalesce(col("doc_id").cast("long"), max_long).alias("id"),
        xxhash64("text").alias("digest"),
    )
