"""A tiled self-join on bucket keys that splits skewed buckets across tasks and never materialises pairs as rows.

A bucket of up to about ``block_rows`` rows is one tile. Larger buckets are hashed into blocks of about that size.
Each block and each pair of blocks forms a tile, so every pair of rows in a bucket is compared in exactly one tile.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from cellwear.runtime import broadcast_if_small, get_task_count

# Number of rows sampled per full block to estimate bucket sizes.
PROBES_PER_BLOCK = 64


def with_tiles(
    df: DataFrame, keys: Sequence[str], id_col: str, block_rows: int
) -> DataFrame:
    """Replicate each row to its tiles, adding ``tile`` and ``side``. ``id_col`` must be unique within a bucket.

    Side 0 marks a single-block tile, whose rows are compared with each other. Otherwise, compare side -1 with side 1.
    Any number of blocks covers every pair, so bucket sizes are estimated to avoid shuffling all keys to count them.
    """
    sample_interval = max(block_rows // PROBES_PER_BLOCK, 1)
    sample_df = df.filter(pmod(xxhash64(id_col, *keys), lit(sample_interval)) == 0)
    block_counts_df = sample_df.groupBy(*keys).agg(
        ceil(count("*") * sample_interval / block_rows).alias("blocks")
    )
    large_buckets_df = broadcast_if_small(block_counts_df.filter("blocks > 1"))
    num_blocks = coalesce("blocks", lit(1))
    row_block = pmod(xxhash64(id_col), num_blocks)
    other_block = col("other")
    return (
        df.join(large_buckets_df, list(keys), "left")
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn(
            "tile",
            least(row_block, other_block) * num_blocks
            + greatest(row_block, other_block),
        )
        .withColumn("side", signum(row_block - other_block).cast("byte"))
        .select(*df.columns, "tile", "side")
    )


def repartition_by_tile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort so that each tile's rows are contiguous, as ``rebatch_by_group`` requires."""
    return df.repartition(
        get_task_count(df.sparkSession), *keys, "tile"
    ).sortWithinPartitions(*keys, "tile")


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], batch_size: int = 50_000
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of about ``batch_size`` rows with their group bounds, never splitting a group.

    The input must be sorted by ``keys``, which must be integer columns.
    """
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= batch_size:
            combined = pa.concat_batches(buffer)
            bounds = _find_group_bounds(combined, keys)[:-1]
            if bounds[-1]:
                yield combined.slice(0, bounds[-1]), bounds
            buffer, row_count = [combined.slice(bounds[-1])], 0
    if any(batch.num_rows for batch in buffer):
        combined = pa.concat_batches(buffer)
        yield combined, _find_group_bounds(combined, keys)


def _find_group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [batch.num_rows]])
