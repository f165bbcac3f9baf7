"""Near-duplicate detection with SimHash (Charikar 2002), using Golay-code fuzzy keys to generate candidates.

Only fingerprints are shuffled. They are deduplicated first, so a group of exact duplicates costs one row. Large
buckets are split into tiles, and each tile returns a spanning forest of its verified edges instead of all pairs.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number

from cellwear.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    union_pairs,
    build_star_edges,
)
from cellwear.llm.frames import document_key, map_texts, temp_column_name
from cellwear.llm.golay import MAX_DISTANCE, fuzzy_keys
from cellwear.llm.sieve import split_by_bloom_filter
from cellwear.llm.tiles import repartition_by_tile, rebatch_by_group, with_tiles
from cellwear.runtime import checkpoint, get_task_count

_SHINGLES_PER_BATCH = (1 << 16) - 1


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprints match up to Hamming distance ``max_distance``. ``block_rows`` affects task size, not results."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    block_rows: int = 1024

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance <= MAX_DISTANCE:
            raise ValueError(
                f"shingle_words must be positive and max_distance between 0 and {MAX_DISTANCE}"
            )


def find_near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``, the smallest id in its component.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle is treated as one
    shingle, and long texts are never truncated or sampled.
    Null, empty and blank texts have fingerprint zero and are matched like any other. Tied bits are 0. Duplicate rows
    are preserved. Rows with a null id are matched but never supply the ``component_id``, so it is null only when
    every id in the component is null. Other columns are ignored, and empty input gives empty output.
    """
    hashed_df = checkpoint(_fingerprint_documents(documents, settings))
    clusters_df = _cluster_fingerprints(hashed_df, settings)
    # With both join sides checkpointed, adaptive query execution can split the skewed partition of a huge component.
    min_ids_df = checkpoint(
        clusters_df.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    members_df = hashed_df.join(
        clusters_df.select("fingerprint", "root").join(min_ids_df, "root"),
        "fingerprint",
    )
    return members_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, with all its columns.

    Groups are defined as in ``find_near_duplicate_groups``. Texts in singleton groups are not shuffled.
    """
    key_col = temp_column_name()
    row_num_col = temp_column_name()
    hashed_df = checkpoint(_fingerprint_documents(documents, settings))
    canonical_df = (
        _cluster_fingerprints(hashed_df, settings)
        .groupBy("root")
        .agg(F.min("document").alias(key_col))
        .select(key_col)
    )
    canonical_df = checkpoint(canonical_df)
    duplicates_df = checkpoint(
        hashed_df.select(col("document").alias(key_col)).exceptAll(canonical_df)
    )
    candidates_df, unique_df = split_by_bloom_filter(
        documents.withColumn(key_col, document_key()), duplicates_df, [key_col]
    )
    matched_df = candidates_df.join(canonical_df, key_col, "left_semi")
    ranked_df = matched_df.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return (
        ranked_df.filter(col(row_num_col) == 1)
        .drop(key_col, row_num_col)
        .union(unique_df.drop(key_col))
    )


def compute_simhash(text: str, settings: SimHashSettings) -> int:
    """Return the SimHash as a signed integer. A bit is 1 if it is set in over half of the shingles' XXH64 hashes."""
    words = text.encode().lower().split()
    shingle_size = min(settings.shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(shingle_size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed))
    num_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, num_shingles, _SHINGLES_PER_BATCH):
        hash_bytes = np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64).view(
            np.uint8
        )
        bit_counts += (
            np.unpackbits(hash_bytes).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def _fingerprint_documents(
    documents: DataFrame, settings: SimHashSettings
) -> DataFrame:
    simhash = map_texts(
        "text",
        lambda texts: [compute_simhash(text, settings) for text in texts],
        "long",
    )
    return documents.select(
        "doc_id", document_key().alias("document"), simhash.alias("fingerprint")
    )


def _cluster_fingerprints(hashed_df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each distinct fingerprint with its smallest id and ``document`` key, and its component's ``root``."""
    distinct_df = hashed_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.min("document").alias("document")
    )
    distinct_df = checkpoint(
        distinct_df.repartition(get_task_count(hashed_df.sparkSession))
    )

    keyed_df = distinct_df.select("fingerprint").mapInArrow(
        partial(_keys, max_distance=settings.max_distance), "key long, fingerprint long"
    )
    tiles_df = repartition_by_tile(
        with_tiles(keyed_df, ["key"], "fingerprint", settings.block_rows).drop("side"),
        ["key"],
    )
    roots_df = connected_components(
        tiles_df.mapInArrow(
            partial(_verify_candidates, max_distance=settings.max_distance), EDGE_SCHEMA
        )
    )

    clusters_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return checkpoint(clusters_df.withColumn("root", coalesce("root", "fingerprint")))


def _keys(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_indices, keys = fuzzy_keys(fingerprints, max_distance)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_indices]})


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check the Hamming distance of every pair within a tile, vectorised across all tiles in a batch."""
    for batch, bounds in rebatch_by_group(batches, ["key", "tile"]):
        tile_sizes = np.diff(bounds)
        fingerprints = batch["fingerprint"].to_numpy()[
            np.repeat(tile_sizes > 1, tile_sizes)
        ]
        tile_sizes = tile_sizes[tile_sizes > 1]
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        bits = fingerprints.view(np.uint64)
        row_indices = np.arange(len(fingerprints))
        tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
        for offset in range(1, tile_sizes.max(initial=0)):
            row_indices = row_indices[row_indices + offset < tile_ends[row_indices]]
            matches = row_indices[
                np.bitwise_count(bits[row_indices] ^ bits[row_indices + offset])
                <= max_distance
            ]
            roots = union_pairs(
                roots, node_indices[matches], node_indices[matches + offset]
            )
        yield build_star_edges(nodes, roots)
