"""Find near-duplicate embeddings using random-rotation binary quantization.

1. Deduplicate identical vectors and compute the binary codes and correction factors of each.
2. Bucket the vectors of each label by LSH bands of code bits. Band width and count grow with the label's size, to
   keep both the bucket size and the collision probability of a pair at the threshold stable.
3. Within each bucket, prune nearly all pairs from the codes alone, using the estimated cosine similarity and its
   confidence bound.
4. Join full vectors back only for rows that still have a candidate pair. Verify each pair exactly, in the first band
   where it collides. Tasks emit only link counts and a spanning forest. Oversized buckets are split into tiles.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    count,
    expr,
    greatest,
    lit,
    log2,
    size,
    struct,
)

from cellwear.functions.arrays import to_matrix
from cellwear.llm.binary_codes import Quantizer, band_keys, bands_needed
from cellwear.llm.components import connected_components, union_pairs
from cellwear.llm.tiles import repartition_by_tile, rebatch_by_group, with_tiles
from cellwear.runtime import broadcast_if_small, checkpoint

_BUCKET_KEYS = ("cohort", "band", "bucket")
_QUANTIZED_TYPE = pa.struct(
    {"digest": pa.binary(), "code": pa.binary(), "factors": pa.list_(pa.float32())}
)


@dataclass(frozen=True)
class EmbeddingSettings:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    ``miss_rate`` is the probability that a pair exactly at the threshold shares no bucket; closer pairs are missed
    far less often. A pair is verified exactly unless its estimate is ``standard_errors`` below the threshold.
    ``bucket_rows`` is the target bucket size, and buckets larger than ``block_rows`` are split across tasks.
    """

    threshold: float = 0.93
    miss_rate: float = 0.001
    standard_errors: float = 5.0
    bucket_rows: int = 512
    block_rows: int = 1024
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("need 0 < threshold <= 1 and 0 < miss_rate < 1")


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the component's smallest id) and a ``kept`` flag for each ``vec_id``.

    Only vectors with the same dimension and ``label`` are compared, using double-precision cosine similarity. A row
    has no links if its id, label or vector is null, or if the vector is empty, zero, or has a null or non-finite
    element. Identical vectors are linked. Rows are deduplicated by id, keeping the one that sorts last. Other columns
    are ignored, and empty input gives an empty result.
    """

    @arrow_udf("digest binary, code binary, factors array<float>")
    def encode(column: pa.Array) -> pa.Array:
        return _encode(column, settings.seed)

    vectors = embeddings.groupBy("vec_id").agg(
        F.max(struct("label", "embedding")).alias("row")
    )
    codes = vectors.select(
        "vec_id",
        "row.label",
        size("row.embedding").alias("length"),
        encode("row.embedding"),
    )
    codes = checkpoint(
        codes.toDF("vec_id", "label", "length", "coded").select(
            "vec_id", "label", "length", "coded.*"
        )
    )
    deduplicated = checkpoint(
        codes.dropna(subset=["vec_id", "label", "digest"])
        .groupBy("label", "length", "digest")
        .agg(
            *map(
                expr,
                [
                    "min(vec_id) node",
                    "count(*) copies",
                    "min(code) code",
                    "min(factors) factors",
                ],
            )
        )
    )

    tiled = with_tiles(
        _assign_buckets(deduplicated, settings),
        _BUCKET_KEYS,
        "node",
        settings.block_rows,
    )
    candidates = repartition_by_tile(tiled, _BUCKET_KEYS).mapInArrow(
        partial(_filter_candidates, settings=settings), tiled.schema
    )
    candidates = candidates.join(
        vectors.selectExpr("vec_id AS node", "row.embedding"), "node"
    )
    verify = partial(_verify_candidates, settings=settings)
    edges = checkpoint(
        repartition_by_tile(candidates, _BUCKET_KEYS).mapInArrow(
            verify, "node long, parent long, links long"
        )
    )

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = deduplicated.join(degrees, "node", "left").join(
        connected_components(edges), "node", "left"
    )
    return (
        codes.join(
            nodes.select("label", "digest", "node", "copies", "links", "root"),
            ["label", "digest"],
            "left",
        )
        .selectExpr(
            "vec_id",
            "IF(vec_id IS NULL OR node IS NULL, 0, copies - 1 + coalesce(links, 0)) AS n_links",
            "IF(vec_id IS NULL, NULL, coalesce(root, node, vec_id)) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _to_unit_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize vectors of dimension ``dim``. Vectors that cannot be normalized become NaN."""
    matrix = to_matrix(embeddings, dim).astype(np.float64)
    with np.errstate(invalid="ignore"):
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _encode(embeddings: pa.Array, seed: int) -> pa.Array:
    dims = embeddings.value_lengths().fill_null(0).to_numpy()
    rows = [None] * len(embeddings)
    for dim in set(dims.tolist()) - {0}:
        indices = np.flatnonzero(dims == dim)
        unit_vectors = _to_unit_vectors(embeddings.take(indices), dim)
        is_valid = np.isfinite(unit_vectors).all(axis=1)
        codes, factors = Quantizer(dim, seed).encode(unit_vectors[is_valid])
        for index, vector, code, factor in zip(
            indices[is_valid], unit_vectors[is_valid], codes, factors
        ):
            rows[index] = (
                blake2b(vector.tobytes(), digest_size=16).digest(),
                code.tobytes(),
                factor,
            )
    return pa.array(rows, _QUANTIZED_TYPE)


def _to_code_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(
        batch.num_rows, -1
    )


def _assign_buckets(vectors: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Emit one row per vector and LSH band. Bands are sized per cohort: vectors with the same label and dimension."""
    width = greatest(ceil(log2(count("*") / settings.bucket_rows)), lit(0)).cast("int")
    cohorts = vectors.groupBy("label", "length").agg(
        F.min("node").alias("cohort"), width.alias("width")
    )
    joined = vectors.join(broadcast_if_small(cohorts), ["label", "length"]).drop(
        "label", "digest"
    )

    def explode_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_band_count = cache(
            partial(
                bands_needed, cosine=settings.threshold, miss_rate=settings.miss_rate
            )
        )
        for batch in batches:
            dims = batch["length"].to_numpy()
            widths = batch["width"].to_numpy()
            for dim, width in set(zip(dims.tolist(), widths.tolist())):
                group = batch.filter((dims == dim) & (widths == width))
                codes = _to_code_matrix(group)
                for band in range(get_band_count(width)):
                    banded = group.append_column(
                        "band", pa.array(np.full(len(codes), band))
                    )
                    yield banded.append_column(
                        "bucket", pa.array(band_keys(codes, band, width, settings.seed))
                    )

    return joined.mapInArrow(
        explode_bands, f"{joined.schema.toDDL()}, band long, bucket long"
    )


def _iter_candidate_pairs(
    batches: Iterable[pa.RecordBatch], settings: EmbeddingSettings
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each tile with the row pairs that survive code-based pruning and did not collide in an earlier band."""
    get_quantizer = cache(partial(Quantizer, seed=settings.seed))
    for tiles, bounds in rebatch_by_group(batches, [*_BUCKET_KEYS, "tile"], 10_000):
        for tile in (tiles[start:end] for start, end in pairwise(bounds)):
            dim, width, band = (
                tile[name][0].as_py() for name in ("length", "width", "band")
            )
            quantizer = get_quantizer(dim)
            codes = _to_code_matrix(tile)
            factors = to_matrix(tile["factors"], 2)
            side = tile["side"].to_numpy()
            nodes = tile["node"].to_numpy()
            left = np.flatnonzero(side <= 0)
            right = np.flatnonzero(side >= 0)
            left_vecs = quantizer.decode(codes[left], factors[left], 0)
            right_vecs = quantizer.decode(codes[right], factors[right], 1)
            rows, cols = quantizer.possible_pairs(
                left_vecs, right_vecs, settings.threshold, settings.standard_errors
            )
            left, right = left[rows], right[cols]
            is_new_pair = (side[left] != 0) | (nodes[left] < nodes[right])
            left = left[is_new_pair]
            right = right[is_new_pair]
            for prior_band in range(band if len(left) else 0):
                keys = band_keys(codes, prior_band, width, settings.seed)
                is_new_pair = keys[left] != keys[right]
                left = left[is_new_pair]
                right = right[is_new_pair]
            if len(left):
                yield tile, left, right


def _filter_candidates(
    batches: Iterable[pa.RecordBatch], settings: EmbeddingSettings
) -> Iterator[pa.RecordBatch]:
    for tile, left, right in _iter_candidate_pairs(batches, settings):
        yield tile.filter(
            np.bincount(np.concatenate([left, right]), minlength=tile.num_rows) > 0
        )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], settings: EmbeddingSettings
) -> Iterator[pa.RecordBatch]:
    for tile, left, right in _iter_candidate_pairs(batches, settings):
        unit_vectors = _to_unit_vectors(tile["embedding"], tile["length"][0].as_py())
        num_rows = tile.num_rows
        if len(left) > 4 * num_rows:
            cosines = (unit_vectors @ unit_vectors.T)[left, right]
        else:
            cosines = np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
        left = left[cosines >= settings.threshold]
        right = right[cosines >= settings.threshold]
        nodes = tile["node"].to_numpy().astype(np.int64)
        copies = tile["copies"].to_numpy()
        degrees = np.bincount(left, copies[right], num_rows) + np.bincount(
            right, copies[left], num_rows
        )
        parents = nodes[union_pairs(np.arange(num_rows), left, right)]
        yield pa.record_batch(
            {"node": nodes, "parent": parents, "links": degrees.astype(np.int64)}
        ).filter(degrees > 0)
