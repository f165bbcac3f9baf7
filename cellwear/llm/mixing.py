"""Mix sources to target weights by systematic sampling (Madow 1949).

A document's expected number of copies is ``target / source_size``. A running sum of these values is computed per
source and shifted by a single random offset, and each document is emitted once for every integer in its interval.
Documents are ordered by size, so a source's sampled word count deviates from the target by at most the size of its
longest document.

The running sum is range-partitioned by size and id, so a source that dominates the corpus is spread over all tasks.
It uses decimals and a hash-based offset, so the result is deterministic across partitionings and retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    get,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cellwear.llm.frames import temp_column_name
from cellwear.operators.ordered import OrderedGroups, with_rank
from cellwear.runtime import broadcast_if_small, checkpoint, get_task_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_COPIES_TYPE = "decimal(24, 12)"


@dataclass(frozen=True)
class MixSettings:
    """The mix targets ``total_share`` times the corpus word count, upsampling each source by at most ``max_repeats``."""

    total_share: float = 1.5
    max_repeats: float = 2.0
    seed: int = 42

    def __post_init__(self):
        if self.total_share < 0 or self.max_repeats <= 0:
            raise ValueError(
                "total_share must not be negative and max_repeats must be positive"
            )


def cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = checkpoint(
        documents.select("source", isnull("source").alias("unnamed")).distinct()
    )
    weight = get(
        lit([float(weight) for weight in pattern]),
        ((col("place") - 1) % len(pattern)).cast("int"),
    )
    return with_rank(sources, [], ["unnamed", "source"], "place").select(
        "source", weight.alias("weight")
    )


def build_mix_plan(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies`` per document.

    Null is treated as a separate source. A source without a positive weight gets no copies, and one listed more
    than once uses its maximum weight. Null and empty texts have size 0, and a source without words has target 0.
    Rows with the same source and id, including a null id, count as one document: their sizes are summed and they
    are sampled together. Ties in size are broken by a hash of the id. Long texts count in full and are never split
    or truncated. Other columns are ignored, and empty input gives an empty plan.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
    doc_sizes = checkpoint(
        documents.groupBy(_source_join_key().alias("origin"), "doc_id").agg(
            F.sum(word_count).alias("size")
        )
    )
    targets = broadcast_if_small(_compute_source_targets(doc_sizes, weights, settings))

    sort_keys = ("size", "draw", "doc_id")
    hashed = doc_sizes.withColumn("draw", xxhash64("doc_id", lit(settings.seed)))
    # Range bounds are sampled, so checkpoint to fix the partitioning before computing per-partition totals.
    partitioned = hashed.repartitionByRange(
        get_task_count(documents.sparkSession), "origin", *sort_keys
    )
    with_targets = checkpoint(
        partitioned.withColumn("slice", spark_partition_id())
    ).join(targets, "origin")
    cumulative = OrderedGroups(("origin",), sort_keys, "slice").annotate(
        with_targets, running_sums={"reached": "expected"}
    )
    copies_expr = "CAST(floor(reached + shift) - floor(reached - expected + shift) AS int) AS copies"
    return cumulative.selectExpr(
        "doc_id", "origin.source", "size", "source_size", "target", copies_expr
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Resample rows according to ``build_mix_plan``, adding or overwriting ``copy`` with a 1-based copy number."""
    key_col = temp_column_name()
    copies_col = temp_column_name()
    join_key = struct("source", "doc_id")
    plan = build_mix_plan(documents, weights, settings).filter("copies > 0")
    sampled = documents.withColumn(key_col, join_key).join(
        plan.select(join_key.alias(key_col), plan.copies.alias(copies_col)), key_col
    )
    return sampled.withColumn("copy", explode(sequence(lit(1), copies_col))).drop(
        key_col, copies_col
    )


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return struct("source")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's size, target word count, expected copies per document and random offset."""
    weights_by_source = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(
        _source_join_key().alias("origin")
    )
    sources = checkpoint(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights_by_source.agg(F.max("weight").cast("double").alias("weight")),
            "origin",
            "left",
        )
        .fillna(0.0, ["weight"])
    )
    size = col("source_size")
    weight = col("weight")

    # Water-filling: words per unit of weight increase as the excess from capped sources is redistributed.
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= size * settings.max_repeats
        capped_count, total_words, capped_words, uncapped_weight = sources.select(
            count_if(is_capped),
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        words_per_weight = (
            settings.total_share * total_words - settings.max_repeats * capped_words
        ) / uncapped_weight
        prev_capped_count = capped_count

    target = least(size * float(settings.max_repeats), weight * words_per_weight)
    expected_copies = coalesce(try_divide(target, size), lit(0.0)).cast(_COPIES_TYPE)
    offset = (pmod(xxhash64("origin", lit(settings.seed)), 10**9) / 10**9).cast(
        _COPIES_TYPE
    )
    return sources.select(
        "origin",
        size,
        target.alias("target"),
        expected_copies.alias("expected"),
        offset.alias("shift"),
    )
