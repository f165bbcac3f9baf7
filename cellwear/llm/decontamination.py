"""Find verbatim or lightly edited benchmark items in documents.

Each document is scanned in full with sliding windows of roughly an item's size. The SimHash of each window is looked
up in a multi-index that returns all item windows within a Hamming radius. Candidates are then verified by exact
weighted similarity: the fraction of the item's shingles found at that position in the document, weighted by the
inverse document frequency (IDF) of their words in the benchmark.

Window widths grow geometrically by about 1.5x, and the stride is about an eighth of the width, so the cost per word
is nearly independent of item size. Each item is indexed at the largest width that fits, at every offset within one
stride, so a verbatim copy matches at distance zero regardless of alignment. A few edits can push such a wide window
outside the radius, so each item is also indexed by narrow windows over its full length. An edited copy is missed
only if none of its windows stays within the radius.
"""

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    log1p,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    split,
    struct,
    xxhash64,
)

from cellwear.llm.frames import map_texts, temp_column_name
from cellwear.llm.hamming_index import HammingIndex, WindowHasher
from cellwear.llm.sieve import left_join_sparse
from cellwear.llm.text import (
    encode_characters,
    span_indices,
    hash_shingles,
    tokenize_words,
)
from cellwear.runtime import checkpoint

logger = logging.getLogger(__name__)

MATCHES_TYPE = "array<struct<item_id: long, start: long, end: long, distance: int, similarity: double>>"
_WINDOWS_PER_BATCH = 1 << 14
# Windows narrower than this match each other by chance.
_NARROW_WINDOW_WIDTH = 5
# Fixed-point unit: weights are integer multiples of this, so their sums are exact.
_WEIGHT_UNIT = 2.0**-40


@dataclass(frozen=True)
class DecontaminationSettings:
    """Settings for matching documents against benchmark items.

    Items with fewer than ``min_item_words`` words are skipped because they match by chance; ``find_short_items``
    lists them. Item lines with at least ``min_line_words`` words are also searched for on their own, e.g. to catch
    a question without its answer. The index sent to tasks is capped at roughly ``index_words`` words, so a larger
    benchmark is sharded and takes several passes over the documents. Sharding does not affect the result.
    """

    shingle_words: int = 2
    radius: int = 7
    min_similarity: float = 0.7
    min_item_words: int = 4
    min_line_words: int = 8
    index_words: int = 250_000

    def __post_init__(self):
        if not 1 <= self.shingle_words <= min(self.min_item_words, self.min_line_words):
            raise ValueError(
                "shingle_words must be positive and fit in the shortest item and line"
            )


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Add a ``matches`` column with the best occurrence of each benchmark item or item line found in ``text``.

    A match holds the ``item_id``, the code point offsets ``start`` and ``end``, the Hamming ``distance`` of the
    closest window and the ``similarity``. Ties go to the first occurrence.
    Case, punctuation and whitespace are ignored, and long texts are never truncated. Null or empty texts and items
    produce no matches, nor does an empty benchmark. Items are deduplicated, and a null ``item_id`` is reported as
    null. All document rows, including duplicates, are preserved with their other columns, and empty input gives an
    empty result. An existing ``matches`` column is replaced.
    """
    all_passages = checkpoint(_extract_passages(benchmark, settings))
    count_exprs = (
        "count_if(sought)",
        "sum(size(words)) FILTER (WHERE sought)",
        "count_if(NOT sought)",
    )
    [(num_passages, num_words, num_short_items)] = all_passages.selectExpr(
        *count_exprs
    ).collect()
    if num_short_items:
        logger.warning(
            "%d benchmark items are too short to be sought; see short_items",
            num_short_items,
        )
    passages = all_passages.filter("sought")
    by_word = passages.selectExpr("explode(array_distinct(words)) AS word").groupBy(
        "word"
    )
    passages = checkpoint(
        _with_rarities(
            passages, by_word.agg(log1p(num_passages / count("*")).alias("rarity"))
        )
    )
    num_shards = math.ceil((num_words or 1) / settings.index_words)

    def match_shard(shard: int) -> Column:
        shard_passages = passages.filter(pmod(xxhash64("passage"), num_shards) == shard)
        return map_texts(
            "text", PassageIndex(shard_passages.toArrow(), settings).find, MATCHES_TYPE
        )

    def checkpoint_matches(shard: int) -> DataFrame:
        return checkpoint(
            documents.select(
                md5("text").alias(hash_col), explode_outer(match_shard(shard))
            ).dropna()
        )

    # Only the final pass (shard 0) emits document rows. Earlier passes checkpoint just their matches.
    hash_col = temp_column_name()
    prior_matches_col = temp_column_name()
    matches = match_shard(0)
    if num_shards > 1:
        prior_matches = reduce(
            DataFrame.union,
            (checkpoint_matches(shard) for shard in range(1, num_shards)),
        )
        matches_by_text = checkpoint(
            prior_matches.groupBy(hash_col).agg(
                collect_set("col").alias(prior_matches_col)
            )
        )
        documents = left_join_sparse(
            documents.withColumn(hash_col, md5("text")), matches_by_text, hash_col
        )
        matches = concat(
            matches, coalesce(prior_matches_col, array().cast(MATCHES_TYPE))
        )
    return documents.withColumn("matches", sort_array(array_distinct(matches))).drop(
        hash_col, prior_matches_col
    )


def find_short_items(
    benchmark: DataFrame, settings: DecontaminationSettings = DecontaminationSettings()
) -> DataFrame:
    """Return ``item_id`` and ``n_words`` for items that have at least one word but are too short to search for."""
    return (
        _extract_passages(benchmark, settings)
        .filter("NOT sought")
        .selectExpr("item_id", "size(words) AS n_words")
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the rows for which ``with_benchmark_matches`` finds no match, with their columns unchanged."""
    packed = documents.select(struct("*").alias("row"), "text")
    return (
        with_benchmark_matches(packed, benchmark, settings)
        .filter("size(matches) = 0")
        .select("row.*")
    )


def _extract_passages(
    benchmark: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Return the word hashes of each item and of its long lines.

    Each row gets a ``passage`` id and a ``sought`` flag, which is true if it is long enough to search for.
    """

    def hash_words(texts: list[str]) -> list[np.ndarray]:
        words = tokenize_words(encode_characters(texts))
        return [
            words.hashes[start:end].view(np.int64)
            for start, end in pairwise(words.bounds)
        ]

    items = benchmark.select("item_id", "text", lit(1).alias("fewest"))
    lines = benchmark.select(
        "item_id", explode(split("text", "\n")), lit(settings.min_line_words)
    )
    hashed = items.union(lines).withColumn(
        "words", map_texts("text", hash_words, "array<long>")
    )
    deduplicated = (
        hashed.filter("size(words) >= fewest").select("item_id", "words").distinct()
    )
    is_searchable = F.size("words") >= min(
        settings.min_item_words, settings.min_line_words
    )
    return deduplicated.withColumns(
        {"passage": monotonically_increasing_id(), "sought": is_searchable}
    )


def _with_rarities(passages: DataFrame, idf_weights: DataFrame) -> DataFrame:
    """Add a ``rarities`` array with the IDF weight of each entry in ``words``."""
    exploded = passages.select(
        "passage", posexplode("words").alias("place", "word")
    ).join(idf_weights, "word")
    ordered_weights = expr(
        "sort_array(collect_list(struct(place, rarity))).rarity AS rarities"
    )
    return passages.join(exploded.groupBy("passage").agg(ordered_weights), "passage")


class PassageIndex:
    """In-memory search index over one size-limited benchmark shard, queried by tasks."""

    def __init__(self, passages: pa.Table, settings: DecontaminationSettings):
        self.settings = settings
        self.item_ids = passages["item_id"].to_pylist()
        self.shingles, self.weights = [], []
        fingerprints = defaultdict(list)
        postings = defaultdict(list)
        for passage, (words, idf_weights) in enumerate(
            zip(passages["words"], passages["rarities"])
        ):
            shingles = hash_shingles(
                words.values.to_numpy().view(np.uint64), settings.shingle_words
            )
            scaled_weights = (idf_weights.values.to_numpy() / _WEIGHT_UNIT).astype(
                np.int64
            )
            self.shingles.append(shingles)
            self.weights.append(
                np.convolve(
                    scaled_weights, np.ones(settings.shingle_words, np.int64), "valid"
                )
            )
            hasher = WindowHasher(shingles, len(shingles))
            for width, offsets in _select_index_windows(len(shingles)).items():
                fingerprints[width].append(hasher.fingerprints(offsets, width))
                postings[width].append(
                    np.column_stack([np.full(len(offsets), passage), offsets])
                )
        self.rungs = {
            width: (
                HammingIndex(np.concatenate(fingerprints[width]), settings.radius),
                np.concatenate(postings[width]),
            )
            for width in fingerprints
        }

    def find(self, texts: list[str]) -> list[list[tuple]]:
        """Return the best match per passage found in each text."""
        words = tokenize_words(encode_characters(texts))
        shingles = hash_shingles(words.hashes, self.settings.shingle_words)
        overlap = self.settings.shingle_words - 1
        best_matches = [{} for _ in texts]
        min_distances = {}
        for doc, passage, start, distance in self._candidates(shingles, words.bounds):
            min_distances[doc, passage, start] = min(
                min_distances.get((doc, passage, start), distance), distance
            )
        for (doc, passage, start), distance in min_distances.items():
            size = len(self.shingles[passage])
            limits = (words.bounds[doc], words.bounds[doc + 1] - overlap)
            # Allow an occurrence to be up to 50% longer than the passage, with insertions on either side of the window.
            padding = 2 * (size // 4)
            pad_start, first, end, pad_end = np.clip(
                start + np.array([-padding, 0, size, size + padding]), *limits
            )
            similarity = self._similarity(
                passage, shingles[pad_start:pad_end], size + padding
            )
            if similarity >= self.settings.min_similarity:
                sort_key = (
                    -similarity,
                    -self._similarity(passage, shingles[first:end], size),
                    distance,
                    start,
                )
                span = words.starts[first], words.ends[end - 1 + overlap]
                match = (
                    sort_key,
                    (self.item_ids[passage], *span, distance, similarity),
                )
                best_matches[doc][passage] = min(
                    best_matches[doc].get(passage, match), match
                )
        return [
            [match for _, match in doc_matches.values()] for doc_matches in best_matches
        ]

    def _candidates(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, passage index, implied start word, Hamming distance) for each candidate match."""
        max_width = max(self.rungs, default=1)
        doc_indices = span_indices(bounds)[: len(shingles)]
        for batch_start in range(0, len(shingles), _WINDOWS_PER_BATCH):
            hasher = WindowHasher(
                shingles[
                    batch_start : batch_start + _WINDOWS_PER_BATCH + max_width - 1
                ],
                max_width,
            )
            docs = doc_indices[batch_start : batch_start + _WINDOWS_PER_BATCH]
            positions = batch_start + np.arange(len(docs))
            doc_pos = positions - bounds[docs]
            remaining = bounds[docs + 1] - positions - self.settings.shingle_words + 1
            for width, (index, postings) in self.rungs.items():
                starts = np.flatnonzero(
                    (doc_pos % _stride(width) == 0) & (remaining >= width)
                )
                window_ids, posting_ids, distances = index.search(
                    hasher.fingerprints(starts, width)
                ).T
                hits, (passages, offsets) = starts[window_ids], postings[posting_ids].T
                candidates = np.column_stack(
                    [docs[hits], passages, positions[hits] - offsets, distances]
                )
                yield from map(tuple, candidates.tolist())

    def _similarity(self, passage: int, region: np.ndarray, window_size: int) -> float:
        """Return the highest weighted fraction of the passage's shingles found in any window of ``region``.

        Each window spans ``window_size`` shingles. Repeated shingles are counted with multiplicity.
        """
        passage_shingles = self.shingles[passage].tolist()
        region = region.tolist()
        missing_counts = Counter(passage_shingles)
        weights = dict(zip(passage_shingles, self.weights[passage].tolist()))
        window_weight = max_weight = 0
        for pos, shingle in enumerate(region):
            if pos >= window_size and (evicted := region[pos - window_size]) in weights:
                missing_counts[evicted] += 1
                window_weight -= weights[evicted] * (missing_counts[evicted] > 0)
            if shingle in weights:
                window_weight += weights[shingle] * (missing_counts[shingle] > 0)
                missing_counts[shingle] -= 1
                max_weight = max(max_weight, window_weight)
        return max_weight / self.weights[passage].sum().item()


def _select_index_windows(num_shingles: int) -> dict[int, np.ndarray]:
    """Return the window offsets to index for a passage, keyed by width. Widths are odd to avoid SimHash bit ties."""
    width = 1
    while (next_width := max(width + 2, width * 3 // 2 | 1)) + _stride(
        next_width
    ) - 1 <= num_shingles:
        width = next_width
    narrow_width = min(width, _NARROW_WINDOW_WIDTH)
    start = (num_shingles - width - _stride(width) + 1) // 2
    return {width: start + np.arange(_stride(width))} | {
        narrow_width: np.arange(num_shingles - narrow_width + 1)
    }


def _stride(width: int) -> int:
    return 1 + width // 8
