"""Build a size-limited, deterministic sample of labelled documents for training a binary classifier."""

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cellwear.llm.frames import map_texts
from cellwear.llm.text import encode_characters, mix64, hash_shingles, tokenize_words
from cellwear.runtime import broadcast_if_small, checkpoint

_SIGNATURE_WORDS = 5
_MIN_HASHES = 8


def uniform_draw(*columns: str | Column) -> Column:
    """Hash the columns to a deterministic uniform value in [0, 1), so retries and reruns sample the same rows."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def join_labels(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Join documents to labels and return ``doc_id``, ``text`` and ``label``, downsampled to about ``max_rows`` if larger.

    Labels other than 0 and 1 are ignored, and conflicting labels for a document resolve to 1.
    """
    valid_labels = labels.filter(col(label_col).cast("double").isin(0, 1))
    sampled_labels = valid_labels.filter(
        uniform_draw("doc_id") * valid_labels.count() < max_rows
    )
    doc_labels = sampled_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    return documents.select("doc_id", "text").join(
        broadcast_if_small(doc_labels), "doc_id"
    )


def select_training_rows(
    labelled_docs: DataFrame, *columns: str | Column, thin_copies: bool
) -> DataFrame:
    """Select and checkpoint ``label`` and ``columns``, using ``deduplicate_labelled`` if ``thin_copies`` is set."""
    return (
        deduplicate_labelled(labelled_docs, *columns)
        if thin_copies
        else checkpoint(labelled_docs.select("label", *columns))
    )


def deduplicate_labelled(labelled_docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Keep one document per MinHash signature and label, returning the checkpointed ``label`` and ``columns``.

    Duplicates would be counted as independent samples and leak into each other's leave-one-out scores. Exact
    duplicates and most very close near-duplicates match on all of several independent MinHash values of their
    shingles, whereas documents that share only a line or passage rarely do.
    """
    signature = map_texts("text", _minhash_signatures, "long").alias("signature")
    row_key = struct("doc_id", monotonically_increasing_id().alias("serial")).alias(
        "row"
    )
    hashed_docs = checkpoint(
        labelled_docs.select(row_key, signature, "label", *columns)
    )
    canonical_keys = (
        hashed_docs.groupBy("signature", "label")
        .agg(F.min("row").alias("row"))
        .select("row")
    )
    return hashed_docs.join(
        broadcast_if_small(canonical_keys), "row", "left_semi"
    ).drop("row", "signature")


def _minhash_signatures(texts: list[str]) -> np.ndarray:
    words = tokenize_words(encode_characters(texts))
    hashes_per_doc = (words.hashes[start:end] for start, end in pairwise(words.bounds))
    shingles_per_doc = (
        hash_shingles(hashes, min(_SIGNATURE_WORDS, len(hashes)))
        for hashes in hashes_per_doc
    )
    seeds = mix64(np.arange(_MIN_HASHES, dtype=np.uint64))[:, None]
    min_hashes = [
        mix64(shingles ^ seeds).min(axis=1, initial=2**64 - 1)
        for shingles in shingles_per_doc
    ]
    return mix64(np.array(min_hashes)).sum(axis=1).view(np.int64)
