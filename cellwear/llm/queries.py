"""Queries that run each corpus operator with default settings on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from cellwear.llm.decontamination import with_benchmark_matches
from cellwear.llm.embedding_dedup import find_near_duplicate_vectors
from cellwear.llm.html_extraction import extract_main_text
from cellwear.llm.language_id import fit_language_id
from cellwear.llm.line_dedup import drop_recurring_lines
from cellwear.llm.mixing import cyclic_weights, build_mix_plan
from cellwear.llm.quality import fit_quality
from cellwear.llm.simhash_dedup import find_near_duplicate_groups
from cellwear.llm.tables import load
from cellwear.llm.token_counts import Vocabulary, with_token_counts
from cellwear.llm.toxicity import fit_toxicity

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted_df = extract_main_text(load(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, highest similarity to a benchmark item, and match locations."""
    matched_df = with_benchmark_matches(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    similarity_expr = "coalesce(array_max(matches.similarity), 0) AS similarity"
    return matched_df.selectExpr(
        "doc_id", "size(matches) > 0 AS contaminated", similarity_expr, "matches"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(load(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    documents = load(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = fit_language_id(documents.filter("NOT held_out"))
    return model.predict(documents).select("doc_id", "held_out", "lang_pred", "score")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group, and whether deduplication keeps it."""
    return find_near_duplicate_vectors(load(spark, data_dir, "embeddings"))


def texts_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that recur across documents and return each cleaned text with its dropped line count."""
    cleaned_df = drop_recurring_lines(load(spark, data_dir, "documents"))
    return cleaned_df.selectExpr(
        "doc_id",
        "text",
        "bigint(length(text)) AS n_chars",
        "size(dropped_lines) AS n_dropped",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, training on three quarters of the labels."""
    documents = load(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    scored_df = fit_toxicity(
        documents, load(spark, data_dir, "labels").filter(~held_out)
    ).score(documents)
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _predict_label(TOXICITY_THRESHOLD),
        "passages",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, training on two thirds of the labels."""
    documents = load(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    scored_df = fit_quality(
        documents, load(spark, data_dir, "labels").filter(~held_out)
    ).score(documents)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", _predict_label(QUALITY_THRESHOLD)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target in a mix weighted by ``SOURCE_WEIGHTS``."""
    documents = load(spark, data_dir, "documents")
    plan_df = build_mix_plan(documents, cyclic_weights(documents, SOURCE_WEIGHTS))
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    ``VOCABULARY_FILE`` is loaded from the directory given by the TOKENIZER_DIR environment variable.
    """
    counts_df = with_token_counts(
        load(spark, data_dir, "documents"),
        Vocabulary.load(spark, resolve_vocabulary_path()),
    )
    return counts_df.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def resolve_vocabulary_path(
    filename: str = VOCABULARY_FILE, directory: str | None = None
) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


# DuckDB SQL for the sizes and targets of ``source_mix``, computed by water-filling. Sources reach their cap in order
# of size per unit of weight, and the final level is the maximum over all possible numbers of capped sources.
SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))
           / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _predict_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
