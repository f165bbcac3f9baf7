"""Build a training mix from raw documents: filter, deduplicate, decontaminate and sample by source weight.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder with the labels and the benchmark,
and processes the full output of the previous stage. All but the last return the columns of ``documents``.
Every stage handles long texts without truncation, drops extra columns and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from cellwear.llm.decontamination import decontaminate
from cellwear.llm.line_dedup import LineDedupSettings, drop_recurring_lines
from cellwear.llm.mixing import cyclic_weights, mix_sources
from cellwear.llm.quality import fit_quality
from cellwear.llm.queries import QUALITY_THRESHOLD, SOURCE_WEIGHTS
from cellwear.llm.simhash_dedup import drop_near_duplicates
from cellwear.llm.tables import COLUMNS, load
from cellwear.runtime import new_work_folder
from cellwear.sources.tables import write_table

DOCUMENT_COLUMNS = COLUMNS["documents"]
# A document is a near-duplicate if at least this fraction of it consists of paragraphs from earlier documents.
NEAR_DUPLICATE_THRESHOLD = 0.8


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents whose quality classifier score is at or above the threshold.

    Null text is scored as empty text. Duplicate rows are kept or dropped together.
    """
    scored_df = fit_quality(docs, load(spark, sf_dir, "labels")).score(docs)
    return scored_df.filter(col("score") >= QUALITY_THRESHOLD).select(*DOCUMENT_COLUMNS)


def strip_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines and drop documents that become blank. Documents that were already blank are kept.

    Near-duplicates are dropped entirely, because their remaining text would look unique to the next stage. For
    the same reason, exact duplicates keep their paragraphs. Duplicate rows, and documents that share an ID, are
    treated identically.
    """
    settings = LineDedupSettings(spare_copies=True)
    cleaned_df = drop_recurring_lines(docs.select(*DOCUMENT_COLUMNS), settings)
    has_original_content = col("text").rlike(r"\S") & (
        col("copied_share") < NEAR_DUPLICATE_THRESHOLD
    )
    filtered_df = cleaned_df.filter((size("dropped_lines") == 0) | has_original_content)
    return filtered_df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Null and blank texts form one cluster.

    Duplicate rows are reduced to one. Null IDs sort last, and ties on ID are broken by a hash of the text.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept.

    Duplicate rows are kept or dropped together. A similarity equal to the threshold counts as a match.
    """
    return decontaminate(
        docs.select(*DOCUMENT_COLUMNS), load(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering each occurrence in ``copy``. Null counts as a separate source.

    Duplicate rows are sampled together, and documents of equal size are ordered by a hash of their IDs.
    """
    return mix_sources(
        docs.select(*DOCUMENT_COLUMNS), cyclic_weights(docs, SOURCE_WEIGHTS)
    )


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", strip_recurring_lines),
    ("simhash_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage so it survives executor loss."""
    docs = load(spark, sf_dir, "documents")
    work_folder = new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{work_folder}/{name}")
    return docs
