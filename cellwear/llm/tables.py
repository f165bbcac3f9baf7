"""Column lists and a loader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cellwear.sources.tables import table_path

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "embeddings": ("vec_id", "embedding", "label"),
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet and select the columns listed in ``COLUMNS``."""
    return spark.read.parquet(table_path(data_dir, table_name)).select(
        *COLUMNS[table_name]
    )
