"""Read and write Parquet tables with explicit schemas, including tables partitioned by series."""

import uuid
from collections.abc import Iterable, Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cellwear import schemas
from cellwear.settings import StreamSettings
from cellwear.sources import storage

# Records the latest partition overwrite of a table partitioned by series.
_COMMIT_FILE = "_commit.json"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of one of ``schemas.TABLES`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named table from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name])


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load the named tables from ``data_dir``."""
    return [load_table(spark, data_dir, name) for name in names]


def load_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    limits: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Load the named table from ``data_dir`` as a streaming DataFrame."""
    return read_stream(spark, table_path(data_dir, name), schemas.TABLES[name], limits)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*columns).limit(0)


def read_table(
    spark: SparkSession, path: str, schema: StructType, missing_ok: bool = False
) -> DataFrame:
    """Read a Parquet file or folder, matching columns by name and returning them in ``schema`` order.

    If ``replace_series`` was interrupted after its commit, partitions not yet promoted are read from staging.
    """
    if missing_ok and not storage.exists(spark, path):
        return empty_table(spark, schema)
    staging = None if storage.is_file(spark, path) else _get_staging_folder(spark, path)
    pending_series = list(_list_series_folders(spark, staging)) if staging else []
    df = spark.read.schema(schema).parquet(path)
    if pending_series:
        df = df.filter(~col("series").isin(pending_series)).unionByName(
            spark.read.schema(schema).parquet(staging)
        )
    return df.selectExpr(*(f"`{name}`" for name in schema.names))


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    limits: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Stream existing and new Parquet files at ``path`` in size-limited micro-batches."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", limits.max_batch_bytes
    )
    if storage.is_file(spark, path):
        # The file source requires a folder or a glob pattern, so pass a single file as a glob.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return reader.parquet(path)


def write_table(
    df: DataFrame, folder: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Overwrite the entire table with ``df``, then read it back."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        folder, "overwrite", partition_by
    )
    return read_table(df.sparkSession, folder, df.schema)


def replace_series(
    df: DataFrame, folder: str, processed: Iterable[str] = ()
) -> DataFrame:
    """Overwrite the partition of every series present in ``df``, then read back the entire table.

    Other series are unchanged, except those listed in ``processed``, which are truncated.

    The overwrite is atomic for ``read_table``: partitions are staged in a hidden folder, committed with one small
    file, and only then promoted. A failure before the commit has no effect, and an interrupted promotion is
    completed by the next overwrite. Replaced partitions are retained under ``_commits``.
    """
    spark = df.sparkSession
    commit = f"_commits/{uuid.uuid4().hex}"
    staging = f"{folder}/{commit}/new"
    df.write.parquet(staging, partitionBy="series")
    _promote_staged_series(spark, folder)
    existing = _list_series_folders(spark, folder)
    written = _list_series_folders(spark, staging)
    for series in existing.keys() & set(processed) - written.keys():
        empty_table(spark, df.drop("series").schema).write.parquet(
            f"{staging}/{existing[series]}"
        )
    storage.write_json(spark, f"{folder}/{_COMMIT_FILE}", {"commit": commit})
    _promote_staged_series(spark, folder)
    return read_table(spark, folder, df.schema)


def _get_staging_folder(spark: SparkSession, folder: str) -> str | None:
    """Return the staging folder of the table's latest commit, or None if there is no commit."""
    commit_record = storage.read_json(spark, f"{folder}/{_COMMIT_FILE}")
    return commit_record and f"{folder}/{commit_record['commit']}/new"


def _promote_staged_series(spark: SparkSession, folder: str) -> None:
    if staging := _get_staging_folder(spark, folder):
        existing = _list_series_folders(spark, folder)
        for series, partition in _list_series_folders(spark, staging).items():
            if series in existing:
                storage.move(
                    spark,
                    f"{folder}/{existing[series]}",
                    f"{staging.removesuffix('new')}old/{partition}",
                )
            storage.move(spark, f"{staging}/{partition}", f"{folder}/{partition}")


def _list_series_folders(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each series in a table to the name of its partition folder."""
    names = (
        name
        for name in storage.child_names(spark, folder)
        if name.startswith("series=")
    )
    return {unquote(name.removeprefix("series=")): name for name in names}


def read_datasets(
    spark: SparkSession, roots: Mapping[str, str], schema: StructType
) -> DataFrame:
    """Union the tables under the given roots, adding a ``dataset`` column. Missing roots contribute no rows."""
    tables = [
        read_table(spark, root, schema, missing_ok=True).select(
            lit(dataset).alias("dataset"), "*"
        )
        for dataset, root in roots.items()
    ]
    return reduce(DataFrame.unionByName, tables)
