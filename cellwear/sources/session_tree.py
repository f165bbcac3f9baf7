"""List and read a ``series/cell/file`` tree that requires the Spark session's mounts, connectors or credentials.

Spark's ``binaryFile`` source reads files on the executors, but it skips empty files and names that start with a
dot or an underscore. The tree is therefore listed with the session's Hadoop file system, and hidden files are read
from non-hidden copies in the shared folder. Only one page of paths is held in memory at a time.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cellwear.runtime import (
    checkpoint,
    create_job_pool,
    repartition_if_few_splits,
    new_work_folder,
)
from cellwear.schemas import LONG, STRING, TIMESTAMP, WORKBOOKS, build_schema
from cellwear.sources import storage
from cellwear.sources.tables import read_table

PAGE_FILES = 50_000
CONCURRENT_CALLS = 32
_LISTING_SCHEMA = build_schema(path=STRING, modified_at=TIMESTAMP, size_bytes=LONG)


def list_files(spark: SparkSession, root: str, series: Iterable[str]) -> DataFrame:
    """List ``path``, ``modified_at`` and ``size_bytes`` for each file in the cell folders of the given series."""

    def list_cell_files(cell: str) -> list[dict]:
        files = (
            entry
            for entry in storage.list_entries(spark, f"{root}/{cell}")
            if entry.is_file
        )
        return [
            dict(
                zip(
                    _LISTING_SCHEMA.names,
                    (f"{cell}/{file.name}", file.modified_at, file.size_bytes),
                )
            )
            for file in files
        ]

    series_entries = (
        (name, entry)
        for name in series
        for entry in storage.list_entries(spark, f"{root}/{name}")
    )
    cells = (
        f"{name}/{entry.name}" for name, entry in series_entries if not entry.is_file
    )
    work_folder = new_work_folder(spark, "listing")
    with create_job_pool(spark, CONCURRENT_CALLS) as pool:
        listings = (
            files
            for chunk in _paginate(cells, CONCURRENT_CALLS)
            for files in pool.map(list_cell_files, chunk)
        )
        for page in _paginate(
            (file for files in listings for file in files), PAGE_FILES
        ):
            spark.createDataFrame(
                pa.Table.from_pylist(page), _LISTING_SCHEMA
            ).write.parquet(work_folder, "append")
    return read_table(spark, work_folder, _LISTING_SCHEMA, missing_ok=True)


def with_content(files: DataFrame, root: str) -> DataFrame:
    """Add the bytes of each file as ``content`` (null if missing), staging them in Parquet one page at a time."""
    spark, files = files.sparkSession, checkpoint(files)
    work_folder = new_work_folder(spark, "contents")

    def prepare_source(indexed_path: tuple[int, str]) -> tuple[str, str] | None:
        index, path = indexed_path
        source = f"{root}/{path}"
        if not storage.exists(spark, source):
            return None
        if path.rpartition("/")[2].startswith((".", "_")):
            hidden_path = source
            source = f"{work_folder}/unhidden/{index}"
            storage.copy(spark, hidden_path, source)
        return path, storage.qualify_path_unescaped(spark, source)

    paths = (
        row.path
        for row in files.filter("size_bytes > 0").select("path").toLocalIterator()
    )
    with create_job_pool(spark, CONCURRENT_CALLS) as pool:
        for page in _paginate(enumerate(paths), PAGE_FILES):
            if existing_files := list(filter(None, pool.map(prepare_source, page))):
                _read(files, existing_files).write.parquet(
                    f"{work_folder}/packed", "append"
                )
    schema = build_schema(files.schema, content=WORKBOOKS["content"].dataType)
    packed_df = read_table(spark, f"{work_folder}/packed", schema, missing_ok=True)
    unread_df = files.join(packed_df, "path", "left_anti").selectExpr(
        "*", "IF(size_bytes = 0, X'', NULL) AS content"
    )
    return repartition_if_few_splits(packed_df).unionByName(unread_df)


def _read(files: DataFrame, page: Sequence[tuple[str, str]]) -> DataFrame:
    spark, (paths, sources) = files.sparkSession, zip(*page)
    path_lookup = spark.createDataFrame(pa.table({"path": paths, "source": sources}))
    escaped = [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", source) for source in sources]
    contents = spark.read.load(
        escaped, "binaryFile", ignoreMissingFiles=True
    ).selectExpr("path AS source", "content")
    metadata = files.join(path_lookup.hint("broadcast"), "path")
    return contents.join(metadata.hint("broadcast"), "source").select(
        *files.columns, "content"
    )


def _paginate(items: Iterator, size: int) -> Iterator[list]:
    while page := list(islice(items, size)):
        yield page
