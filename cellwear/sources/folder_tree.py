"""List and read a ``series/cell/file`` folder tree on the executors.

Spark's ``binaryFile`` source skips names that start with a dot or an underscore, but test benches
do write such files. This module uses PyArrow instead, listing each level of the tree in a separate stage.
It falls back to ``session_tree`` when PyArrow lacks the session's URI schemes or credentials.
"""

from collections.abc import Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from cellwear.runtime import get_task_count
from cellwear.sources import session_tree, storage

_LISTING_SCHEMA = (
    "path string, modified_at timestamp, size_bytes bigint, is_file boolean"
)
_BATCH_BYTES = 32 << 20


def list_files(spark: SparkSession, root: str, series: Iterable[str]) -> DataFrame:
    """List ``path``, ``modified_at`` and ``size_bytes`` for each file in the cell folders of the given series.

    Paths are relative to ``root``. Missing series folders are skipped, but an inaccessible root or listed cell
    folder raises an error.
    """
    if not storage.exists(spark, root):
        raise FileNotFoundError(f"no folder at {root}")
    if not _is_pyarrow_readable(spark, root):
        return session_tree.list_files(spark, root, series)
    root = storage.qualify_path(spark, root)
    series_folders = spark.createDataFrame(
        pa.table({"path": pa.array(list(series), pa.string())})
    )
    cell_folders = _list_children(series_folders, root, missing_ok=True).filter(
        "NOT is_file"
    )
    files = _list_children(
        cell_folders.repartition(get_task_count(spark), "path"), root
    )
    return files.filter("is_file").drop("is_file")


def with_content(files: DataFrame, root: str) -> DataFrame:
    """Add the bytes of each file as ``content``. Only file metadata is shuffled, never the content.

    Content is null if the file is missing or access is denied. Any other error fails the task, which Spark retries.
    """
    if not _is_pyarrow_readable(files.sparkSession, root):
        return session_tree.with_content(files, root)
    root = storage.qualify_path(files.sparkSession, root)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_filesystem(root)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for stop, path in enumerate(batch["path"].to_pylist(), start=1):
                contents.append(_read_file_bytes(filesystem, path))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES or stop == len(batch):
                    metadata = batch[stop - len(contents) : stop]
                    yield metadata.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    repartitioned = files.repartition(get_task_count(files.sparkSession), "path")
    return repartitioned.mapInArrow(
        read_contents, f"{files.schema.toDDL()}, content binary"
    )


def _is_pyarrow_readable(spark: SparkSession, root: str) -> bool:
    """Return whether PyArrow can open ``root`` on an executor. Local paths resolve as in Spark, so need no check."""
    uri = storage.qualify_path(spark, root)

    def try_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with suppress(OSError, pa.ArrowException):
                open_filesystem(uri)
                yield batch

    return (
        uri.startswith("file:")
        or spark.range(1, numPartitions=1).mapInArrow(try_open, "id bigint").count() > 0
    )


def _read_file_bytes(filesystem: fs.FileSystem, path: str) -> bytes | None:
    try:
        with filesystem.open_input_file(path) as file:
            return file.read()
    except (FileNotFoundError, PermissionError):
        return None


def _list_children(
    folders: DataFrame, root: str, missing_ok: bool = False
) -> DataFrame:
    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_filesystem(root)
        for batch in batches:
            for folder in batch["path"].to_pylist():
                entries = filesystem.get_file_info(
                    fs.FileSelector(folder, allow_not_found=missing_ok)
                )
                yield pa.record_batch(
                    {
                        "path": pa.array(
                            [entry.path for entry in entries], pa.string()
                        ),
                        "modified_at": pa.array(
                            [entry.mtime for entry in entries],
                            pa.timestamp("us", "UTC"),
                        ),
                        "size_bytes": pa.array(
                            [entry.size for entry in entries], pa.int64()
                        ),
                        "is_file": pa.array(
                            [entry.is_file for entry in entries], pa.bool_()
                        ),
                    }
                )

    return folders.select("path").mapInArrow(list_entries, _LISTING_SCHEMA)


def open_filesystem(root: str) -> fs.FileSystem:
    """Open a file system rooted at a file, HDFS, S3, GCS or Azure URI, as returned by ``storage.qualify_path``."""
    filesystem, base_path = fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    if filesystem.get_file_info(base_path).type != fs.FileType.Directory:
        raise FileNotFoundError(f"this executor sees no folder at {root}")
    return fs.SubTreeFileSystem(base_path, filesystem)
