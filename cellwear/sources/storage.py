"""Folder listings and small-file I/O for any file system available through the session's Hadoop configuration."""

import json
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession


class DirectoryEntry(NamedTuple):
    """A file or folder in a listing."""

    name: str
    is_file: bool
    size_bytes: int
    modified_at: datetime


def _get_hadoop_class(spark: SparkSession, name: str):
    """Look up a class in ``org.apache.hadoop.fs`` with one Py4J call instead of one per package level."""
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as Spark's readers and writers would resolve it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path_unescaped(spark: SparkSession, path: str) -> str:
    """Like ``qualify_path``, but without percent-encoding, matching the paths reported by Spark's file sources."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    return [status.getPath().getName() for status in _list_statuses(spark, folder)]


def list_entries(spark: SparkSession, folder: str) -> Iterator[DirectoryEntry]:
    """Yield a folder's direct children, including hidden ones. A missing folder yields nothing."""
    for status in _list_statuses(spark, folder):
        modified_at = datetime.fromtimestamp(status.getModificationTime() / 1000, UTC)
        yield DirectoryEntry(
            status.getPath().getName(), status.isFile(), status.getLen(), modified_at
        )


def _list_statuses(spark: SparkSession, folder: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system. The target must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_hadoop_class(spark, "Path")(source), target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file by streaming it to the target, which may be on a different file system."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _get_hadoop_class(spark, "FileUtil").copy(
        fs, source_path, *_get_filesystem_and_path(spark, target), False, fs.getConf()
    )


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Read a small file, or return None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically by renaming a temporary file, so readers never see a partial write."""
    fs, temp_path = _get_filesystem_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(temp_path, hadoop.Path(path), rename_options)


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON document, or return None if it does not exist."""
    content = read_bytes(spark, path)
    return None if content is None else json.loads(content)


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document atomically."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode())
