"""Filesystem operations missing from the DataFrame API, for any storage that Spark supports.

This is the only module that uses Hadoop's ``FileSystem`` directly. It only ever deletes the
temporary directories it creates.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on the local filesystem rather than HDFS or an object store."""
    fs, _ = _get_filesystem_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def moves_atomically(spark: SparkSession, path: str) -> bool:
    """Return whether directory renames are atomic at ``path``. Object stores copy file by file."""
    fs, _ = _get_filesystem_and_path(spark, path)
    return fs.getUri().getScheme() in ("file", "hdfs")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory tree."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def names(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the entry names in a directory, or the file name if ``path`` is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        yield entries.next().getPath().getName()


def list_data_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Return the entries from :func:`names`, excluding marker files and metadata."""
    return (name for name in names(spark, path) if not name.startswith(("_", ".")))


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first data file found at or under ``path``, if any, without a full listing."""
    if is_file(spark, path):
        return path
    candidates = (
        find_data_file(spark, f"{path}/{name}") for name in list_data_names(spark, path)
    )
    return next(filter(None, candidates), None)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a directory containing more than markers and metadata."""
    return any(list_data_names(spark, path))


def contains_any(spark: SparkSession, path: str, file_uris: Iterable[str]) -> bool:
    """Return whether any of ``file_uris`` is at or under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    base_uri = urlsplit(fs.makeQualified(hadoop_path).toUri().toString())
    return any(
        file_uri[:2] == base_uri[:2]
        and f"{file_uri.path}/".startswith(f"{base_uri.path}/")
        for file_uri in map(urlsplit, file_uris)
    )


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory within a filesystem. ``new_path`` must not exist, but its parent must."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Could not move {path} to {new_path}.")


def read_label(spark: SparkSession, path: str) -> str | None:
    """Return the label stored at ``path`` by :func:`write_label`, if any."""
    return next(names(spark, path), None)


def write_label(spark: SparkSession, path: str, label: str) -> None:
    """Store ``label`` as a subdirectory name under ``path``, so a single rename can update it."""
    current_label = read_label(spark, path)
    if current_label is None:
        make_directory(spark, f"{path}/{label}")
    elif current_label != label:
        move(spark, f"{path}/{current_label}", f"{path}/{label}")


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory under ``parent`` that is hidden from table readers and deleted on exit."""
    path = f"{parent}/_scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
