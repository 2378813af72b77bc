"""File operations that Spark does not expose, implemented with the Hadoop FileSystem API."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from demandlab.runtime import make_scratch_path

# Spark skips files and directories with these prefixes when reading data.
HIDDEN_PREFIXES = ("_", ".")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def canonicalize_path(spark: SparkSession, path: str) -> str:
    """Return the canonical, fully qualified URI for a path, resolving local symlinks."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    if uri.getScheme() == "file":
        return f"file://{os.path.realpath(uri.getPath())}"
    authority = fs.getCanonicalServiceName() or uri.getAuthority()
    return f"{uri.getScheme()}://{authority}{uri.getPath()}"


def touch(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so it cannot be partially written."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path).close()


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it recursively on exit."""
    folder = make_scratch_path(spark, label)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """List the entry names in a directory. A missing directory is treated as empty."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return (entry.getPath().getName() for entry in entries)


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first data file under the path, if any, without a full recursive listing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)

    def search(entries: JavaObject) -> str | None:
        for entry in entries:
            child = entry.getPath()
            if child.getName().startswith(HIDDEN_PREFIXES):
                continue
            data_file = (
                child.toString() if entry.isFile() else search(fs.listStatus(child))
            )
            if data_file:
                return data_file
        return None

    return search(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else None
