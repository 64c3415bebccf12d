"""Directory utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Empty marker file, written last to indicate that an output directory is complete.
SUCCESS_MARKER = "_FINISHED"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def raise_if_exists(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if `path` exists. Jobs never overwrite existing output."""
    if exists(spark, path):
        raise FileExistsError(f"the output folder already exists: {path}")


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of the files and directories that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. This is atomic on every file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory. On success, rename it to `path` and write the success marker.

    If the block fails, the staging directory is deleted and `path` is not created. Where renames are not
    atomic, as on object stores, an interruption can leave partial output, but never with the marker.
    """
    raise_if_exists(spark, path)
    staging_path = _make_hidden_sibling_path(path, "draft")
    try:
        yield staging_path
        raise_if_exists(spark, path)
        _rename(spark, staging_path, path)
    except BaseException:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
        fs.delete(hadoop_path, True)
        raise
    touch(spark, f"{path}/{SUCCESS_MARKER}")


def is_finished(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains the success marker written by `publishing`."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def archive_incomplete_output(spark: SparkSession, path: str) -> None:
    """Move anything at `path` to a hidden sibling path so that an incomplete write can be retried."""
    if exists(spark, path):
        _rename(spark, path, _make_hidden_sibling_path(path, "unfinished"))


def _make_hidden_sibling_path(path: str, label: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, f"_{label}-{name}-{uuid.uuid4().hex}")


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")
