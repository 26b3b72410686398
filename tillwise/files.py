"""File utilities built on the Hadoop FileSystem API, so they work on any Spark-writable storage."""

import posixpath
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """Path, size and modification time of a file or directory."""

    path: str
    size: int
    modified: int


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[FileInfo]:
    """List the files and directories that match a glob pattern, sorted by path."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        FileInfo(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in fs.globStatus(hadoop_path) or []
    )


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, without a JVM round trip per file."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    path_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    return sorted(path_seq.mkString("\n").split("\n"))


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, failing if it already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under `parent` that is deleted when the application exits."""
    path = f"{parent}/tillwise-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path, then rename it to `target` once the write succeeds.

    Readers never see partial output. The previous version is archived under `_previous`.
    """
    parent, name = posixpath.split(target.rstrip("/"))
    versioned_name = (
        f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}-{name}"
    )
    staging_path = posixpath.join(parent, "_staging", versioned_name)
    yield staging_path
    if exists(spark, target):
        _rename(spark, target, posixpath.join(parent, "_previous", versioned_name))
    _rename(spark, staging_path, target)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    fs.mkdirs(fs.makeQualified(target_path).getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")
