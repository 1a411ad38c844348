"""Hadoop FileSystem helpers for directories and small files on local disk, HDFS or object storage."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tallyward.session import java_class


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return sorted entry names, excluding hidden ones that Spark ignores. Empty if the directory does not exist."""
    return sorted(_iter_visible_names(spark, directory))


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a directory containing more than hidden or metadata files."""
    return any(_iter_visible_names(spark, path))


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that equivalent paths compare equal."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a check config or a SQL model."""
    filesystem, hadoop_path = resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file by writing to a temporary path and renaming it, so readers never see a partial write."""
    filesystem, hadoop_path = resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}")
    stream = filesystem.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not filesystem.rename(temp_path, hadoop_path):
        raise OSError(f"could not write {path}")


def _iter_visible_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Like ``list_names``, but yield names lazily without sorting."""
    filesystem, hadoop_path = resolve(spark, path)
    if filesystem.exists(hadoop_path):
        names = (
            status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
        )
        yield from (name for name in names if not name.startswith(("_", ".")))
