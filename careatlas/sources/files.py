"""Metadata and small-file operations on any Hadoop file system available to the session."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path parts with slashes, leaving a URI scheme intact."""
    return "/".join([str(folder).rstrip("/"), *parts])


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory. Some stores reject lookups of paths under a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files in a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its URI scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_same_location(spark: SparkSession, first_path: str, second_path: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    return absolute_path(spark, first_path) == absolute_path(spark, second_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, join_path(literal_path(str(folder)), pattern)
    )
    depth = pattern.count("/") + 1
    statuses = file_system.globStatus(hadoop_path) or []
    return sorted(
        "/".join(status.getPath().toString().split("/")[-depth:]) for status in statuses
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raise ``FileExistsError`` if it already exists."""
    folder, _, name = path.rpartition("/")
    temp_path = join_path(folder, f"_{name}-{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    file_system, target = resolve_hadoop_path(spark, path)
    _, source = resolve_hadoop_path(spark, temp_path)
    if file_system.exists(target) or not file_system.rename(source, target):
        file_system.delete(source, False)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
