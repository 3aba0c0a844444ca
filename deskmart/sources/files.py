"""Lightweight metadata operations for any Hadoop-compatible file system. None of them read a full table."""

import uuid
from collections.abc import Iterator
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob. Intended for patterns with few matches."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path that matches a glob, or None if nothing matches."""
    file_system, hadoop_path = _resolve(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    return statuses[-1].getPath().toString() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def to_metadata_file_path(spark: SparkSession, uri: str) -> str:
    """Convert a URI from ``inputFiles`` to the format used in ``_metadata.file_path``."""
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    return path_class(path_class(unquote(uri)).toString()).toUri().toString()


def read_blocks(spark: SparkSession, uri: str, size: int = 512) -> Iterator[bytes]:
    """Yield blocks of a file from ``inputFiles``, decompressed as in a Spark scan, to inspect its leading bytes."""
    file_system, hadoop_path = _resolve(spark, unquote(uri))
    if not file_system.getFileStatus(hadoop_path).getLen():
        return
    codecs = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
    )
    stream = codecs.createInputStream(spark._jsc.hadoopConfiguration(), hadoop_path)
    try:
        while block := bytes(stream.readNBytes(size)):
            yield block
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a file to a new path on the same file system, creating parent directories as needed."""
    (file_system, source), (_, target) = _resolve(spark, path), _resolve(
        spark, destination
    )
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Could not move {path} to {destination}")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing and renaming a temporary file. ``path`` must not already exist."""
    file_system, hadoop_path = _resolve(spark, path)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"Another writer has published {path}")
