"""Reader for the knowledge base, a directory tree of Markdown files.

Spark's file listing skips empty files and names that start with ``_`` or ``.``, but these are valid manuals in a
knowledge base. Tasks therefore traverse the tree breadth-first using PyArrow's file systems, which support shared
mounts, HDFS, S3, Google Cloud Storage and Azure.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from deskmart.operators.chunking import MANUAL_SUFFIX
from deskmart.operators.sizing import estimate_task_count
from deskmart.sources import files, scratch

_LISTING_SCHEMA = "file_path string, modified_at timestamp, is_folder boolean"
_BATCH_BYTES = 16 << 20


def list_manuals(spark: SparkSession, manuals_dir: str) -> DataFrame:
    """Recursively list ``*.md`` files as ``(file_path, modified_at, file_bytes)``, with relative paths.

    A file is opened only if ``file_bytes`` is selected, and the value is null if the file is unreadable. A directory
    that cannot be listed raises an error, since there is no way to tell which files were missed.
    """
    root_uri = quote(
        re.sub("^s3a:", "s3:", files.qualify_path(spark, manuals_dir)), safe=":/@"
    )

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        for parent in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            entries = [
                (
                    f"{parent}/{entry.base_name}".lstrip("/"),
                    entry.mtime,
                    entry.type == FileType.Directory,
                )
                for entry in file_system.get_file_info(
                    FileSelector(f"{base_path}/{parent}")
                )
                if entry.type == FileType.Directory
                or entry.base_name.endswith(MANUAL_SUFFIX)
            ]
            if entries:
                paths, mtimes, directory_flags = map(list, zip(*entries))
                mtimes = pa.array(mtimes, pa.timestamp("us", "UTC"))
                yield pa.record_batch(
                    {
                        "file_path": paths,
                        "modified_at": mtimes,
                        "is_folder": directory_flags,
                    }
                )

    @arrow_udf("binary")
    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        for paths in batches:
            buffer, buffered_bytes = [], 0
            for path in paths.to_pylist():
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.array(buffer, pa.binary())
                    buffer, buffered_bytes = [], 0
                buffer.append(_read(file_system, f"{base_path}/{path}"))
                buffered_bytes += len(buffer[-1] or b"")
            yield pa.array(buffer, pa.binary())

    all_entries = None
    parents = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    while True:
        children = scratch.stage(parents.mapInArrow(list_children, _LISTING_SCHEMA))
        all_entries = children if all_entries is None else all_entries.union(children)
        if children.filter("is_folder").isEmpty():
            break
        parents = children.filter("is_folder").repartition(
            estimate_task_count(children), "file_path"
        )
    listing = (
        all_entries.filter("NOT is_folder")
        .drop("is_folder")
        .repartition(estimate_task_count(all_entries), "file_path")
    )
    return listing.withColumn("file_bytes", read_contents("file_path"))


def read_manuals(listing: DataFrame) -> DataFrame:
    """Materialize the output of ``list_manuals`` so that each file is read only once."""
    return scratch.stage(listing)


def _read(file_system: FileSystem, path: str) -> bytes | None:
    try:
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except OSError:
        return None
