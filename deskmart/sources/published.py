"""Versioned tables with atomic commits, used for KPI snapshots, search indexes and running totals.

Spark's overwrite mode deletes the old files before writing the new ones, which exposes partial results. Here every
write goes to a new directory and is committed by a small numbered manifest listing the table's directories. An
interrupted run leaves the previous version current. Each table supports one writer at a time. Old versions stay on
disk; their data may be expired, but their manifests must be retained.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskmart.sources import files

# Compaction merges this many directories of one level into a single directory of the next level.
FOLDERS_PER_LEVEL = 8


@dataclass(frozen=True)
class Version:
    """A table snapshot and its writer-supplied commit metadata (``notes``).

    ``folders`` maps each data directory, oldest first, to its compaction level: 0 when newly appended, and None
    when written by ``replace``, in which case it is never compacted.
    """

    number: int
    folders: dict[str, int | None]
    schema: dict[str, Any]
    notes: dict[str, Any]


@dataclass(frozen=True)
class PublishedTable:
    """A versioned table under ``root`` whose writes are committed atomically."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    partition_by: str | None = None

    def current(self) -> Version | None:
        """Return the latest committed version, if any. Uses binary search, as version numbers are contiguous."""

        def is_missing(version_number: int) -> bool:
            return not files.exists(self.spark, self._manifest(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return self.version(latest_number) if latest_number else None

    def version(self, version_number: int) -> Version:
        """Load a version from its manifest."""
        return Version(
            **json.loads(files.read_text(self.spark, self._manifest(version_number)))
        )

    def read(
        self, version: Version | None = None, folder_slice: slice = slice(None)
    ) -> DataFrame:
        """Read a version (the current one by default), optionally limited to a slice of its directories."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published at {self.root}")
        reader = self.spark.read.format(self.file_format).schema(
            StructType.fromJson(version.schema)
        )
        paths = [
            f"{self.root}/{folder}" for folder in list(version.folders)[folder_slice]
        ]
        # Spark's partition discovery supports only one root directory at a time.
        return (
            reduce(DataFrame.union, map(reader.load, paths))
            if self.partition_by and paths
            else reader.load(paths)
        )

    def create(self, schema: StructType, **notes: Any) -> Version:
        """Publish an empty version."""
        return self._commit(Version(self._next_number(), {}, schema.jsonValue(), notes))

    def replace(self, df: DataFrame, **notes: Any) -> Version:
        """Publish a version that contains only ``df``."""
        return self._publish(df, {}, None, notes)

    def append(
        self, df: DataFrame, onto: Version | None = None, **notes: Any
    ) -> Version:
        """Publish a version that adds ``df`` and ``notes`` to ``onto``, which defaults to the current version."""
        base_version = onto or self.current() or self.create(df.schema)
        return self._publish(df, base_version.folders, 0, base_version.notes | notes)

    def compact(self, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Merge the latest appended directories with ``merge_fn`` once there are ``FOLDERS_PER_LEVEL`` of them.

        Only directories of the same level are merged, so after n appends each row has been rewritten O(log n)
        times and a reader lists O(log n) directories.
        """
        version = self.current()
        while version:
            folders = list(version.folders.items())
            levels = [level for _, level in folders[-FOLDERS_PER_LEVEL:]]
            if len(levels) < FOLDERS_PER_LEVEL or len(set(levels)) > 1:
                return
            merged_df = merge_fn(self.read(version, slice(-FOLDERS_PER_LEVEL, None)))
            retained_folders = dict(folders[:-FOLDERS_PER_LEVEL])
            version = self._publish(
                merged_df, retained_folders, levels[0] + 1, version.notes
            )

    def _next_number(self) -> int:
        latest_version = self.current()
        return latest_version.number + 1 if latest_version else 1

    def _publish(
        self,
        df: DataFrame,
        retained_folders: dict,
        level: int | None,
        notes: dict[str, Any],
    ) -> Version:
        version_number = self._next_number()
        folder = f"data/{version_number:010d}-{uuid.uuid4().hex[:8]}"
        df.write.format(self.file_format).save(
            f"{self.root}/{folder}", partitionBy=self.partition_by
        )
        return self._commit(
            Version(
                version_number,
                retained_folders | {folder: level},
                df.schema.jsonValue(),
                notes,
            )
        )

    def _commit(self, version: Version) -> Version:
        files.write_text_atomically(
            self.spark, self._manifest(version.number), json.dumps(asdict(version))
        )
        return version

    def _manifest(self, version_number: int) -> str:
        return f"{self.root}/versions/{version_number:010d}.json"
