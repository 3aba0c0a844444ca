"""Persistent search index for the manuals, with incremental updates.

A rebuild publishes all chunks as a new version. A merge appends only the chunks of changed manuals, tagged with
their change id; readers keep the rows with the highest change id per path. Deleting a manual writes a tombstone
row with a null ``fragmento``, so a late-arriving older edit cannot restore it.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from deskmart.operators.chunking import (
    Chunking,
    chunk_key,
    chunk_slots,
    winning_changes,
)
from deskmart.operators.sizing import prefilter_by_changed_keys, estimate_task_count
from deskmart.operators.skew import skew_join
from deskmart.search.encoders import Encoder, embed
from deskmart.sources import scratch
from deskmart.sources.published import PublishedTable, Version


class IndexUnavailableError(RuntimeError):
    """Raised when the index is missing, is empty or was built with a different encoder."""


@dataclass(frozen=True)
class IndexCounts:
    """Chunk and vector counts from a rebuild. A chunk with no encodable content has no vector."""

    chunks: int = 0
    vectors: int = 0


@dataclass(frozen=True)
class ManualIndex:
    """Chunks and their embeddings, stored under ``root`` with the encoder's name and dimension."""

    spark: SparkSession
    root: str

    @property
    def table(self) -> PublishedTable:
        """The underlying table, including superseded rows."""
        return PublishedTable(self.spark, f"{self.root}/vectors")

    def require(self, encoder: Encoder | None = None) -> Version:
        """Return the current version, validating that it exists and was built with ``encoder``, if given."""
        version = self.table.current()
        if version is None:
            raise IndexUnavailableError(f"No index has been built at {self.root}")
        index_encoder = (version.notes["encoder"], version.notes["dimension"])
        if encoder and index_encoder != (encoder.name, encoder.dimension):
            raise IndexUnavailableError(
                f"The index was built with {index_encoder}, not {(encoder.name, encoder.dimension)}"
            )
        return version

    def chunks(self) -> DataFrame:
        """Return the current chunks as ``(file_path, archivo, fragmento, texto, change_id, embedding)``."""
        version = self.require()
        df = self.table.read(version)
        if len(version.folders) > 1:
            df = _filter_to_latest_change(df, self._merged(version))
        return df.filter(col("fragmento").isNotNull())

    def searchable(self) -> DataFrame:
        """Return the current chunks with the ``chunk_id`` column required for search."""
        return self.chunks().withColumn("chunk_id", chunk_key())

    def rebuild(
        self,
        chunks: DataFrame,
        encoder: Encoder,
        chunking: Chunking,
        **metadata: object,
    ) -> IndexCounts:
        """Embed ``chunks`` and replace the entire index with them."""
        base_chunks = chunks.withColumn("change_id", lit(None).cast("long"))
        observation = Observation()
        counts = (count("*").alias("chunks"), count("embedding").alias("vectors"))
        embedded = _embed_chunks(base_chunks, encoder).observe(observation, *counts)
        self.table.replace(
            embedded,
            encoder=encoder.name,
            dimension=encoder.dimension,
            chunking=asdict(chunking),
            **metadata,
        )
        return IndexCounts(**observation.get)

    def merge(self, changes: DataFrame, encoder: Encoder) -> None:
        """Apply the latest change for each path, unless the index already has that change or a newer one.

        Embeddings are reused for chunk text already indexed for the same manual, so only new text is embedded.
        """
        version = self.require(encoder)
        latest_changes = winning_changes(changes)
        if len(version.folders) > 1:
            joined = latest_changes.join(
                _get_latest_change_ids(self._merged(version)), "file_path", "left"
            )
            latest_changes = joined.filter("in_force IS NULL OR change_id > in_force")
        with scratch.cached(latest_changes):
            # count() materializes the cache, giving Spark the statistics to decide whether to broadcast the paths.
            if latest_changes.count():
                self._append(latest_changes, version, encoder)
        self.table.compact(lambda deltas: _filter_to_latest_change(deltas, deltas))

    def _append(self, changes: DataFrame, version: Version, encoder: Encoder) -> None:
        chunks = chunk_slots(
            changes, Chunking(**version.notes["chunking"]), carry=["change_id"]
        )
        existing = prefilter_by_changed_keys(
            self.table.read(version), changes, "file_path"
        ).dropDuplicates(["file_path", "texto"])
        reusable = existing.select(
            "file_path", "texto", "embedding", lit(True).alias("is_known")
        )
        with scratch.cached(
            chunks.join(reusable, ["file_path", "texto"], "left")
        ) as joined:
            reused_chunks = joined.filter("is_known").select(
                *chunks.columns, "embedding"
            )
            new_chunks = joined.filter("is_known IS NULL").select(chunks.columns)
            self.table.append(reused_chunks.union(_embed_chunks(new_chunks, encoder)))

    def _merged(self, version: Version) -> DataFrame:
        """Return the rows appended by merges since the last rebuild."""
        return self.table.read(version, slice(1, None))


def _get_latest_change_ids(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("file_path").agg(F.max("change_id").alias("in_force"))


def _filter_to_latest_change(df: DataFrame, deltas: DataFrame) -> DataFrame:
    # Stage the changed paths so Spark knows their size. They can usually be broadcast, avoiding an index shuffle.
    joined = skew_join(
        df, scratch.stage(_get_latest_change_ids(deltas)), "file_path", "left"
    )
    return joined.filter("change_id <=> in_force").drop("in_force")


def _embed_chunks(chunks: DataFrame, encoder: Encoder) -> DataFrame:
    # Encoding is the expensive step, so repartition first to avoid skew from very large manuals.
    return embed(
        chunks.repartition(estimate_task_count(chunks), "file_path", "fragmento"),
        "texto",
        encoder,
    )
