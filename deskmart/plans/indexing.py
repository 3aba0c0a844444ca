"""Rebuild the search index from the manuals: first the chunk store, then the embeddings."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from deskmart.operators.chunking import (
    DEFAULT_CHUNKING,
    Chunking,
    chunk_manuals,
    is_manual_path,
)
from deskmart.operators.sizing import repartition_small_scan
from deskmart.search.encoders import Encoder
from deskmart.search.manual_index import IndexCounts, ManualIndex
from deskmart.sources import files
from deskmart.sources.manuals import list_manuals, read_manuals
from deskmart.sources.published import PublishedTable

logger = logging.getLogger(__name__)


def get_chunk_store(spark: SparkSession, root: str) -> PublishedTable:
    """Return the JSON Lines table that holds the chunks of all manuals."""
    return PublishedTable(spark, f"{root}/chunks", "json")


def get_unreadable_files_report(spark: SparkSession, root: str) -> PublishedTable:
    """Return the JSON Lines table of manual paths that the last chunking run could not read."""
    return PublishedTable(spark, f"{root}/unreadable", "json")


def store_chunks(
    spark: SparkSession,
    manuals: str | DataFrame,
    root: str,
    chunking: Chunking = DEFAULT_CHUNKING,
) -> bool:
    """Overwrite the chunk store under ``root``, or return False without writing if the manuals directory is missing.

    ``manuals`` is a directory tree, or a DataFrame of files with ``file_path``, ``modified_at`` and ``file_bytes``.
    """
    manual_files = _load_manuals(spark, manuals)
    if manual_files is None:
        return False
    provenance = _build_provenance(manual_files, chunking)
    source = read_manuals(manual_files) if isinstance(manuals, str) else manual_files
    report = get_unreadable_files_report(spark, root)
    unreadable = report.read(
        report.replace(source.filter(col("file_bytes").isNull()).select("file_path"))
    )
    if not unreadable.isEmpty():
        logger.warning(
            "Some manuals could not be read; they are listed at %s", report.root
        )
    get_chunk_store(spark, root).replace(
        chunk_manuals(repartition_small_scan(source), chunking), **provenance
    )
    return True


def refresh_index(
    spark: SparkSession,
    manuals: str | DataFrame,
    root: str,
    encoder: Encoder,
    chunking: Chunking = DEFAULT_CHUNKING,
) -> IndexCounts:
    """Chunk the manuals, embed the stored chunks and replace the entire index under ``root``.

    The existing index remains active if there are no chunks or the run fails. If a previous run stopped after
    writing the chunk store and the manuals and chunking settings are unchanged, resume at the embedding step.
    """
    manual_files = _load_manuals(spark, manuals)
    if manual_files is None:
        return IndexCounts()
    store = get_chunk_store(spark, root)
    index = ManualIndex(spark, root)
    chunks_version = store.current()
    index_version = index.table.current()
    is_pending = chunks_version and (
        index_version is None
        or index_version.notes.get("chunks_version") != chunks_version.number
    )
    if not (
        is_pending and chunks_version.notes == _build_provenance(manual_files, chunking)
    ):
        store_chunks(spark, manuals, root, chunking)
        chunks_version = store.current()

    chunks = store.read(chunks_version)
    if index_version and chunks.isEmpty():
        logger.warning(
            "The manuals gave no chunks; the index at %s stays as it is", root
        )
        return IndexCounts()
    counts = index.rebuild(
        chunks, encoder, chunking, chunks_version=chunks_version.number
    )
    logger.info(
        "%d chunks, %d vectors from %s", counts.chunks, counts.vectors, encoder.name
    )
    return counts


def _load_manuals(spark: SparkSession, manuals: str | DataFrame) -> DataFrame | None:
    if isinstance(manuals, DataFrame):
        return manuals.filter(is_manual_path())
    if files.exists(spark, manuals):
        return list_manuals(spark, manuals)
    logger.warning("There is no folder of manuals at %s", manuals)
    return None


def _build_provenance(manual_files: DataFrame, chunking: Chunking) -> dict[str, object]:
    """Build the chunk store's provenance: the chunking settings and a hash of file paths and modification times."""
    listing_hash = manual_files.agg(
        bit_xor(xxhash64("file_path", "modified_at"))
    ).first()[0]
    return {"chunking": asdict(chunking), "listing": listing_hash}
