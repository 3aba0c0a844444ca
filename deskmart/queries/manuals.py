"""Chunking, indexing and index maintenance for the landed manuals."""

from pyspark.sql import DataFrame, SparkSession

from deskmart.operators import chunking
from deskmart.operators.chunking import Chunking
from deskmart.operators.sizing import repartition_small_scan
from deskmart.plans import indexing
from deskmart.search import clustering
from deskmart.search.encoders import DEFAULT_ENCODER, Encoder
from deskmart.search.exact import search_vectors
from deskmart.search.manual_index import ManualIndex
from deskmart.sources import scratch
from deskmart.sources.feeds import read_feed
from deskmart.sources.published import PublishedTable

CHUNKINGS_TO_COMPARE = (
    Chunking(250, 25),
    Chunking(500, 0),
    Chunking(500, 50),
    Chunking(500, 500),
    Chunking(1000, 100),
)


def chunk_kb_files(
    spark: SparkSession, data_dir: str, index_root: str | None = None
) -> DataFrame:
    """Split each manual into overlapping, numbered chunks and write them to the chunk store."""
    index_root = index_root or scratch.new_folder(spark, "index")
    indexing.store_chunks(spark, read_feed(spark, data_dir, "kb_files"), index_root)
    return indexing.get_chunk_store(spark, index_root).read()


def chunking_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare index size and short-chunk counts across five chunk size and overlap configurations."""
    return chunking.compare_chunkings(
        repartition_small_scan(read_feed(spark, data_dir, "kb_files")),
        CHUNKINGS_TO_COMPARE,
    )


def refresh_kb_index(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = DEFAULT_ENCODER,
    index_root: str | None = None,
) -> DataFrame:
    """Rebuild the search index from all manuals."""
    return build_index(spark, data_dir, encoder, index_root).chunks().drop("change_id")


def stale_index_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report manuals whose chunks are affected by pending changes, with the number of chunks to embed."""
    return chunking.stale_manuals(
        read_feed(spark, data_dir, "kb_files"), read_feed(spark, data_dir, "kb_changes")
    )


def merge_kb_changes(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = DEFAULT_ENCODER,
    index_root: str | None = None,
) -> DataFrame:
    """Build the index, merge the change feed into it, and return the resulting chunks."""
    index = build_index(spark, data_dir, encoder, index_root)
    index.merge(read_feed(spark, data_dir, "kb_changes"), encoder)
    return index.chunks().select("file_path", "fragmento", "texto", "change_id")


def cluster_index_chunks(
    spark: SparkSession,
    data_dir: str,
    subjects: int = 16,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster the indexed chunks by embedding, save the centroids, and return the cluster assignments."""
    output_dir = output_dir or scratch.new_folder(spark, "subjects")
    assignments, centroids = clustering.cluster(
        search_vectors(read_feed(spark, data_dir, "kb_index"), "chunk_id"), subjects
    )
    PublishedTable(spark, f"{output_dir}/centres").replace(centroids)
    return assignments


def build_index(
    spark: SparkSession, data_dir: str, encoder: Encoder, index_root: str | None = None
) -> ManualIndex:
    """Index the landed manuals at ``index_root``, defaulting to a new scratch directory."""
    index = ManualIndex(spark, index_root or scratch.new_folder(spark, "index"))
    indexing.refresh_index(
        spark, read_feed(spark, data_dir, "kb_files"), index.root, encoder
    )
    return index
