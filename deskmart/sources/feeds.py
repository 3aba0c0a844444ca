"""Readers for raw Parquet feeds landed at ``<data_dir>/<feed>.parquet``, which can be a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from deskmart import schemas

# Feeds store UTC timestamps without a time zone. Declaring them as TIMESTAMP yields the correct instants.
FEEDS = {
    "raw_visits": schemas.RAW_VISITS,
    "visit_updates": schemas.VISIT_UPDATES,
    "raw_customers": schemas.RAW_CUSTOMERS,
    "raw_events": schemas.RAW_EVENTS,
    "kb_files": schemas.MANUAL_FILES,
    "kb_changes": schemas.MANUAL_CHANGES,
    "kb_index": schemas.INDEXED_CHUNKS,
    "questions": schemas.QUESTIONS,
    "labelled_questions": schemas.LABELLED_QUESTIONS,
    "ask_audit": schemas.AUDIT_HISTORY,
    "api_requests": schemas.REQUESTS,
}


def feed_path(data_dir: str, feed: str) -> str:
    """Return the landing path for a feed."""
    return f"{data_dir}/{feed}.parquet"


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the entire feed using its declared schema."""
    return spark.read.schema(FEEDS[feed]).parquet(feed_path(data_dir, feed))


def stream_feed(
    spark: SparkSession, data_dir: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed as a file stream."""
    reader = spark.readStream.schema(FEEDS[feed])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source accepts a single file only as a glob, so wrap the feed name in braces.
    return reader.parquet(feed_path(data_dir, "{" + feed + "}"))
