"""Append-only audit log, stored as a directory tree of JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession

from deskmart import schemas


def append_records(records: DataFrame, log_dir: str) -> None:
    """Append records as new files, with structured citations and unescaped Unicode."""
    records.write.json(log_dir, mode="append")


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read all audit records written by batch and streaming jobs."""
    return spark.read.schema(schemas.AUDIT_RECORDS).json(
        log_dir, recursiveFileLookup=True
    )


def stream_log(
    spark: SparkSession, log_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream audit records as they are appended."""
    reader = spark.readStream.schema(schemas.AUDIT_RECORDS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(log_dir, recursiveFileLookup=True)
