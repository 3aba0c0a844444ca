"""Streaming ingestion of app events into the warehouse event table, where views and retention apply to them."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from deskmart.operators.events import map_events
from deskmart.sources import exports, files, scratch
from deskmart.sources.outputs import write_output
from deskmart.sources.warehouse import DAY, EVENTS, Warehouse
from deskmart.streaming import sinks

_REJECTED = "rejected/arriving_events"


def start_event_load(
    records: DataFrame,
    warehouse: Warehouse,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append records from ``exports.stream_events`` as typed events, and quarantine lines that are not valid JSON.

    Writes are keyed by stream and batch ID, so a replay neither loses nor duplicates rows.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            files.read_text(warehouse.spark, f"{output_dir}/checkpoint/metadata")
        )["id"]
        with scratch.cached(batch_df):
            malformed_df = exports.unparsed_rows(batch_df)
            if malformed_df.count():
                write_output(
                    malformed_df, warehouse.folder(_REJECTED), f"{stream_id}-{batch_id}"
                )
            warehouse.append_once(
                EVENTS, map_events(exports.parsed_rows(batch_df)), stream_id, batch_id
            )

    return sinks.start(
        records.writeStream.foreachBatch(append_batch), output_dir, trigger_interval
    )


def read_malformed_records(warehouse: Warehouse) -> DataFrame:
    """Read the raw text of the lines quarantined as invalid JSON."""
    spark = warehouse.spark
    quarantine_dir = warehouse.folder(_REJECTED)
    reader = spark.read.schema(f"{exports.UNPARSED_RECORD} string").option(
        "recursiveFileLookup", True
    )
    return reader.parquet(
        *([quarantine_dir] if files.exists(spark, quarantine_dir) else [])
    )


def summarize_load(events: DataFrame) -> DataFrame:
    """Compute control totals per day partition and event name, for reconciliation with the producers' counts."""
    return events.groupBy(col(DAY).alias("event_day"), "event_name").agg(
        count("*").alias("n_events"),
        count("ip_origen").alias("n_with_ip"),
        F.sum("latencia_ms").alias("total_latency_ms"),
    )
