"""Streaming jobs over the landed feeds.

Each job processes all available files and returns its persisted result. When rerun with the same
``output_dir``, it resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from deskmart.functions.citations import format_citations
from deskmart.functions.times import format_iso_seconds
from deskmart.operators.billing import GROUP_COLUMNS
from deskmart.plans.answering import SearchIndex
from deskmart.queries import inputs
from deskmart.queries.manuals import build_index
from deskmart.search.encoders import DEFAULT_ENCODER, Encoder
from deskmart.search.manual_index import ManualIndex
from deskmart.sources import scratch
from deskmart.sources.feeds import read_feed, stream_feed
from deskmart.streaming import kpis, retrieval, sinks


def stream_recurrence_30d(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the recurrence KPI from the visit stream, handling out-of-order visits."""
    output_dir = output_dir or scratch.new_folder(spark, "recurrence")
    kpis.start_recurrence(
        stream_feed(spark, data_dir, "raw_visits"), output_dir
    ).awaitTermination()
    return sinks.read_result(spark, output_dir)


def stream_value_by_segment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update completed-visit billing per segment and city from the visit stream."""
    output_dir = output_dir or scratch.new_folder(spark, "segment-value")
    visits = stream_feed(spark, data_dir, "raw_visits")
    kpis.start_segment_value(
        visits, inputs.customers(spark, data_dir), output_dir
    ).awaitTermination()
    kpi = sinks.read_result(spark, output_dir)
    return kpi.select(
        *GROUP_COLUMNS, "n_pairs", "total_facturado", "promedio_score_crediticio"
    )


def stream_platform_latency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the hourly latency KPI from the event stream."""
    output_dir = output_dir or scratch.new_folder(spark, "platform-latency")
    kpis.start_platform_latency(
        stream_feed(spark, data_dir, "raw_events"), output_dir
    ).awaitTermination()
    return sinks.read_result(spark, output_dir)


def stream_latest_latency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the latest latency per route from the request stream."""
    output_dir = output_dir or scratch.new_folder(spark, "latest-latency")
    kpis.start_latest_latency(
        stream_feed(spark, data_dir, "api_requests"), output_dir
    ).awaitTermination()
    return sinks.read_result(spark, output_dir)


def stream_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer and audit each incoming question exactly once."""
    output_dir = output_dir or scratch.new_folder(spark, "answers")
    index = SearchIndex(read_feed(spark, data_dir, "kb_index"))
    retrieval.start_answering(
        stream_feed(spark, data_dir, "questions"), lambda: index, output_dir
    ).awaitTermination()
    return retrieval.read_answers(spark, output_dir).select(
        "question_id",
        format_iso_seconds("asked_at").alias("ts"),
        "respuesta",
        format_citations("citas").alias("citas"),
    )


def stream_kb_index(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = DEFAULT_ENCODER,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge possibly out-of-order changes into the index and return chunk statistics per manual."""
    index = ManualIndex(spark, output_dir or scratch.new_folder(spark, "index"))
    if index.table.current() is None:
        build_index(spark, data_dir, encoder, index.root)
    retrieval.start_index_updates(
        stream_feed(spark, data_dir, "kb_changes"), index.root, encoder
    ).awaitTermination()
    return (
        index.chunks()
        .groupBy("file_path", "change_id")
        .agg(
            count("*").cast("int").alias("n_chunks"),
            F.sum(length("texto")).alias("total_chars"),
        )
    )
