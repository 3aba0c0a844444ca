"""Helpers for starting streaming queries and writing their micro-batches idempotently."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from deskmart.operators.ordering import latest_per_key
from deskmart.sources.published import PublishedTable, Version

_SETTING_LOCK = threading.Lock()


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that resumes from its checkpoint in ``output_dir``."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def result_table(spark: SparkSession, output_dir: str) -> PublishedTable:
    """Return the result table of a streaming job."""
    return PublishedTable(spark, f"{output_dir}/result")


def has_batch(version: Version | None, batch_id: int) -> bool:
    """Return whether this micro-batch is already committed, since Spark may replay it after a restart."""
    return version is not None and version.notes.get("batch_id", -1) >= batch_id


def start_incremental_merge(
    stream_df: DataFrame,
    template_df: DataFrame,
    merge_batch: Callable[[DataFrame, int, PublishedTable], None],
    output_dir: str,
    trigger_interval: str | None,
    **notes: object,
) -> StreamingQuery:
    """Start a query that merges each micro-batch into the result table exactly once.

    The table starts empty, with the schema of ``template_df``. ``merge_batch`` must record the batch id in the
    version's notes when it publishes.
    """
    spark = stream_df.sparkSession
    table = result_table(spark, output_dir)
    if table.current() is None:
        table.create(template_df.schema, batch_id=-1, **notes)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        target_table = result_table(batch_df.sparkSession, output_dir)
        if has_batch(target_table.current(), batch_id):
            # A stateful stream commits its state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            merge_batch(batch_df, batch_id, target_table)

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        output_dir,
        trigger_interval,
    )


def start_upserting(
    agg_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    trigger_interval: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate by appending only the groups updated in each micro-batch.

    ``state_partitions`` is fixed when the stream first starts, and every partition is committed in every batch.
    The default of one per core suits low-cardinality aggregates.
    """
    spark = agg_df.sparkSession

    def upsert(updates_df: DataFrame, batch_id: int, table: PublishedTable) -> None:
        table.append(
            updates_df.withColumn("batch_id", lit(batch_id).cast("long")),
            batch_id=batch_id,
        )
        table.compact(
            lambda df: latest_per_key(df, keys, "batch_id").select(df.columns)
        )

    template_df = agg_df.withColumn("batch_id", lit(0).cast("long"))
    with _shuffle_partitions(
        spark, state_partitions or spark.sparkContext.defaultParallelism
    ):
        return start_incremental_merge(
            agg_df, template_df, upsert, output_dir, trigger_interval, keys=list(keys)
        )


def read_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a streaming KPI as of its last committed micro-batch. Safe to call while the stream runs."""
    table = result_table(spark, output_dir)
    version = table.current()
    df = table.read(version)
    if len(version.folders) > 1:
        df = latest_per_key(df, version.notes["keys"], "batch_id")
    return df.drop("batch_id")


@contextmanager
def _shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    conf_key = "spark.sql.shuffle.partitions"
    with _SETTING_LOCK:
        original_value = spark.conf.get(conf_key)
        spark.conf.set(conf_key, count)
        try:
            yield
        finally:
            spark.conf.set(conf_key, original_value)
