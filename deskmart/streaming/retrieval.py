"""Streaming jobs that answer incoming questions and update the search index as manuals change."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deskmart import schemas
from deskmart.operators.answers import (
    DEFAULT_POLICY,
    AnswerPolicy,
    audit_records,
    once_each,
)
from deskmart.plans.answering import (
    ANSWERS,
    AUDIT_LOG,
    SearchIndex,
    file_questions,
    screen,
    store_answers,
)
from deskmart.search.encoders import Encoder
from deskmart.search.manual_index import ManualIndex
from deskmart.sources import files
from deskmart.streaming import sinks


def start_answering(
    questions: DataFrame,
    get_index: Callable[[], SearchIndex],
    output_dir: str,
    policy: AnswerPolicy = DEFAULT_POLICY,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Answer and audit each question exactly once, even if it arrives late or is redelivered.

    The streaming state holds the question IDs seen so far. Each micro-batch writes to directories named after its
    ID, so a replay completes missing output without creating duplicates. ``get_index`` is called for each
    micro-batch, which lets a running stream pick up a refreshed index.
    """

    def answer_batch(batch_df: DataFrame, batch_id: int) -> None:
        index = get_index()
        batch_name = f"batch-{batch_id:010d}"
        batch_dir = f"{output_dir}/batches/{batch_name}"
        audit_dir = f"{output_dir}/{AUDIT_LOG}/{batch_name}"
        accepted = file_questions(screen(batch_df, index), batch_dir).filter("accepted")
        if files.exists(batch_df.sparkSession, f"{audit_dir}/_SUCCESS"):
            return
        answers = store_answers(accepted, index, policy, batch_dir)
        audit_records(answers).write.json(audit_dir, mode="overwrite")

    locally_deduplicated = questions.mapInArrow(_deduplicate_locally, questions.schema)
    return sinks.start(
        once_each(locally_deduplicated).writeStream.foreachBatch(answer_batch),
        output_dir,
        trigger_interval,
    )


def read_answers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the answers that ``start_answering`` has written so far."""
    pattern = f"{output_dir}/batches/*/{ANSWERS}"
    return spark.read.schema(schemas.ANSWERS).parquet(
        *([pattern] if files.last_match(spark, pattern) else [])
    )


def start_index_updates(
    changes: DataFrame,
    index_root: str,
    encoder: Encoder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge changes to the manuals into an existing index, even if they arrive out of order.

    The index stores the latest change for each path, including deletions, so the stream is stateless and
    replaying a micro-batch is a no-op.
    """
    ManualIndex(changes.sparkSession, index_root).require(encoder)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ManualIndex(batch_df.sparkSession, index_root).merge(batch_df, encoder)

    return sinks.start(
        changes.writeStream.foreachBatch(merge_batch), index_root, trigger_interval
    )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``question_id`` before the shuffle.

    Streaming deduplication runs only after the shuffle, so a burst of redeliveries would otherwise go to one task.
    """
    for batch in batches:
        yield batch.take(np.unique(batch["question_id"], return_index=True)[1])
