"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import PurePath

from pyspark.sql import SparkSession

from deskmart import schemas
from deskmart.plans import (
    answering,
    governance,
    indexing,
    ingestion,
    kpi_views,
    maintenance,
    snapshots,
    training_text,
    visit_updates,
)
from deskmart.queries.catalog import QUERIES
from deskmart.search.encoders import (
    DEFAULT_ENCODER,
    Encoder,
    onnx_encoder,
    sentence_encoder,
)
from deskmart.search.manual_index import ManualIndex
from deskmart.session import build_session
from deskmart.sources import audit_log, exports, files
from deskmart.sources.warehouse import EVENTS, VISITS, Warehouse
from deskmart.streaming.events import start_event_load
from deskmart.streaming.kpis import start_unanswered_share

Arguments = argparse.Namespace


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load the CSV and JSON exports into the warehouse and publish the KPI views."""
    options = ingestion.LoadOptions(
        args.strict, not args.single_line, tuple(args.time_format)
    )
    ingestion.ingest(spark, args.source_dir, args.namespace, options).show(
        truncate=False
    )


def upsert_visits(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet table of visit updates into the warehouse, and keep its stored KPIs current."""
    warehouse = Warehouse(spark, args.namespace)
    updates = spark.read.schema(schemas.VISIT_UPDATES).parquet(args.updates)
    visit_updates.upsert_visits(warehouse, updates)
    maintenance.refresh_kpis(warehouse)


def expire(spark: SparkSession, args: Arguments) -> None:
    """Drop the visit and event days that are past their retention, and keep the stored KPIs current."""
    warehouse = Warehouse(spark, args.namespace)
    for table in (VISITS, EVENTS):
        days = governance.drop_expired_partitions(
            warehouse, table, args.today, args.months
        )
        print(f"{table.name}: {len(days)} days expired")
    maintenance.refresh_kpis(warehouse)


def maintain(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet table of visit updates, expire old days, and show the refreshed KPIs."""
    updates = spark.read.schema(schemas.VISIT_UPDATES).parquet(args.updates)
    maintenance.maintain(
        Warehouse(spark, args.namespace), updates, args.today, args.months
    ).show(truncate=False)


def materialize(spark: SparkSession, args: Arguments) -> None:
    """Store the three KPI views as tables."""
    warehouse = Warehouse(spark, args.namespace)
    views = kpi_views.publish_views(warehouse)
    snapshots.materialize(
        spark,
        {view: spark.table(warehouse.identifier(view)) for view in views},
        args.kpi_dir,
    )


def recurrence(spark: SparkSession, args: Arguments) -> None:
    """Print the recurrence KPI as JSON Lines, from a snapshot that is at most an hour old."""
    kpi = snapshots.serve_recurrence(
        spark, args.kpi_dir, lambda: Warehouse(spark, args.namespace).read(VISITS)
    )
    for day in kpi.toLocalIterator():
        print(json.dumps(day.asDict()))


def publish_public_visits(spark: SparkSession, args: Arguments) -> None:
    """Publish a view of the visits without their identity documents."""
    warehouse = Warehouse(spark, args.namespace)
    secret = files.read_text(spark, args.secret_file).strip()
    governance.publish_public_visits(warehouse, warehouse.read(VISITS), secret)


def prepare_text(spark: SparkSession, args: Arguments) -> None:
    """Turn the exported visits' detail text into a vocabulary and encoded training data."""
    exports = (
        f"{args.source_dir}/{name}"
        for name in (ingestion.VISITS_FILE, ingestion.CUSTOMERS_FILE)
    )
    training_text.prepare_training_text(spark, *exports, args.output_dir)


def refresh_index(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the search index from a folder tree of Markdown manuals."""
    indexing.refresh_index(spark, args.manuals_dir, args.index, _create_encoder(args))


def merge_manuals(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet table of changes to the manuals into the index, embedding only those manuals."""
    changes = spark.read.schema(schemas.MANUAL_CHANGES).parquet(args.changes)
    ManualIndex(spark, args.index).merge(changes, _create_encoder(args))


def answer(spark: SparkSession, args: Arguments) -> None:
    """Answer a Parquet table of questions from an index."""
    questions = spark.read.schema(schemas.QUESTIONS).parquet(args.questions)
    encoder = None if args.own_vectors else _create_encoder(args)
    answering.answer_questions(questions, args.index, args.output_dir, encoder)


def ask(spark: SparkSession, args: Arguments) -> None:
    """Answer one question and print the answer with its citations as JSON."""
    question = spark.createDataFrame(
        [(time.time_ns(), datetime.now(UTC), args.question, None)], schemas.QUESTIONS
    )
    answered = answering.answer_questions(
        question, args.index, args.output_dir, _create_encoder(args)
    )
    reply = answered.select("respuesta", "citas").first()
    if reply is None:
        raise SystemExit("The question is empty or too long")
    print(json.dumps(reply.asDict(recursive=True), ensure_ascii=False))


def load_arriving_events(spark: SparkSession, args: Arguments) -> None:
    """Append the JSON Lines files of app events that arrive in a folder to the warehouse's event table."""
    records = exports.stream_events(spark, args.inbox)
    warehouse = Warehouse(spark, args.namespace)
    start_event_load(records, warehouse, args.output_dir, args.every).awaitTermination()


def watch_audit_log(spark: SparkSession, args: Arguments) -> None:
    """Keep the share of unanswered questions current as the audit log grows."""
    start_unanswered_share(
        audit_log.stream_log(spark, args.log), args.output_dir, args.every
    ).awaitTermination()


def catch_up(spark: SparkSession, args: Arguments) -> None:
    """Bring a streaming query's stored result up to date with the feed files landed since its last run."""
    QUERIES[args.name](spark, args.data_dir, output_dir=args.output_dir).show(
        truncate=60
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over landed Parquet feeds; show its first rows or write them all."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _create_encoder(args: Arguments) -> Encoder:
    if args.onnx_dir:
        return onnx_encoder(
            args.onnx_dir, args.model or PurePath(args.onnx_dir).name, args.dimension
        )
    return (
        sentence_encoder(args.model, args.dimension) if args.model else DEFAULT_ENCODER
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="deskmart")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        job: Callable[[SparkSession, Arguments], None], *positional: str
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(job)
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=summary
        )
        command.set_defaults(job=job)
        for name in positional:
            command.add_argument(name)
        return command

    load = add(ingest, "source_dir", "namespace")
    load.add_argument(
        "--strict",
        action="store_true",
        help="stop on malformed rows, bad times and fractional scores",
    )
    load.add_argument(
        "--single-line", action="store_true", help="no CSV cell holds a line break"
    )
    load.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="such as dd/MM/yyyy; repeatable",
    )
    add(upsert_visits, "updates", "namespace")
    for command in (add(expire, "namespace"), add(maintain, "updates", "namespace")):
        command.add_argument(
            "--today", type=date.fromisoformat, default=datetime.now(UTC).date()
        )
        command.add_argument("--months", type=int, default=governance.RETENTION_MONTHS)
    add(materialize, "namespace", "kpi_dir")
    add(recurrence, "namespace", "kpi_dir")
    add(publish_public_visits, "namespace", "secret_file")
    add(prepare_text, "source_dir", "output_dir")

    index_command = add(refresh_index, "manuals_dir", "index")
    answer_command = add(answer, "questions", "index", "output_dir")
    answer_command.add_argument(
        "--own-vectors",
        action="store_true",
        help="the questions bring their embeddings",
    )
    ask_command = add(ask, "question", "index", "output_dir")
    for command in (
        index_command,
        add(merge_manuals, "changes", "index"),
        answer_command,
        ask_command,
    ):
        command.add_argument(
            "--model", help="a sentence-transformers model; by default words are hashed"
        )
        command.add_argument(
            "--onnx-dir", help="run the model from its ONNX export in this folder"
        )
        command.add_argument(
            "--dimension",
            type=int,
            default=DEFAULT_ENCODER.dimension,
            help="the model's dimension",
        )

    event_command = add(load_arriving_events, "inbox", "namespace", "output_dir")
    for command in (event_command, add(watch_audit_log, "log", "output_dir")):
        command.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    stream_command = add(catch_up)
    stream_command.add_argument(
        "name", choices=[name for name in QUERIES if name.startswith("stream_")]
    )
    stream_command.add_argument("data_dir")
    stream_command.add_argument("output_dir")

    query_command = add(query)
    query_command.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help=", ".join(sorted(QUERIES))
    )
    query_command.add_argument("data_dir")
    query_command.add_argument(
        "--output", help="a new folder for the result, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("deskmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"deskmart {args.job.__name__}", args.local_cores
    )
    args.job(spark, args)
