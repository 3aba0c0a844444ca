"""Test that streaming results match batch results regardless of arrival order, restarts and micro-batch replays."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import unix_seconds

from deskmart.functions.times import utc_day
from deskmart.operators.audit import sliding_unanswered_rate
from deskmart.operators.cleaning import clean_customers
from deskmart.operators.events import map_events
from deskmart.operators.telemetry import platform_latency
from deskmart.plans import kpi_views
from deskmart.queries import streams, streams_sql
from deskmart.sources import audit_log, exports, files, published
from deskmart.sources.feeds import stream_feed
from deskmart.sources.published import PublishedTable
from deskmart.sources.warehouse import EVENTS
from deskmart.streaming import events, kpis, sinks
from tests.comparison import assert_matches_sql, assert_rows, rows_of
from tests.odd_rows import generate_edge_case_feeds
from tests.samples import customer, event, create_feed_df, append_to_feed, visit

FEEDS = generate_edge_case_feeds()
# For each query, the streaming feed comes first, followed by any static feeds.
STREAMS = {
    "stream_recurrence_30d": ["raw_visits"],
    "stream_value_by_segment": ["raw_visits", "raw_customers"],
    "stream_platform_latency": ["raw_events"],
    "stream_latest_latency": ["api_requests"],
    "stream_answers": ["questions", "kb_index"],
    "stream_kb_index": ["kb_changes", "kb_files"],
}


def remove_last_commit(output_dir):
    """Simulate a failure after the last micro-batch was written but before it was committed to the checkpoint."""
    commits_dir = output_dir / "checkpoint/commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    for sidecar_file in [
        *commits_dir.glob(f".{last_commit.name}.*"),
        *commits_dir.glob(f"{last_commit.name}.*"),
    ]:
        sidecar_file.unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_restarts_and_replays_do_not_change_result(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(published, "FOLDERS_PER_LEVEL", 2)
    streaming_feed, *static_feeds = STREAMS[name]
    for feed in static_feeds:
        append_to_feed(tmp_path, feed, FEEDS[feed])
    output_dir = tmp_path / "out"
    for batch_index in range(3):
        append_to_feed(tmp_path, streaming_feed, FEEDS[streaming_feed][batch_index::3])
        result_df = getattr(streams, name)(
            spark, str(tmp_path), output_dir=str(output_dir)
        )
        remove_last_commit(output_dir)
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), str(tmp_path))
    if name == "stream_answers":
        audit_df = audit_log.read_log(spark, str(output_dir / "audit"))
        assert_rows(
            audit_df.select("question_id", "ts"),
            rows_of(result_df.select("question_id", "ts")),
        )


def test_late_visit_updates_published_days_after_failure_between_writes(
    spark, tmp_path, monkeypatch
):
    def run_stream():
        return streams.stream_recurrence_30d(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    def simulate_failure(*_, **__):
        raise InterruptedError

    append_to_feed(
        tmp_path,
        "raw_visits",
        [
            visit(1, "a", "2026-01-31"),
            visit(2, "b", "2026-02-01"),
            visit(3, "c", "2025-12-02"),
        ],
    )
    assert_rows(run_stream(), [])
    append_to_feed(
        tmp_path,
        "raw_visits",
        [visit(4, customer_id, "2026-01-01") for customer_id in "abc"],
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(PublishedTable, "replace", simulate_failure)
        run_stream()
    assert_rows(run_stream(), [(date(2026, 1, 1), 1), (date(2026, 1, 31), 1)])


def test_running_stream_publishes_as_files_arrive(spark, tmp_path):
    append_to_feed(tmp_path, "raw_visits", [visit()])
    query = kpis.start_recurrence(
        stream_feed(spark, str(tmp_path), "raw_visits", 1),
        str(tmp_path / "out"),
        "100 milliseconds",
    )
    try:
        query.processAllAvailable()
        append_to_feed(tmp_path, "raw_visits", [visit()])
        query.processAllAvailable()
        assert_rows(
            sinks.read_result(spark, str(tmp_path / "out")), [(date(2026, 1, 1), 1)]
        )
    finally:
        query.stop()


def test_streamed_events_are_written_exactly_once(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    kpi_views.publish_views(warehouse)
    for batch_index in range(2):
        lines = [
            *map(json.dumps, FEEDS["raw_events"][batch_index::2]),
            f"broken line {batch_index}",
        ]
        (input_dir / f"{batch_index}.json").write_text("\n".join(lines))
        events_stream = exports.stream_events(spark, str(input_dir), 1)
        events.start_event_load(
            events_stream, warehouse, str(output_dir)
        ).awaitTermination()
        remove_last_commit(output_dir)
    expected_df = map_events(
        create_feed_df(spark, "raw_events", FEEDS["raw_events"])
    ).withColumn("day", utc_day("fecha_evento"))
    for stored_df in (
        warehouse.read(EVENTS),
        spark.read.parquet(warehouse.folder(EVENTS.name)),
    ):
        assert_rows(stored_df, rows_of(expected_df))
    assert_rows(
        events.read_malformed_records(warehouse),
        [("broken line 0",), ("broken line 1",)],
    )
    latency_df = spark.table(warehouse.identifier(kpi_views.PLATFORM_LATENCY_VIEW))
    assert_rows(latency_df, rows_of(platform_latency(expected_df)))


def test_partially_written_batch_recovers_with_one_sorted_file_per_day(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_stream():
        events_stream = exports.stream_events(spark, str(tmp_path / "inbox"))
        events.start_event_load(
            events_stream, warehouse, str(tmp_path / "out")
        ).awaitTermination()

    def move_then_fail(*args, original_move=files.move):
        original_move(*args)
        raise InterruptedError

    (tmp_path / "inbox").mkdir()
    for name in "dacb":
        records = [
            event(tipo_evento=name, event_ts=f"2026-01-0{day}") for day in (1, 2, 3)
        ]
        (tmp_path / f"inbox/{name}.json").write_text(
            "\n".join(map(json.dumps, records))
        )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(files, "move", move_then_fail)
        run_stream()
    run_stream()
    rows_per_file = [
        spark.read.parquet(path).collect()
        for path in warehouse.read(EVENTS).inputFiles()
    ]
    assert [[row.event_name for row in rows] for rows in rows_per_file] == [
        list("abcd")
    ] * 3


def test_customers_are_read_once_across_micro_batches(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)
    customers_df = clean_customers(
        create_feed_df(spark, "raw_customers", [customer()])
    ).coalesce(1)
    instrumented_df = customers_df.mapInArrow(
        lambda batches: read_count.add(1) or batches, customers_df.schema
    )
    for _ in range(3):
        append_to_feed(tmp_path, "raw_visits", [visit()])
    visits_stream = stream_feed(spark, str(tmp_path), "raw_visits", files_per_batch=1)
    kpis.start_segment_value(
        visits_stream, instrumented_df, str(tmp_path / "out")
    ).awaitTermination()
    assert (
        sinks.read_result(spark, str(tmp_path / "out")).first().total_facturado,
        read_count.value,
    ) == (300, 1)


def test_state_partition_count_is_configurable(spark, tmp_path):
    append_to_feed(tmp_path, "api_requests", FEEDS["api_requests"])
    requests_stream = stream_feed(spark, str(tmp_path), "api_requests")
    kpis.start_latest_latency(
        requests_stream, str(tmp_path / "out"), state_partitions=11
    ).awaitTermination()
    assert len(list((tmp_path / "out/checkpoint/state/0").glob("[0-9]*"))) == 11


def test_audit_log_appends_update_sliding_windows(spark, tmp_path):
    log_dir = str(tmp_path / "audit")
    output_dir = tmp_path / "out"
    for batch_index in range(2):
        audit_log.append_records(
            create_feed_df(spark, "ask_audit", FEEDS["ask_audit"][batch_index::2]),
            log_dir,
        )
        kpis.start_unanswered_share(
            audit_log.stream_log(spark, log_dir), str(output_dir)
        ).awaitTermination()
        remove_last_commit(output_dir)
    windows_df = sinks.read_result(spark, str(output_dir))
    assert_rows(
        windows_df,
        rows_of(
            sliding_unanswered_rate(
                create_feed_df(spark, "ask_audit", FEEDS["ask_audit"])
            )
        ),
    )
    assert windows_df.filter(unix_seconds("window_start") % (6 * 3600) != 0).isEmpty()
