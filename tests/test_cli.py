"""End-to-end CLI tests on synthetic files."""

import json
from pathlib import Path

import pytest

from deskmart.cli import main
from deskmart.plans import governance, kpi_views, snapshots
from deskmart.queries.catalog import QUERIES
from deskmart.sources.warehouse import EVENTS, VISITS
from deskmart.streaming import sinks
from tests.comparison import assert_rows
from tests.samples import (
    change,
    customer,
    event,
    append_to_feed,
    question,
    update,
    visit,
    write_csv,
)


def run(*args):
    main(list(map(str, args)))


def test_daily_warehouse_workflow(spark, warehouse, tmp_path, capsys):
    write_csv(tmp_path / "atenciones.csv", [visit(1), visit(2, day="2020-01-01")])
    write_csv(tmp_path / "clientes.csv", [customer()])
    append_to_feed(tmp_path, "visit_updates", [update(1, 3, day="2026-01-05")])
    (tmp_path / "secret").write_text("made-up")

    run("ingest", tmp_path, warehouse.namespace, "--strict")
    run("upsert-visits", tmp_path / "visit_updates.parquet", warehouse.namespace)
    run("expire", warehouse.namespace, "--today", "2026-03-01")
    run(
        "maintain",
        tmp_path / "visit_updates.parquet",
        warehouse.namespace,
        "--today",
        "2026-03-01",
    )
    run("materialize", warehouse.namespace, tmp_path / "kpis")
    run("publish-public-visits", warehouse.namespace, tmp_path / "secret")
    run("prepare-text", tmp_path, tmp_path / "text")
    capsys.readouterr()
    run("recurrence", warehouse.namespace, tmp_path / "kpis")

    assert (
        json.loads(capsys.readouterr().out)["fecha_proceso"]
        == "2026-01-05 00:00:00+00:00"
    )
    assert_rows(warehouse.read(VISITS).select("id_atencion"), [("1",), ("3",)])
    assert (
        snapshots.read_kpi(spark, str(tmp_path / "kpis"), kpi_views.SEGMENT_VALUE_VIEW)
        .first()
        .total_facturado
        == 200
    )
    assert spark.table(warehouse.identifier(governance.PUBLIC_VISITS_VIEW)).count() == 2
    assert spark.read.parquet(str(tmp_path / "text/encoded")).count() == 2


def test_indexing_and_question_answering(spark, tmp_path, capsys):
    (tmp_path / "kb").mkdir()
    (tmp_path / "kb/pagos.md").write_text("La factura vence en treinta días")
    append_to_feed(tmp_path, "questions", [question(1, None, "factura")])

    run("refresh-index", tmp_path / "kb", tmp_path / "index")
    run(
        "answer", tmp_path / "questions.parquet", tmp_path / "index", tmp_path / "batch"
    )
    run("ask", "¿Cuándo vence la factura?", tmp_path / "index", tmp_path / "out")

    assert json.loads(capsys.readouterr().out)["citas"] == [
        {"archivo": "pagos.md", "fragmento": 1}
    ]
    assert spark.read.parquet(str(tmp_path / "batch/answers")).first().citas == [
        ("pagos.md", 1)
    ]
    with pytest.raises(SystemExit, match="empty or too long"):
        run("ask", "", tmp_path / "index", tmp_path / "out")
    assert "pagos.md" in (tmp_path / "out/dashboard/graph.json").read_text()

    append_to_feed(
        tmp_path, "kb_changes", [change(1, "pagos.md", "Horario de urgencias")]
    )
    run("merge-manuals", tmp_path / "kb_changes.parquet", tmp_path / "index")
    run("ask", "¿Cuándo vence la factura?", tmp_path / "index", tmp_path / "out")
    run("watch-audit-log", tmp_path / "out/audit", tmp_path / "watch")
    windows = sinks.read_result(spark, str(tmp_path / "watch"))
    # Two valid questions were asked here, and each falls into four sliding windows.
    assert windows.groupBy().sum("n_questions", "n_unanswered").first() == (8, 4)


def test_streams_resume_from_checkpoint(spark, warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    for batch_id in range(2):
        (tmp_path / f"inbox/{batch_id}.json").write_text(json.dumps(event(batch_id)))
        append_to_feed(tmp_path, "raw_events", [event(batch_id)])
        run(
            "load-arriving-events",
            tmp_path / "inbox",
            warehouse.namespace,
            tmp_path / "events",
        )
        run("catch-up", "stream_platform_latency", tmp_path, tmp_path / "latency")
    assert warehouse.read(EVENTS).count() == 2
    assert (
        sinks.read_result(spark, str(tmp_path / "latency")).first().volumen_eventos == 2
    )


def test_runs_query_by_name(spark, small_data, tmp_path):
    run("query", "kpi_recurrence_30d", small_data, "--output", tmp_path / "kpi")
    assert spark.read.parquet(str(tmp_path / "kpi")).count() > 100


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
