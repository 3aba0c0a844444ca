"""Tests for visit upserts and the incremental refresh of materialized KPIs."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from deskmart.operators import billing, recurrence
from deskmart.operators.cleaning import clean_customers, clean_visits
from deskmart.operators.events import map_events
from deskmart.plans import (
    governance,
    kpi_refresh,
    maintenance,
    visit_counts,
    visit_updates,
)
from deskmart.sources.published import PublishedTable
from deskmart.sources.warehouse import CUSTOMERS, DAY, EVENTS, VISITS, Warehouse
from tests.comparison import assert_rows, rows_of
from tests.samples import customer, event, create_feed_df, update, visit

STORED_VISITS = [
    visit(1, "a", "2026-01-01"),
    visit(1, "a", "2026-01-02"),
    visit(2, "b", "2026-01-02"),
    visit(3, "b", "2026-06-01"),
    visit(3, "b", "2026-06-01"),
]
VISIT_UPDATES = [
    update(5, 1, "b", "2026-01-20"),
    update(4, 1, "a", "2026-01-09"),
    update(6, 1, "a", "sin fecha"),
    update(7, 9, "b", "2026-02-19"),
]
EXPECTED_MERGED_VISITS = [
    ("1", date(2026, 1, 20), 5),
    ("2", date(2026, 1, 2), None),
    ("3", date(2026, 6, 1), None),
    ("3", date(2026, 6, 1), None),
    ("9", date(2026, 2, 19), 7),
]


def load(warehouse, rows):
    warehouse.replace(
        VISITS, clean_visits(create_feed_df(warehouse.spark, "raw_visits", rows))
    )


def merge(warehouse, updates):
    visit_updates.upsert_visits(
        warehouse, create_feed_df(warehouse.spark, "visit_updates", updates)
    )


def content(warehouse):
    return warehouse.read(VISITS).select("id_atencion", DAY, "update_id")


@pytest.fixture
def loaded(spark, warehouse):
    load(warehouse, STORED_VISITS)
    warehouse.replace(
        CUSTOMERS,
        clean_customers(
            create_feed_df(
                spark, "raw_customers", [customer(name, ciudad=name) for name in "ab"]
            )
        ),
    )
    return warehouse


def refresh_and_verify_kpis(warehouse):
    """Refresh both materialized KPIs, assert they match a full recomputation, and return their version numbers."""
    recurrence_table, value_table = (
        PublishedTable(warehouse.spark, warehouse.folder(name))
        for name in ("recurring", "value")
    )
    kpi_refresh.refresh_recurrence(warehouse, recurrence_table)
    kpi_refresh.refresh_segment_value(warehouse, value_table)
    assert_rows(
        recurrence_table.read(),
        rows_of(recurrence.recurring_customers(warehouse.read(VISITS))),
    )
    expected_df = billing.value_by_segment(
        warehouse.read(VISITS), warehouse.read(CUSTOMERS)
    )
    assert_rows(value_table.read().select(expected_df.columns), rows_of(expected_df))
    return recurrence_table.current().number, value_table.current().number


def test_emptied_partition_stays_empty_across_sessions_until_repopulated(spark, loaded):
    def reopen_warehouse(session_number):
        return Warehouse(spark, f"{loaded.namespace}_{session_number}", loaded.location)

    merge(reopen_warehouse(1), VISIT_UPDATES)
    assert_rows(content(reopen_warehouse(2)), EXPECTED_MERGED_VISITS)
    merge(reopen_warehouse(2), [update(9, 8, "a", "2026-01-01")])
    assert_rows(
        content(reopen_warehouse(3)),
        [*EXPECTED_MERGED_VISITS, ("8", date(2026, 1, 1), 9)],
    )


def test_upsert_handles_special_characters_in_warehouse_path(spark, tmp_path):
    warehouse = Warehouse(spark, "escaped_path", str(tmp_path / "almacén 100%+"))
    load(warehouse, STORED_VISITS)
    merge(warehouse, VISIT_UPDATES)
    assert_rows(content(warehouse), EXPECTED_MERGED_VISITS)
    assert [path.name for path in tmp_path.iterdir()] == ["almacén 100%+"]


def test_upsert_recovers_from_interrupted_partition_overwrite(loaded, monkeypatch):
    def drop_partitions_and_fail(self, table, rows, days):
        self.drop_days(table, days)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "overwrite_days", drop_partitions_and_fail)
        merge(loaded, VISIT_UPDATES)
    assert content(loaded).filter("id_atencion = '2'").isEmpty()
    merge(loaded, VISIT_UPDATES)
    assert_rows(content(loaded), EXPECTED_MERGED_VISITS)


def test_kpi_refresh_applies_multiple_upserts_and_is_noop_after_replay(loaded):
    refresh_and_verify_kpis(loaded)
    merge(loaded, VISIT_UPDATES)
    merge(loaded, [update(8, 3, "b", "2026-06-01", valor_facturado="junk")])
    assert refresh_and_verify_kpis(loaded) == (2, 2)
    merge(loaded, VISIT_UPDATES)
    assert refresh_and_verify_kpis(loaded) == (2, 2)


def test_kpi_refresh_handles_full_reload_and_large_amount_correction(loaded):
    refresh_and_verify_kpis(loaded)
    load(
        loaded,
        [visit(1, "a", valor_facturado="1e30"), visit(2, "a", valor_facturado="0.25")],
    )
    refresh_and_verify_kpis(loaded)
    merge(loaded, [update(1, 1, "a", valor_facturado="1")])
    refresh_and_verify_kpis(loaded)


def test_retention_in_new_session_purges_expired_visits_and_keeps_kpis_correct(
    spark, loaded
):
    refresh_and_verify_kpis(loaded)
    merge(loaded, [update(1, 7, "b", "2026-01-02")])
    reopened = Warehouse(spark, loaded.namespace + "_again", loaded.location)
    assert governance.drop_expired_partitions(reopened, VISITS, date(2028, 2, 1)) == [
        date(2026, 1, 1),
        date(2026, 1, 2),
    ]
    refresh_and_verify_kpis(reopened)
    merge(reopened, [update(2, 8, "a", "2026-06-02")])
    refresh_and_verify_kpis(reopened)
    parquet_tables = map(
        pq.read_table,
        Path(loaded.folder(VISITS.name).removeprefix("file:")).rglob("*.parquet"),
    )
    assert {
        row.get("id_atencion") for table in parquet_tables for row in table.to_pylist()
    } == {"3", "8", None}


def test_maintenance_resumes_in_new_session_after_interrupted_retention(
    spark, loaded, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    latencies = {"2026-01-01": "900", "2026-03-01": "10", "unreadable": "30"}
    events = [
        event(event_ts=ts, latencia_ms=latency) for ts, latency in latencies.items()
    ]
    loaded.replace(EVENTS, map_events(create_feed_df(spark, "raw_events", events)))
    maintenance.refresh_kpis(loaded)
    updates_df = create_feed_df(
        spark,
        "visit_updates",
        [update(1, 9, "b", "2026-06-30"), update(2, 8, "a", "2026-01-02")],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            Warehouse,
            "drop_days",
            lambda self, table, days: days and raise_interrupted(),
        )
        maintenance.maintain(loaded, updates_df, date(2028, 2, 1))

    expected = [
        ("recurrencia_30d", day, None, 1.0) for day in ("2026-06-01", "2026-06-30")
    ]
    expected += [
        ("valor_por_segmento", "PARTICULAR", "B", 300.0),
        ("latencia_plataforma", "Web", "login", 20.0),
    ]
    for suffix in ("_second", "_third"):
        reopened = Warehouse(spark, loaded.namespace + suffix, loaded.location)
        assert_rows(
            maintenance.maintain(reopened, updates_df, date(2028, 2, 1)), expected
        )


def test_latency_refresh_reads_only_changed_partitions(spark, warehouse, monkeypatch):
    def create_events_df(*ts_latency_pairs):
        return map_events(
            create_feed_df(
                spark,
                "raw_events",
                [event(event_ts=ts, latencia_ms=ms) for ts, ms in ts_latency_pairs],
            )
        )

    def refresh_and_collect():
        kpi_refresh.refresh_platform_latency(warehouse, kpi_table)
        return [tuple(row)[2:] for row in kpi_table.read().collect()]

    kpi_table = PublishedTable(spark, warehouse.folder("latency"))
    original_read = warehouse.read
    assert refresh_and_collect() == []
    warehouse.replace(
        EVENTS,
        create_events_df(
            ("2026-01-01", "10"), ("2026-01-02", "20"), ("unreadable", "30")
        ),
    )
    assert refresh_and_collect() == [(20.0, 3)]

    with monkeypatch.context() as patch:
        # Hide the first partition so that rescanning it would drop its event from the KPI.
        patch.setattr(
            warehouse,
            "read",
            lambda table: original_read(table).filter(
                f"NOT {DAY} <=> DATE '2026-01-01'"
            ),
        )
        warehouse.append_once(
            EVENTS,
            create_events_df(("2026-01-02", "40"), ("2026-01-03", "50")),
            "stream",
            0,
        )
        assert refresh_and_collect() == [(30.0, 5)]
        warehouse.append_once(
            EVENTS, create_events_df(("unreadable", "60")), "stream", 1
        )
        assert refresh_and_collect() == [(35.0, 6)]

    warehouse.replace(EVENTS, create_events_df(("2026-01-02", "70")))
    assert refresh_and_collect() == [(70.0, 1)]


def test_prunes_week_partitions_between_distant_changes(spark, warehouse, capsys):
    load(
        warehouse, [visit(month, "a", f"2026-{month:02d}-15") for month in range(1, 13)]
    )
    kpi_table = PublishedTable(spark, warehouse.folder("recurring"))
    kpi_refresh.refresh_recurrence(warehouse, kpi_table)
    counts_df = visit_counts.get_counts_table(kpi_table).read()
    changed_df = spark.createDataFrame(
        [("A", date(2026, 1, 1)), ("A", date(2026, 12, 31))], counts_df.columns[:2]
    )

    overlapping_df = visit_counts.filter_overlapping_counts(counts_df, changed_df)

    assert_rows(
        overlapping_df.select("fecha_proceso"),
        [(date(2026, 1, 15),), (date(2026, 12, 15),)],
    )
    overlapping_df.explain("formatted")
    [partition_filters] = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert (
        visit_counts.WEEK in partition_filters
        and partition_filters.count(",") + 1 == 18
    )
