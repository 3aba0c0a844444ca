"""Test published tables, KPI snapshots and warehouse governance policies."""

import hashlib
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, raise_error, when

from deskmart.operators.cleaning import clean_visits
from deskmart.operators.events import map_events
from deskmart.plans import governance, snapshots
from deskmart.sources import files, published
from deskmart.sources.published import PublishedTable
from deskmart.sources.warehouse import DAY, EVENTS, VISITS, Warehouse
from tests.comparison import assert_rows
from tests.samples import MODIFIED_AT, event, create_feed_df, visit


def create_visits_df(spark, *days):
    return clean_visits(
        create_feed_df(
            spark,
            "raw_visits",
            [visit(index, str(index % 2), day) for index, day in enumerate(days)],
        )
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "a folder"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2), source="first")
    first_version_df = table.read()
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).select(
                when(col("id") < 8, col("id"))
                .otherwise(raise_error("stopped"))
                .alias("id")
            )
        )
    assert table.append(spark.range(2, 3)).notes == {"source": "first"}
    assert_rows(table.read(), [(0,), (1,), (2,)])
    table.replace(spark.range(7, 8))
    assert_rows(table.read(), [(7,)])
    assert_rows(first_version_df, [(0,), (1,)])


def test_compaction_merges_appends_and_preserves_rows_and_base_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(published, "FOLDERS_PER_LEVEL", 2)
    table = PublishedTable(spark, str(tmp_path))
    base_version = table.replace(spark.range(1))
    for row_id in range(1, 7):
        table.append(spark.range(row_id, row_id + 1))
        table.compact(lambda df: df)
    assert list(table.current().folders.values()) == [None, 2, 1]
    assert table.current().folders.keys() > base_version.folders.keys()
    assert_rows(table.read(), [(row_id,) for row_id in range(7)])


def test_latest_version_lookup_avoids_full_listing(spark, tmp_path, monkeypatch):
    table = PublishedTable(spark, str(tmp_path))
    schema = spark.range(1).schema
    assert [table.create(schema).number for _ in range(70)] == list(range(1, 71))
    exists_calls, original_exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    assert table.current().number == 70 and 0 < len(exists_calls) <= 14


def test_retention_preserves_files_outside_warehouse(spark, warehouse, tmp_path):
    df = spark.sql(f"SELECT 'a' AS event_id, DATE '2020-01-01' AS {DAY}")
    df.write.partitionBy(DAY).option("path", str(tmp_path / "theirs")).saveAsTable(
        warehouse.identifier(EVENTS.name)
    )
    assert governance.drop_expired_partitions(warehouse, EVENTS, date(2026, 3, 1)) == [
        date(2020, 1, 1)
    ]
    assert spark.read.parquet(str(tmp_path / "theirs")).count() == 1


def test_snapshot_is_served_from_cache_until_one_hour_ttl_expires(spark, tmp_path):
    def serve(elapsed_seconds, read_visits):
        snapshot_df = snapshots.serve_recurrence(
            spark.newSession(),
            str(tmp_path),
            read_visits,
            MODIFIED_AT + timedelta(seconds=elapsed_seconds),
        )
        return snapshot_df.select("fecha_proceso", "cached_at").collect()

    first_snapshot = serve(0, lambda: create_visits_df(spark, *["2026-01-01"] * 3))
    assert first_snapshot == [("2026-01-01 00:00:00+00:00", "2026-03-01T12:00:00Z")]
    assert (
        serve(3599, lambda: pytest.fail("a fresh snapshot must not read the visits"))
        == first_snapshot
    )
    assert serve(3600, lambda: create_visits_df(spark, *["2026-02-02"] * 3)) == [
        ("2026-02-02 00:00:00+00:00", "2026-03-01T13:00:00Z")
    ]


def test_date_range_is_required_and_prunes_partitions(spark, warehouse, capsys):
    days = [
        "2026-01-04",
        "2026-01-04T20:00:00-05:00",
        "2026-01-11 23:59:59",
        "2026-01-11T20:00:00-05:00",
    ]
    warehouse.replace(VISITS, create_visits_df(spark, *days))
    start_date = date(2026, 1, 5)
    end_date = date(2026, 1, 11)
    assert_rows(
        governance.read_date_range(warehouse, start_date, end_date).select(
            "id_atencion"
        ),
        [("1",), ("2",)],
    )
    customer_visits_df = governance.read_date_range(
        warehouse, start_date, end_date, customer="0"
    )
    assert_rows(customer_visits_df.select("id_atencion"), [("2",)])
    customer_visits_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        f"PartitionFilters: [isnotnull({DAY}" in plan
        and "EqualTo(id_cliente,0)" in plan
    )
    for invalid_range in ((start_date, None), (None, end_date), (end_date, start_date)):
        with pytest.raises(ValueError):
            governance.read_date_range(warehouse, *invalid_range)


@pytest.mark.parametrize("reopened", [False, True])
def test_retention_permanently_deletes_only_expired_partitions(
    spark, warehouse, reopened
):
    timestamps = ["2024-02-29 23:59:59", "2024-03-01", "unreadable"]
    warehouse.replace(
        EVENTS,
        map_events(
            create_feed_df(
                spark,
                "raw_events",
                [event(event_ts=timestamp) for timestamp in timestamps],
            )
        ),
    )
    retained_files = {
        path for path in warehouse.read(EVENTS).inputFiles() if "2024-02-29" not in path
    }
    if reopened:
        warehouse = Warehouse(spark, warehouse.namespace + "_again", warehouse.location)
    assert governance.drop_expired_partitions(warehouse, EVENTS, date(2026, 3, 1)) == [
        date(2024, 2, 29)
    ]
    assert governance.drop_expired_partitions(warehouse, EVENTS, date(2026, 3, 1)) == []
    assert set(warehouse.read(EVENTS).inputFiles()) == retained_files
    assert (
        set(spark.read.parquet(warehouse.folder(EVENTS.name)).inputFiles())
        == retained_files
    )
    new_warehouse = Warehouse(spark, warehouse.namespace + "_later", warehouse.location)
    assert set(new_warehouse.read(EVENTS).inputFiles()) == retained_files
    assert_rows(warehouse.read(EVENTS).select(DAY), [(date(2024, 3, 1),), (None,)])


def test_retention_cutoff_uses_calendar_months():
    assert governance.retention_cutoff_date(date(2026, 3, 31), 25) == date(2024, 2, 29)
    assert governance.retention_cutoff_date(date(2026, 1, 15), 1) == date(2025, 12, 15)


def test_public_view_does_not_expose_document_numbers_or_secret(
    spark, warehouse, capsys
):
    # The document numbers and secrets are dummy test values.
    visits_df = clean_visits(
        create_feed_df(
            spark,
            "raw_visits",
            [
                visit(index, documento_cliente=document)
                for index, document in enumerate(["0099887", "0099887", "12"])
            ],
        )
    )
    other_secret_rows = sorted(
        governance.publish_public_visits(
            warehouse, visits_df, "other-made-up"
        ).collect()
    )
    reopened = Warehouse(spark, warehouse.namespace + "_again", warehouse.location)
    public_df = governance.publish_public_visits(reopened, visits_df, "made-up")
    rows = sorted(public_df.collect())
    assert [row.document_tail for row in rows] == ["****9887", "****9887", "****"]
    assert rows[0].document_hash == rows[1].document_hash != rows[2].document_hash
    assert rows[0].document_hash not in (
        other_secret_rows[0].document_hash,
        hashlib.sha256(b"0099887").hexdigest(),
    )
    public_df.explain(extended=True)
    plan = capsys.readouterr().out
    assert "sha2" not in plan and "documento" not in plan
