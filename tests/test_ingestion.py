"""Test ingestion of exported files into the warehouse. All data is synthetic."""

import gzip
import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from deskmart import schemas
from deskmart.operators import billing, cleaning, recurrence, telemetry
from deskmart.operators.events import flatten, map_events
from deskmart.plans import ingestion, kpi_views
from deskmart.queries import inputs
from deskmart.sources import exports, files
from deskmart.sources.warehouse import CUSTOMERS, DAY, EVENTS, VISITS, Warehouse
from tests.comparison import assert_rows, rows_of
from tests.odd_rows import generate_edge_case_feeds
from tests.samples import customer, visit, write_csv

STRICT_OPTIONS = ingestion.LoadOptions(strict=True)
CUSTOMER_ROWS = [
    customer("1"),
    customer("2", segmento="particular", ciudad="bogotá", score_crediticio="400.0"),
    customer("3", segmento="EPS", ciudad="Cali", score_crediticio="abc"),
    customer("4", ciudad=""),
]
VISIT_ROWS = [
    visit(
        1,
        "1",
        "2026-01-01 10:00:00",
        json_detalle='{"latencia_ms": 120,\n "ok": "a\\"b"}',
    ),
    visit(2, "1", "2026-01-31 23:00:00", valor_facturado="50", estado=" completado "),
    visit(3, "1", "2026-03-03 01:00:00", estado="Cancelado"),
    visit(4, "2", "2026-01-31 08:00:00", valor_facturado="30"),
    visit(5, "2", "2026-01-31 09:00:00", estado="Pendiente"),
    visit(6, "3", "2026-02-10 08:00:00", valor_facturado="abc"),
    visit(7, "4", "2026-02-11 08:00:00"),
    visit(8, "3", "2026-02-12 08:00:00", valor_facturado="NA"),
    visit(9, "3", "sin fecha"),
]
LOGIN = {"id_cliente": 1, "tipo_evento": "login", "plataforma": "Web"}
EVENT_RECORDS = [
    LOGIN
    | {
        "id_evento": 1,
        "timestamp": "2026-01-01T10:00:00Z",
        "latencia_ms": 100,
        "metadata": {"ip": "192.0.2.1"},
    },
    LOGIN | {"id_evento": 2, "timestamp": "bad", "latencia_ms": "slow", "metadata": {}},
    {
        "id_evento": 3,
        "tipo_evento": "api_call",
        "plataforma": "iOS",
        "timestamp": "2026-01-02",
        "latencia_ms": 900,
    },
]


@pytest.fixture
def source_dir(tmp_path):
    write_csv(tmp_path / ingestion.VISITS_FILE, VISIT_ROWS)
    write_csv(tmp_path / ingestion.CUSTOMERS_FILE, CUSTOMER_ROWS)
    (tmp_path / ingestion.EVENTS_FILE).write_text(json.dumps(EVENT_RECORDS, indent=2))
    return tmp_path


def view(warehouse, name):
    return warehouse.spark.table(warehouse.identifier(name))


def test_ingest_populates_views_and_is_idempotent(spark, warehouse, source_dir):
    expected = [
        ("atenciones", "table", 7, 2),
        ("clientes", "table", 3, 1),
        ("eventos_app", "table", 3, 0),
        (kpi_views.RECURRENCE_VIEW, "view", 1, None),
        (kpi_views.SEGMENT_VALUE_VIEW, "view", 2, None),
        (kpi_views.PLATFORM_LATENCY_VIEW, "view", 2, None),
    ]
    for _ in range(2):
        assert_rows(
            ingestion.ingest(spark, str(source_dir), warehouse.namespace), expected
        )
    assert_rows(view(warehouse, kpi_views.RECURRENCE_VIEW), [(date(2026, 1, 31), 2)])
    assert_rows(
        view(warehouse, kpi_views.SEGMENT_VALUE_VIEW),
        [("EPS", "CALI", None, None), ("PARTICULAR", "BOGOTÁ", 180.0, 600.0)],
    )
    assert view(warehouse, kpi_views.PLATFORM_LATENCY_VIEW).collect() == [
        ("iOS", "api_call", 900, 1),
        ("Web", "login", 100, 2),
    ]
    assert_rows(
        spark.read.parquet(ingestion.get_rejects_path(warehouse, VISITS)).select(
            "id_atencion"
        ),
        [("9",)],
    )
    assert (
        exports.read_csv(
            spark, warehouse.folder(f"cleaned/{ingestion.CUSTOMERS_FILE}")
        ).count()
        == 3
    )
    assert warehouse.days(EVENTS) == [date(2026, 1, 1), date(2026, 1, 2)]
    assert (
        spark.catalog.getTable(warehouse.identifier(VISITS.name)).description
        == VISITS.description
    )
    assert all(
        column.description
        for column in spark.catalog.listColumns(warehouse.identifier(VISITS.name))
    )


def test_report_views_reuse_cached_file_listings(spark, warehouse, source_dir):
    files_discovered = getattr(
        spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics"
    ).METRIC_FILES_DISCOVERED()
    report_df = ingestion.ingest(spark, str(source_dir), warehouse.namespace)
    count_before = files_discovered.getCount()
    assert len(report_df.collect()) == 6
    assert files_discovered.getCount() == count_before


def test_initial_load_without_events_reports_empty_event_table(
    spark, warehouse, tmp_path
):
    write_csv(tmp_path / ingestion.VISITS_FILE, [visit(id_cliente="")])
    write_csv(tmp_path / ingestion.CUSTOMERS_FILE, [customer(), customer()])
    report_df = ingestion.ingest(spark, str(tmp_path), warehouse.namespace)
    assert [row[2:] for row in report_df.collect()] == [
        (0, 1),
        (2, 0),
        (0, 0),
        *[(0, None)] * 3,
    ]


def test_kpi_views_match_operators(spark, warehouse, small_data, configure):
    configure("spark.sql.session.timeZone", "America/Bogota")
    visits_df, customers_df, events_df = (
        read(spark, small_data)
        for read in (inputs.visits, inputs.customers, inputs.events)
    )
    for table, df in (
        (VISITS, visits_df),
        (CUSTOMERS, customers_df),
        (EVENTS, events_df),
    ):
        warehouse.replace(table, df)
    kpi_dfs = (
        recurrence.recurring_customers(visits_df),
        billing.value_by_segment(visits_df, customers_df),
        telemetry.platform_latency(events_df),
    )
    for name, kpi_df in zip(kpi_views.publish_views(warehouse), kpi_dfs):
        assert view(warehouse, name).dtypes == kpi_df.dtypes
        assert_rows(view(warehouse, name), rows_of(kpi_df))


def test_strict_mode_fails_before_modifying_tables(
    spark, warehouse, source_dir, tmp_path
):
    ingestion.load_customers(
        warehouse,
        write_csv(tmp_path / "old.csv", [customer("9", score_crediticio="s/d")]),
        STRICT_OPTIONS,
    )
    with pytest.raises(
        ingestion.InvalidExportError, match="1 rows have an unreadable time"
    ):
        ingestion.ingest(spark, str(source_dir), warehouse.namespace, STRICT_OPTIONS)
    with pytest.raises(ingestion.InvalidExportError, match="1 a score"):
        ingestion.load_customers(
            warehouse,
            write_csv(tmp_path / "new.csv", [customer(score_crediticio="700.5")]),
            STRICT_OPTIONS,
        )
    assert_rows(warehouse.read(CUSTOMERS).select("id_cliente"), [("9",)])


@pytest.mark.parametrize(
    "content", ["", "id_cliente;ciudad\n1;Cali\n"], ids=["empty", "semicolons"]
)
def test_export_with_no_expected_columns_leaves_table_unchanged(
    warehouse, source_dir, content
):
    path = source_dir / ingestion.CUSTOMERS_FILE
    ingestion.load_customers(warehouse, str(path))
    path.write_text(content)
    with pytest.raises(
        ingestion.InvalidExportError, match="none of the expected columns"
    ):
        ingestion.load_customers(warehouse, str(path))
    assert warehouse.read(CUSTOMERS).count() == 3


def test_load_resolves_columns_by_name_and_overwrites_table(
    warehouse, source_dir, tmp_path
):
    ingestion.load_visits(warehouse, str(source_dir / ingestion.VISITS_FILE))
    partial_row = {
        "extra.note": "x",
        "fecha_atencion": "2025-05-05T23:00:00-05:00",
        "id_cliente": "007",
        "estado": "na",
    }
    ingestion.load_visits(warehouse, write_csv(tmp_path / "partial.csv", [partial_row]))
    stored_df = warehouse.read(VISITS)
    assert stored_df.columns == [*VISITS.schema.names, DAY]
    assert_rows(
        stored_df.select("id_cliente", "estado", "id_atencion", DAY),
        [("007", "NA", None, date(2025, 5, 6))],
    )


def test_custom_timestamp_formats_are_parsed_as_utc(warehouse, tmp_path, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    timestamps = [
        "08/03/2026 02:30",
        " 31/12/2025",
        "2025-01-02",
        "31/13/2025",
        "31/12/2025 ya",
    ]
    path = write_csv(
        tmp_path / "local.csv",
        [customer(fecha_registro=timestamp) for timestamp in timestamps],
    )
    ingestion.load_customers(
        warehouse,
        path,
        ingestion.LoadOptions(
            multiline=False, time_formats=("dd/MM/yyyy", "dd/MM/yyyy HH:mm")
        ),
    )
    expected = [
        datetime(2026, 3, 8, 2, 30),
        datetime(2025, 12, 31),
        datetime(2025, 1, 2),
    ]
    assert_rows(
        warehouse.read(CUSTOMERS).select("fecha_registro"),
        [(timestamp,) for timestamp in expected],
    )


def test_large_json_detail_is_not_truncated(spark, tmp_path):
    detail = json.dumps({"nota": "x" * 21_000_000, "latencia_ms": 5})
    (tmp_path / "events.json").write_text(
        json.dumps({"plataforma": "Web", "json_detalle": detail})
    )
    assert_rows(
        telemetry.server_latency(
            exports.read_events(spark, str(tmp_path / "events.json"))
        ),
        [("Web", 1, 1, 5.0)],
    )


def test_json_array_matches_json_lines_and_truncated_array_is_rejected(
    spark, warehouse, tmp_path
):
    records = [
        *EVENT_RECORDS,
        {},
        {"id_evento": 4, "metadata": "text"},
        *generate_edge_case_feeds()["raw_events"],
    ]
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, records)))
    (tmp_path / "array.json").write_text(
        json.dumps(records, indent=1, ensure_ascii=False), encoding="utf-8"
    )
    (tmp_path / "cut.json").write_text(json.dumps(records, indent=1)[:-50])
    lines_df, array_df = (
        exports.read_events(spark, str(tmp_path / name))
        for name in ("lines.json", "array.json")
    )
    assert lines_df.count() == len(records)
    assert_rows(array_df, rows_of(lines_df))
    assert ingestion.load_events(warehouse, str(tmp_path / "cut.json")) == 1
    assert warehouse.read(EVENTS).isEmpty()


def test_load_events_reads_gzipped_json_array(warehouse, tmp_path):
    (tmp_path / "events.json.gz").write_bytes(
        gzip.compress(json.dumps(EVENT_RECORDS, indent=1).encode())
    )
    assert ingestion.load_events(warehouse, str(tmp_path / "events.json.gz")) == 0
    assert warehouse.read(EVENTS).count() == 3


def test_table_with_outdated_schema_is_recreated(spark, warehouse, source_dir):
    spark.sql(
        f"CREATE TABLE {warehouse.identifier(CUSTOMERS.name)} USING parquet AS SELECT 1 AS id_cliente"
    )
    ingestion.load_customers(warehouse, str(source_dir / ingestion.CUSTOMERS_FILE))
    assert_rows(
        warehouse.read(CUSTOMERS).select("id_cliente", "score_crediticio"),
        [("1", 700), ("2", 400), ("3", None)],
    )


def test_unrelated_files_at_table_location_are_not_overwritten(
    spark, warehouse, source_dir
):
    unrelated_path = warehouse.folder(f"{CUSTOMERS.name}/precious.txt")
    files.write_text(spark, unrelated_path, "keep")
    with pytest.raises(Exception, match="LOCATION_ALREADY_EXISTS"):
        ingestion.load_customers(warehouse, str(source_dir / ingestion.CUSTOMERS_FILE))
    assert files.read_text(spark, unrelated_path) == "keep"


def test_new_catalog_discovers_and_replaces_existing_tables(
    spark, warehouse, source_dir, tmp_path
):
    ingestion.load_visits(warehouse, str(source_dir / ingestion.VISITS_FILE))
    reopened = Warehouse(spark, warehouse.namespace + "_again", warehouse.location)
    assert reopened.read(VISITS).count() == 7
    ingestion.load_visits(reopened, write_csv(tmp_path / "one.csv", [visit()]))
    assert reopened.read(VISITS).count() == 1
    assert reopened.days(VISITS) == [date(2026, 1, 1)]


def test_missing_or_empty_event_export_leaves_table_unchanged(
    warehouse, source_dir, tmp_path
):
    ingestion.load_events(warehouse, str(source_dir / ingestion.EVENTS_FILE))
    (tmp_path / "blank.json").write_text("")
    (tmp_path / "none.json").write_text("[\n]")
    (tmp_path / "folder").mkdir()
    for name in ("absent.json", "blank.json", "none.json", "folder"):
        ingestion.load_events(warehouse, str(tmp_path / name))
    assert warehouse.read(EVENTS).count() == 3


def test_load_events_rejects_malformed_lines_but_tolerates_type_mismatches(
    spark, warehouse, tmp_path
):
    lines = [
        '{"id_evento": 1, "metadata": "text", "json_detalle": {"a": 1}}',
        "{}",
        '{"id_evento',
        "not json",
    ]
    (tmp_path / "events.json").write_text("\n".join(lines))
    assert ingestion.load_events(warehouse, str(tmp_path / "events.json")) == 2
    assert_rows(
        warehouse.read(EVENTS).select("event_id", "ip_origen"),
        [("1", None), (None, None)],
    )
    assert_rows(
        spark.read.parquet(ingestion.get_rejects_path(warehouse, EVENTS)),
        [(line,) for line in lines[2:]],
    )


def test_clean_files_keeps_unparsed_values_and_rejects_invalid_timestamps(
    spark, source_dir, tmp_path
):
    write_csv(
        source_dir / ingestion.VISITS_FILE,
        [
            visit(1, " c ", "2026-01-01T22:00:00-05:00", fecha_atencion="ayer"),
            visit(2, day="x"),
        ],
    )
    ingestion.clean_files(spark, str(source_dir), str(tmp_path / "out"))
    cleaned_df = exports.read_csv(spark, str(tmp_path / "out" / ingestion.VISITS_FILE))
    assert_rows(
        cleaned_df.select("id_cliente", "fecha_atencion", "fecha_proceso"),
        [(" C ", "AYER", "2026-01-02")],
    )
    assert (
        exports.read_csv(spark, str(tmp_path / "out/rejected" / ingestion.VISITS_FILE))
        .first()
        .id_atencion
        == "2"
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a",
        " ",
        '"',
        "\\",
        "\r",
        "\n",
        "\r\n",
        ",",
        "#",
        "\0",
        "\ufeff",
        "\t",
        "é",
        "'",
        "🙂",
    ]
    rows = [
        tuple("".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(3))
        for _ in range(3000)
    ]
    exports.write_csv(
        spark.createDataFrame(rows, "a string, b string, c string"),
        str(tmp_path / "cells"),
    )
    assert_rows(exports.read_csv(spark, str(tmp_path / "cells")), rows)


def test_read_csv_handles_bom_and_crlf(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes('\ufeffid,note\r\n007,"a,""b"""\r\n'.encode())
    assert exports.read_csv(spark, str(tmp_path / "export.csv")).first().asDict() == {
        "id": "007",
        "note": 'a,"b"',
    }


def test_typed_and_nested_input_is_conformed_to_schema(spark):
    df = spark.createDataFrame(
        [(7, 1.5, {"ok": 1}), (8, float("nan"), {}), (9, 2.0, None)],
        "id_cliente int, valor_facturado double, json_detalle map<string, int>",
    )
    assert_rows(cleaning.clean_visits(df), [("7", 1.5, '{"OK":1}')])
    normalized_df = cleaning.normalize_visits(
        cleaning.conform_to_schema(df, schemas.VISITS)
    )
    assert_rows(normalized_df.select("json_detalle"), [('{"ok":1}',), ("{}",), ("{}",)])


def test_uppercase_strings_uses_full_unicode_mapping(spark):
    df = spark.createDataFrame([("straße ñ", "kept", 1)], "a string, b string, c int")
    assert_rows(
        cleaning.uppercase_strings(df, exclude=["b"]), [("STRASSE Ñ", "kept", 1)]
    )


def test_event_defaults_apply_to_missing_columns_not_null_values(spark):
    full_df = spark.createDataFrame(
        [(None, "old")], "tipo_evento string, event_name string"
    )
    assert_rows(map_events(full_df), [("", "", None, "", None, "", "", None)])
    legacy_df = full_df.drop("tipo_evento").withColumns(
        {"timestamp": lit("2026-01-01"), "latencia_ms": lit(5)}
    )
    assert_rows(
        map_events(legacy_df), [("", "", "old", "", datetime(2026, 1, 1), "", "", 5.0)]
    )


def test_flatten_expands_nested_structs_and_preserves_arrays(spark):
    nested_df = spark.createDataFrame(
        [(((1,), [2]),), (None,)], "a struct<`b.c`: struct<d: int>, e: array<int>>"
    )
    assert flatten(nested_df).columns == ["a.b.c.d", "a.e"]
    assert_rows(flatten(nested_df), [(1, [2]), (None, None)])
