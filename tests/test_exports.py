"""Tests for large files and mixed-schema, mixed-format event exports. Rows are synthetic, some deliberately corrupt."""

import csv
import gzip
import json
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from deskmart.plans import ingestion, training_text
from deskmart.sources import exports, json_arrays
from deskmart.sources.warehouse import EVENTS, VISITS
from tests.comparison import assert_rows
from tests.samples import customer, event, visit, write_csv


def write_jsonl(path, records):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(map(json.dumps, records)))


@pytest.fixture
def source_dir(tmp_path):
    export_dir = tmp_path / "exportación 100%"
    export_dir.mkdir()
    write_csv(export_dir / ingestion.VISITS_FILE, [visit()])
    write_csv(export_dir / ingestion.CUSTOMERS_FILE, [customer()])
    return export_dir


@pytest.mark.parametrize("row_end", ["\n", "\r\n", "\r"])
def test_multiline_csv_is_read_losslessly_across_partitions(
    spark, tmp_path, configure, row_end
):
    rng = random.Random(1)
    fragments = ["a", " ", '"', '","', "\\", "\r", "\n", "\r\n", ",", "é"]
    rows = [
        tuple("".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(3))
        for _ in range(900)
    ]
    rows[400] = ("spans", "several,whole,splits\r\n" * 500, "x" * 5000)
    with (tmp_path / "one.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=row_end).writerows([("a", "b", "c"), *rows])
    configure("spark.sql.files.maxPartitionBytes", 2000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)

    df = exports.read_csv(spark, str(tmp_path / "one.csv"))
    configure("spark.sql.files.maxPartitionBytes", 3333)

    assert_rows(df, rows)
    assert df.select(spark_partition_id()).distinct().count() > 10


def test_single_split_csv_is_read_once(spark, tmp_path, bytes_read):
    rows = [(str(i // 2), "two\nlines " * 20 if i % 3 else None) for i in range(8000)]
    with (tmp_path / "one.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("id", "note"), *rows])
    assert_rows(exports.read_csv(spark, str(tmp_path / "one.csv")), rows)
    assert bytes_read() < 1.5 * (tmp_path / "one.csv").stat().st_size


def test_record_spanning_two_splits_rereads_only_those_splits(
    spark, tmp_path, configure, bytes_read
):
    rows = [(str(i), "x" * 1000) for i in range(10_000)]
    rows[5000] = ("straddles", "line\n" * 200_000)
    with (tmp_path / "one.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("id", "note"), *rows])
    configure("spark.sql.files.maxPartitionBytes", 1_000_000)
    assert_rows(exports.read_csv(spark, str(tmp_path / "one.csv")), rows)
    assert bytes_read() < 2.7 * (tmp_path / "one.csv").stat().st_size


def test_accepts_stray_quotes_and_short_rows_but_rejects_extra_fields_and_unclosed_quotes(
    spark, tmp_path
):
    (tmp_path / "odd.csv").write_text(
        '\na,b\n5" disk,1\n\n"x,y"\n1,2,,4\na,b\n2,"open\n3,end'
    )
    expected = [('5" disk', "1", None), ("x,y", None, None), ("a", "b", None)]
    expected += [(None, None, "1,2,,4"), (None, None, '2,"open\n3,end')]
    assert_rows(exports.scan_csv(spark, str(tmp_path / "odd.csv")), expected)
    with pytest.raises(Exception, match="Malformed CSV row: 1,2,,4"):
        exports.read_csv(spark, str(tmp_path / "odd.csv")).count()


def test_invalid_utf8_bytes_are_replaced_without_affecting_other_characters(
    spark, tmp_path
):
    (tmp_path / "latin.csv").write_bytes("a,b\r\nñ,Bogotá\r\n\r\n".encode("latin-1"))
    assert_rows(
        exports.read_csv(spark, str(tmp_path / "latin.csv")),
        [("\ufffd", "Bogot\ufffd")],
    )


def test_rejects_mismatched_csv_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2")
    (tmp_path / "two.csv").write_text("b,a\n2,1")
    with pytest.raises(Exception, match="has the header"):
        exports.read_csv(spark, str(tmp_path)).collect()


def test_ingestion_and_text_preparation_quarantine_malformed_rows(
    spark, warehouse, source_dir, tmp_path
):
    visits_path, customers_path = (
        source_dir / name for name in (ingestion.VISITS_FILE, ingestion.CUSTOMERS_FILE)
    )
    malformed_row = ",".join([*visit(2).values(), "surplus"])
    visits_path.write_text(visits_path.read_text() + malformed_row)

    report = ingestion.ingest(spark, str(source_dir), warehouse.namespace)
    training_text.prepare_training_text(
        spark, str(visits_path), str(customers_path), str(tmp_path / "text")
    )

    assert report.first() == (VISITS.name, "table", 1, 1)
    for rejects_path in (
        ingestion.get_rejects_path(warehouse, VISITS),
        str(tmp_path / "text/rejected"),
    ):
        assert_rows(
            spark.read.parquet(rejects_path).select(exports.UNPARSED_RECORD),
            [(malformed_row,)],
        )
    with pytest.raises(ingestion.InvalidExportError, match="1 rows have surplus cells"):
        ingestion.load_visits(
            warehouse, str(visits_path), ingestion.LoadOptions(strict=True)
        )


def test_loads_all_events_from_mixed_json_array_and_jsonl_files(warehouse, source_dir):
    events_dir = source_dir / ingestion.EVENTS_FILE
    write_jsonl(events_dir / "lines.json", map(event, range(100)))
    (events_dir / "array ñ#1?+%20.json").write_text(
        "\ufeff\n " + json.dumps([*map(event, range(100, 300))], indent=1)
    )
    assert ingestion.load_events(warehouse, str(events_dir)) == 0
    assert_rows(
        warehouse.read(EVENTS).select("event_id"), [(str(i),) for i in range(300)]
    )


def test_detects_json_format_from_leading_bytes(spark, tmp_path, bytes_read):
    write_jsonl(tmp_path / "lines.json", map(event, range(20_000)))
    write_jsonl(tmp_path / "array.json", [[*map(event, range(20_000))]])
    assert json_arrays.find_array_files(spark, [str(tmp_path)]) == [
        f"file:{tmp_path}/array.json"
    ]
    assert bytes_read() < (tmp_path / "lines.json").stat().st_size / 10


def test_array_detection_requires_array_of_objects_prefix(spark, tmp_path):
    arrays = [
        "[",
        "[]",
        "[}",
        "[ \t",
        "[\r1]",
        "\ufeff[{}]",
        "\n\f" * 3000 + "[" + " \t" * 3000 + "{}]",
    ]
    non_matches = [
        "",
        " \n",
        "{}",
        "[1]",
        "[[{}]]",
        "[INFO] {}",
        "}[{}]",
        " \ufeff[{}]",
        "[" + " " * 3000 + "null]",
    ]
    for i, content in enumerate([*arrays, *non_matches]):
        (tmp_path / f"{i}.json").write_bytes(content.encode())
        (tmp_path / f"{i}.json.gz").write_bytes(
            gzip.compress(content.encode()) if content else b""
        )
    expected = [
        f"file:{tmp_path}/{i}.{extension}"
        for i in range(len(arrays))
        for extension in ("json", "json.gz")
    ]
    assert sorted(json_arrays.find_array_files(spark, [str(tmp_path)])) == expected


def read_array_elements_by_file(spark, input_dir):
    paths = [str(input_dir)]
    rows = json_arrays.read_elements(
        spark, paths, json_arrays.find_array_files(spark, paths)
    ).collect()
    elements_by_file = {}
    for row in rows:
        elements_by_file.setdefault(row.file.rpartition("/")[2], []).append(row.value)
    return elements_by_file


@pytest.mark.parametrize("split_bytes", [1500, 1_000_000])
def test_json_arrays_are_read_losslessly_across_split_and_batch_boundaries(
    spark, tmp_path, configure, split_bytes
):
    rng = random.Random(1)

    def generate_text():
        return "".join(
            rng.choices(
                ["a", '"', "\\", "}", "},{", "[", "]", "\n", "é"], k=rng.randrange(9)
            )
        )

    records = [
        {
            "id": i,
            generate_text(): generate_text(),
            "more": [{generate_text(): {}}, [generate_text()]],
        }
        for i in range(150)
    ]
    records[70:73] = [{"long": '}, {"' * 1000, "deep": [{}] * 1500}, None, 5]
    (tmp_path / "one_line").write_text(
        json.dumps(records, ensure_ascii=False), encoding="utf-8"
    )
    (tmp_path / "indented").write_text(
        json.dumps([*records, [{}]], indent=0) + "\n" * 2000
    )
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 23)

    elements_by_file = read_array_elements_by_file(spark, tmp_path)

    for name, expected in {"one_line": records, "indented": [*records, [{}]]}.items():
        assert sorted(
            json.dumps(json.loads(value)) for value in elements_by_file[name]
        ) == sorted(map(json.dumps, expected))


def test_single_split_json_array_is_read_once(spark, tmp_path, bytes_read):
    records = [{"id_evento": None, "json_detalle": "x" * 100}] * 20_000
    write_jsonl(tmp_path / "array.json", [records])
    assert [
        *map(json.loads, read_array_elements_by_file(spark, tmp_path)["array.json"])
    ] == records
    assert bytes_read() < 1.5 * (tmp_path / "array.json").stat().st_size


def test_empty_export_check_short_circuits_on_first_event(
    warehouse, tmp_path, configure, bytes_read
):
    for i in range(20):
        write_jsonl(tmp_path / f"part-{i}.json", [event(i)] * 20)
    configure("spark.sql.files.maxPartitionBytes", 100_000)
    assert ingestion.load_events(warehouse, str(tmp_path)) == 0
    # Files this small are read in full three times: for format detection, field discovery and the load.
    assert bytes_read() < 3.5 * sum(path.stat().st_size for path in tmp_path.iterdir())
    assert warehouse.read(EVENTS).count() == 400


def test_events_after_malformed_files_are_loaded_and_clean_load_clears_rejects(
    warehouse, tmp_path, configure
):
    for i in range(6):
        (tmp_path / f"{i}.json").write_text("not json\n" * 10)
    write_jsonl(tmp_path / "last.json", [{"id_evento": None}] * 2)
    configure("spark.sql.files.maxPartitionBytes", 1000)
    assert ingestion.load_events(warehouse, str(tmp_path)) == 60
    assert_rows(warehouse.read(EVENTS).select("event_id"), [(None,), (None,)])
    assert ingestion.load_events(warehouse, str(tmp_path / "last.json")) == 0
    assert warehouse.spark.read.parquet(
        ingestion.get_rejects_path(warehouse, EVENTS)
    ).isEmpty()


def test_large_malformed_array_is_quarantined_verbatim_in_small_chunks(
    spark, tmp_path, configure
):
    valid_json = json.dumps([{"id_evento": i} for i in range(200)])
    malformed_files = {
        "cut": valid_json[:-1],
        "comma": valid_json.replace("100},", "100}"),
        "twice": valid_json + valid_json,
    }
    for name, content in {"whole": valid_json, **malformed_files}.items():
        (tmp_path / name).write_text(content)
    configure("spark.sql.files.maxPartitionBytes", 1000)

    elements_by_file = read_array_elements_by_file(spark, tmp_path)

    for name, content in malformed_files.items():
        assert sorted("".join(elements_by_file[name])) == sorted(content)
        assert all(
            chunk in content and len(chunk) < 1100 for chunk in elements_by_file[name]
        )
    events = exports.parsed_rows(exports.read_events(spark, str(tmp_path)))
    assert_rows(events.select("id_evento"), [(str(i),) for i in range(200)])


def test_trailing_content_after_array_counts_as_reject(warehouse, tmp_path):
    write_jsonl(tmp_path / "two arrays.json", [[event(1)], [event(2)]])
    assert ingestion.load_events(warehouse, str(tmp_path)) == 1


def test_ingestion_applies_fallbacks_and_defaults_per_export(
    spark, warehouse, source_dir
):
    write_jsonl(
        source_dir / "eventos_app_2024.json",
        [[{"id_evento": 1, "event_name": "login"}]],
    )
    write_jsonl(
        source_dir / "eventos_app.json/old.json",
        [{"id_evento": 2, "event_name": "search", "metadata": {}}],
    )
    write_jsonl(
        source_dir / "eventos_app.json/part-0.json",
        [{"id_evento": 3, "event_name": "ignored"}],
    )
    last_event = {
        "id_evento": 4,
        "tipo_evento": None,
        "version_app": None,
        "metadata": {"ip": "192.0.2.1"},
    }
    write_jsonl(source_dir / "eventos_app.json/part-1.json", [last_event])

    ingestion.ingest(spark, str(source_dir), warehouse.namespace)

    assert_rows(
        warehouse.read(EVENTS).select(
            "event_id", "event_name", "version_app", "ip_origen"
        ),
        [
            ("1", "login", "", ""),
            ("2", "search", "", ""),
            ("3", None, None, None),
            ("4", None, None, "192.0.2.1"),
        ],
    )
