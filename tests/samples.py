"""Builders for small test inputs. All people, document numbers, addresses and corrupted text are synthetic."""

import csv
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from deskmart.functions.vectors import DIMENSION
from deskmart.sources.feeds import FEEDS, feed_path

Row = dict[str, object]
MODIFIED_AT = datetime(2026, 3, 1, 12, tzinfo=UTC)


def visit(
    visit_id: object = 1,
    customer: str | None = "1",
    day: str | None = "2026-01-01",
    **fields: object,
) -> Row:
    return {
        "id_atencion": str(visit_id),
        "id_cliente": customer,
        "documento_cliente": "00123456",
        "fecha_atencion": day,
        "fecha_proceso": day,
        "valor_facturado": "100",
        "estado": "Completado",
        "codigo_cups": "010203",
        "canal_ingreso": "web",
        "json_detalle": "{}",
    } | fields


def update(update_id: int, *args: object, **fields: object) -> Row:
    return {"update_id": update_id, "received_at": MODIFIED_AT} | visit(*args, **fields)


def customer(customer_id: str | None = "1", **fields: object) -> Row:
    return {
        "id_cliente": customer_id,
        "documento": f"0000{customer_id}",
        "fecha_registro": "2025-01-10 08:00:00",
        "segmento": "Particular",
        "ciudad": "Bogotá",
        "score_crediticio": "700",
    } | fields


def event(event_id: object = 1, **fields: object) -> Row:
    return {
        "id_evento": str(event_id),
        "id_cliente": "1",
        "tipo_evento": "login",
        "plataforma": "Web",
        "event_ts": "2026-01-01T10:00:00Z",
        "latencia_ms": "100",
    } | fields


def make_manual_row(path: str, content: str | bytes | None) -> Row:
    return {
        "file_path": path,
        "modified_at": MODIFIED_AT,
        "file_bytes": content.encode() if isinstance(content, str) else content,
    }


def change(
    change_id: int, path: str, content: str | bytes | None, deleted: bool = False
) -> Row:
    return make_manual_row(path, content) | {
        "change_id": change_id,
        "changed_at": MODIFIED_AT,
        "is_deleted": deleted,
    }


def make_embedding(*values: float | None) -> list[float | None]:
    """Return the values zero-padded to the embedding dimension."""
    return [*values, *[0.0] * (DIMENSION - len(values))]


def chunk(
    chunk_id: int,
    file_name: str,
    fragment: int,
    embedding: list,
    text: str | None = None,
) -> Row:
    text = f"{file_name} {fragment}" if text is None else text
    return {
        "chunk_id": chunk_id,
        "archivo": file_name,
        "fragmento": fragment,
        "texto": text,
        "embedding": embedding,
    }


def question(
    question_id: int, embedding: list | None = None, text: str | None = "¿Qué es?"
) -> Row:
    asked_at = MODIFIED_AT + timedelta(seconds=question_id, microseconds=999_999)
    return {
        "question_id": question_id,
        "asked_at": asked_at,
        "pregunta": text,
        "embedding": embedding,
    }


def request(
    request_id: int,
    offset_seconds: float,
    latency_ms: float | None,
    route: str | None = "/ask",
) -> Row:
    return {
        "request_id": request_id,
        "finished_at": MODIFIED_AT + timedelta(seconds=offset_seconds),
        "route": route,
        "latency_ms": latency_ms,
    }


def _make_arrow_table(feed: str, rows: Iterable[Row]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(FEEDS[feed]))


def create_feed_df(spark: SparkSession, feed: str, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame from the rows using the feed's schema."""
    return spark.createDataFrame(_make_arrow_table(feed, rows))


def append_to_feed(data_dir: Path, feed: str, rows: Iterable[Row]) -> None:
    """Append the rows to a feed as one Parquet file."""
    feed_dir = Path(feed_path(str(data_dir), feed))
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _make_arrow_table(feed, rows),
        feed_dir / f"part-{len(list(feed_dir.iterdir())):05d}.parquet",
    )


def write_csv(path: Path, rows: list[Mapping[str, object]]) -> str:
    """Write the rows as a spreadsheet-style CSV export and return its path."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, rows[0], lineterminator="\n")
        writer.writeheader()
        writer.writerows(rows)
    return str(path)
