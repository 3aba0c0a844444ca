"""Batch equivalents of the streaming jobs in DuckDB SQL."""

from deskmart.queries.inputs_sql import (
    APP_EVENTS,
    CUSTOMERS,
    VISITS,
    iso_seconds,
    recurrence,
    segment_value,
)
from deskmart.queries.manuals_sql import CHANGED_FILES, chunks
from deskmart.queries.retrieval_sql import ANSWERS

STREAM_RECURRENCE_30D = f"WITH {VISITS} SELECT * FROM {recurrence('visits')}"

STREAM_VALUE_BY_SEGMENT = (
    f"WITH {VISITS}, {CUSTOMERS} SELECT * FROM {segment_value('visits')}"
)

STREAM_PLATFORM_LATENCY = f"""
WITH {APP_EVENTS}
SELECT date_trunc('hour', fecha_evento) AS hour_start, plataforma, event_name, count(*) AS volumen_eventos,
       avg(latencia_ms) AS latencia_promedio
FROM app_events WHERE fecha_evento IS NOT NULL GROUP BY ALL"""

STREAM_LATEST_LATENCY = f"""
SELECT route, request_id, round(latency_ms, 2) AS last_latency_ms, {iso_seconds("finished_at")} AS updated_at
FROM api_requests WHERE isfinite(latency_ms)
QUALIFY row_number() OVER (PARTITION BY route ORDER BY finished_at DESC, request_id DESC) = 1"""

STREAM_ANSWERS = f"WITH {ANSWERS} SELECT question_id, ts, respuesta, citas FROM answers"

STREAM_KB_INDEX = f"""
WITH {CHANGED_FILES}
SELECT file_path, change_id, count(*)::INT AS n_chunks, sum(length(texto))::BIGINT AS total_chars
FROM {chunks("changed_files")} JOIN changed_files USING (file_path) GROUP BY ALL"""
