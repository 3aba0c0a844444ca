"""The individual pipeline steps in DuckDB SQL."""

from deskmart import schemas
from deskmart.queries.inputs_sql import (
    APP_EVENTS,
    CUSTOMERS,
    VISITS,
    active_days,
    has_missing_values,
    iso_seconds,
    number,
    tokens,
    utc_time,
    whole_number,
)
from deskmart.queries.retrieval_sql import HITS

_VISIT_COLUMNS = ", ".join(schemas.VISITS.names)

DROP_INCOMPLETE = (
    f"SELECT * FROM raw_visits WHERE NOT {has_missing_values(schemas.VISITS.names)}"
)

UPPER_STRINGS = "SELECT upper(COLUMNS(*)) FROM raw_customers"

CONFORM_COLUMNS = f"""
SELECT * EXCLUDE (update_id, received_at) REPLACE (
    {utc_time("fecha_atencion")} AS fecha_atencion, {utc_time("fecha_proceso")} AS fecha_proceso,
    {number("valor_facturado")} AS valor_facturado
) FROM visit_updates"""

FLATTEN_NESTED = """
SELECT * EXCLUDE (metadata, json_detalle), metadata.ip AS metadata_ip,
       metadata.dispositivo.modelo AS metadata_dispositivo_modelo,
       metadata.dispositivo.idioma AS metadata_dispositivo_idioma,
       metadata.etiquetas AS metadata_etiquetas, json_detalle
FROM raw_events"""

MAP_EVENTS = f"WITH {APP_EVENTS} SELECT * FROM app_events"

PARSE_TIMESTAMPS = f"SELECT id_evento, event_ts, {utc_time('event_ts')} AS fecha_evento FROM raw_events"

TRUNCATE_TO_DAY = f"""
SELECT id_atencion, fecha_proceso, ({utc_time("fecha_proceso")})::DATE AS process_day FROM raw_visits"""

COERCE_DOUBLE = f"SELECT id_atencion, valor_facturado, {number('valor_facturado')} AS amount FROM raw_visits"

COERCE_INTEGER = f"""
SELECT id_cliente, score_crediticio, {whole_number("score_crediticio")} AS score FROM raw_customers"""

NORMALIZE_JSON = """
SELECT id_evento, coalesce(json_merge_patch('{}', to_json(metadata))::VARCHAR, '{}') AS metadata
FROM raw_events"""

FILTER_STATUS = f"WITH {VISITS} SELECT {_VISIT_COLUMNS} FROM visits WHERE completed"

FILTER_RECURRING = f"""
WITH {VISITS}
SELECT id_cliente, process_day AS fecha_proceso, n AS atenciones_30d
FROM {active_days("visits")} WHERE n >= 2"""

JOIN_INNER = f"""
WITH {VISITS}, {CUSTOMERS}
SELECT id_cliente, id_atencion, valor_facturado, segmento, ciudad, score_crediticio
FROM visits JOIN customers USING (id_cliente) WHERE completed"""

TOKENIZE = f"""
WITH {VISITS}
SELECT id_atencion, coalesce(array_to_string({tokens("json_detalle")}, ' '), '') AS tokens FROM visits"""

DISTANCE_CUTOFF = f"""
WITH {HITS}
SELECT question_id, hit_rank, chunk_id, distance, texto FROM hits WHERE distance <= 1.8"""

TRUNCATE_TEXT = """
SELECT audit_id, if(length(pregunta) > 40, pregunta[:40] || '…', pregunta) AS label FROM ask_audit"""

FORMAT_TIMESTAMPS = (
    f"SELECT request_id, {iso_seconds('finished_at')} AS ts FROM api_requests"
)
