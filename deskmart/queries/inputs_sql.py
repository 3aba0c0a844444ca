"""DuckDB expressions and common table expressions for the cleaned feeds."""

from deskmart import schemas
from deskmart.functions.cells import MISSING_TOKENS

WHITE_SPACE = r"[\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def missing(cell: str) -> str:
    """Return SQL that checks whether a CSV cell is null or a missing-value token."""
    return f"coalesce({cell} IN {MISSING_TOKENS}, true)"


def has_missing_values(columns: list[str]) -> str:
    """Return SQL that checks whether any of the columns has a missing value."""
    return "(" + " OR ".join(map(missing, columns)) + ")"


def number(cell: str) -> str:
    """Return SQL that parses a cell as a finite double, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({cell}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({cell} AS DOUBLE)) THEN try_cast({cell} AS DOUBLE) END"""


def whole_number(cell: str) -> str:
    """Return SQL that parses a cell as a 64-bit integer, or null if invalid."""
    return f"CASE WHEN ({number(cell)}) % 1 = 0 THEN try_cast({cell} AS BIGINT) END"


def utc_time(cell: str) -> str:
    """Return SQL that parses a cell as a UTC timestamp, or null if invalid."""
    text = f"upper(trim({cell}, ' '))"
    offset = rf"regexp_extract({text}, ':.*([+-]\d\d:\d\d)$', 1)"
    return rf"""CASE WHEN {text} NOT LIKE '0000%' AND regexp_full_match({text},
            '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?)?')
        THEN try_cast(regexp_extract({text}, '^.{{10}}(.[\d:.]+)?') AS TIMESTAMP)
             - coalesce(try_cast(ltrim({offset}, '+') || ':00' AS INTERVAL), INTERVAL 0 SECOND) END"""


def json_number(document: str, field: str) -> str:
    """Return SQL that extracts a number or numeric string from a JSON field as a double, or null if invalid."""
    return number(
        f"json_extract_string(if(json_valid({document}), {document}, NULL), '$.{field}')"
    )


def stripped(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def tokens(text: str) -> str:
    """Return SQL that tokenizes text into a list of lowercase words."""
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}_]+')"


def iso_seconds(timestamp: str) -> str:
    """Return SQL that formats a timestamp as ``YYYY-MM-DDTHH:MM:SSZ``."""
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%SZ')"


def _visits(feed: str, update_id: str) -> str:
    return f"""
    SELECT *, fecha_proceso::DATE AS process_day, {stripped("estado")} = 'COMPLETADO' AS completed FROM (
        SELECT upper(id_atencion) AS id_atencion, upper(id_cliente) AS id_cliente,
               upper(documento_cliente) AS documento_cliente, {utc_time("fecha_atencion")} AS fecha_atencion,
               ({utc_time("fecha_proceso")})::DATE::TIMESTAMP AS fecha_proceso,
               {number("valor_facturado")} AS valor_facturado, upper(estado) AS estado,
               upper(codigo_cups) AS codigo_cups, upper(canal_ingreso) AS canal_ingreso,
               upper(json_detalle) AS json_detalle, json_detalle AS original_detail, {update_id} AS update_id
        FROM {feed} WHERE NOT {has_missing_values(schemas.VISITS.names)}
    ) WHERE fecha_atencion IS NOT NULL AND fecha_proceso IS NOT NULL"""


def active_days(visits_table: str) -> str:
    """Return a subquery of each customer's processing days, with the visit count in the trailing window."""
    return f"""(
    SELECT DISTINCT id_cliente, process_day,
           count(*) OVER (PARTITION BY id_cliente ORDER BY process_day RANGE INTERVAL 30 DAY PRECEDING) AS n
    FROM {visits_table})"""


def recurrence(visits_table: str) -> str:
    """Return a subquery that counts recurring customers per day."""
    return f"""(
    SELECT process_day AS fecha_proceso, count(DISTINCT id_cliente) AS clientes_recurrentes_30d
    FROM {active_days(visits_table)} WHERE n >= 2 GROUP BY ALL)"""


def segment_value(visits_table: str) -> str:
    """Return a subquery that aggregates billing for completed visits by segment and city."""
    return f"""(
    SELECT segmento, ciudad, count(*) AS n_pairs, sum(valor_facturado) AS total_facturado,
           avg(score_crediticio) AS promedio_score_crediticio
    FROM {visits_table} JOIN customers USING (id_cliente) WHERE completed GROUP BY ALL)"""


VISITS = f"visits AS ({_visits('raw_visits', 'NULL::BIGINT')})"

UPDATED_VISITS = f"""{VISITS},
newest_updates AS (
    SELECT * FROM ({_visits("visit_updates", "update_id")})
    QUALIFY row_number() OVER (PARTITION BY id_atencion ORDER BY update_id DESC) = 1
), updated_visits AS (
    SELECT * FROM visits ANTI JOIN newest_updates USING (id_atencion) UNION ALL SELECT * FROM newest_updates
)"""

CUSTOMERS = f"""customers AS (
    SELECT * FROM (
        SELECT upper(id_cliente) AS id_cliente, upper(documento) AS documento,
               {utc_time("fecha_registro")} AS fecha_registro, upper(segmento) AS segmento,
               upper(ciudad) AS ciudad, {whole_number("score_crediticio")} AS score_crediticio
        FROM raw_customers WHERE NOT {has_missing_values(schemas.CUSTOMERS.names)}
    ) WHERE fecha_registro IS NOT NULL
)"""

APP_EVENTS = f"""app_events AS (
    SELECT id_evento AS event_id, id_cliente, tipo_evento AS event_name, plataforma,
           {utc_time("event_ts")} AS fecha_evento, version_app, metadata.ip AS ip_origen,
           {number("latencia_ms")} AS latencia_ms
    FROM raw_events
)"""

PLATFORM_LATENCY = """(
    SELECT plataforma, event_name, avg(latencia_ms) AS latencia_promedio, count(*) AS volumen_eventos
    FROM app_events GROUP BY ALL)"""
