"""The data quality reports in DuckDB SQL."""

from deskmart import schemas
from deskmart.queries.inputs_sql import (
    CUSTOMERS,
    has_missing_values,
    missing,
    number,
    stripped,
    utc_time,
    whole_number,
)

_PARSERS = {
    "fecha_atencion": utc_time,
    "fecha_proceso": utc_time,
    "fecha_registro": utc_time,
    "valor_facturado": number,
    "score_crediticio": whole_number,
}

CLEANING_LOSS_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) FILTER ({missing(column)}) AS n_missing,
           count(*) FILTER ({missing(column)} AND NOT {has_missing_values([other for other in columns if other != column])})
               AS n_only_missing,
           count(*) FILTER (NOT {missing(column)} AND ({_PARSERS.get(column, str)(column)}) IS NULL) AS n_unparsed
    FROM {feed}"""
    for feed, columns in (
        ("raw_visits", schemas.VISITS.names),
        ("raw_customers", schemas.CUSTOMERS.names),
    )
    for column in columns
)

REPEATED_KEY_REPORT = f"""
SELECT 'raw_visits' AS table_name, id_atencion AS id_value, count(*) AS n_rows, count(DISTINCT r) AS n_versions
FROM raw_visits AS r WHERE NOT {missing("id_atencion")} GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'raw_customers', id_cliente, count(*), count(DISTINCT r)
FROM raw_customers AS r WHERE NOT {missing("id_cliente")} GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'raw_events', id_evento, count(*), count(DISTINCT r)
FROM raw_events AS r WHERE id_evento IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

BILLING_RECONCILIATION = f"""
WITH {CUSTOMERS}, traced AS (
    SELECT coalesce({number("valor_facturado")}, 0) AS amount, copies,
           CASE WHEN {has_missing_values(schemas.VISITS.names)} THEN 'incomplete'
                WHEN {utc_time("fecha_atencion")} IS NULL THEN 'bad_time'
                WHEN {utc_time("fecha_proceso")} IS NULL THEN 'bad_time'
                WHEN upper({stripped("estado")}) <> 'COMPLETADO' THEN 'not_completed'
                WHEN copies = 0 THEN 'orphan'
                WHEN copies > 1 THEN 'multiplied'
                ELSE 'counted_once' END AS outcome
    FROM (
        SELECT *, (SELECT count(*) FROM customers AS c WHERE c.id_cliente = upper(v.id_cliente)) AS copies
        FROM raw_visits AS v
    )
)
SELECT outcome, count(*) AS n_rows, sum(amount) AS raw_amount,
       sum(if(outcome IN ('multiplied', 'counted_once'), amount * copies, 0)) AS kpi_amount
FROM traced GROUP BY ALL"""

_EVENT_FIELDS = [
    *(name for name in schemas.RAW_EVENTS.names if name != "metadata"),
    "metadata.ip",
    "metadata.dispositivo.modelo",
    "metadata.dispositivo.idioma",
    "metadata.etiquetas",
]

EVENT_FIELD_PROFILE = " UNION ALL ".join(
    f"""SELECT version_app, '{field}' AS field_path, count(*) AS n_events, count({field}) AS n_filled
        FROM raw_events GROUP BY version_app"""
    for field in _EVENT_FIELDS
)
