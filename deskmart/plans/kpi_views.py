"""SQL views of the three KPIs, for users who query the warehouse directly.

A catalog stores views only as SQL text, so these reimplement the DataFrame operators, with the same
pre-aggregation before the window and the join. Tests verify that both implementations return the same results.
"""

from pyspark.sql import DataFrame

from deskmart.functions.text import WHITE_SPACE
from deskmart.operators.billing import COMPLETED
from deskmart.operators.recurrence import MIN_VISITS, WINDOW_DAYS
from deskmart.sources.warehouse import CUSTOMERS, EVENTS, VISITS, Warehouse

RECURRENCE_VIEW = "v_kpi_recurrencia_30d"
SEGMENT_VALUE_VIEW = "v_kpi_valor_por_segmento"
PLATFORM_LATENCY_VIEW = "v_kpi_latencia_plataforma"

_ESCAPED_WHITE_SPACE = "".join(f"\\u{ord(char):04x}" for char in WHITE_SPACE)

_DEFINITIONS = {
    RECURRENCE_VIEW: f"""
        WITH customer_days AS (
            SELECT id_cliente, int(floor(unix_seconds(fecha_proceso) / 86400)) AS utc_day, count(*) AS visits
            FROM {{visits}} WHERE fecha_proceso IS NOT NULL GROUP BY ALL
        ), trailing AS (
            SELECT id_cliente, utc_day,
                   sum(visits) OVER (PARTITION BY id_cliente ORDER BY utc_day RANGE {WINDOW_DAYS} PRECEDING) AS visits
            FROM customer_days
        )
        SELECT date_from_unix_date(utc_day) AS fecha_proceso, count(id_cliente) AS clientes_recurrentes_30d
        FROM trailing WHERE visits >= {MIN_VISITS} GROUP BY utc_day ORDER BY fecha_proceso""",
    SEGMENT_VALUE_VIEW: f"""
        WITH billed AS (
            SELECT id_cliente, count(*) AS visits, sum(valor_facturado) AS amount
            FROM {{visits}} WHERE upper(btrim(estado, '{_ESCAPED_WHITE_SPACE}')) = '{COMPLETED}' GROUP BY ALL
        ), profiles AS (
            SELECT id_cliente, segmento, ciudad, count(*) AS copies,
                   count(score_crediticio) AS scores, sum(double(score_crediticio)) AS score
            FROM {{customers}} GROUP BY ALL
        )
        SELECT segmento, ciudad, sum(amount * copies) AS total_facturado,
               try_divide(sum(score * visits), sum(scores * visits)) AS promedio_score_crediticio
        FROM billed JOIN profiles USING (id_cliente) GROUP BY ALL ORDER BY segmento, ciudad""",
    PLATFORM_LATENCY_VIEW: """
        SELECT plataforma, event_name, avg(latencia_ms) AS latencia_promedio, count(*) AS volumen_eventos
        FROM {events} GROUP BY ALL ORDER BY latencia_promedio DESC, plataforma, event_name""",
}


def publish_views(warehouse: Warehouse) -> list[str]:
    """Create or replace the KPI views over the warehouse's tables, and return their names."""
    tables = {"visits": VISITS, "customers": CUSTOMERS, "events": EVENTS}
    for table in tables.values():
        warehouse.create(table)
    identifiers = {
        placeholder: warehouse.identifier(table.name)
        for placeholder, table in tables.items()
    }
    for name, definition in _DEFINITIONS.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.identifier(name)} AS {definition.format(**identifiers)}"
        )
    return list(_DEFINITIONS)


def as_session_view(kpi_df: DataFrame, name: str) -> DataFrame:
    """Register a KPI computed outside a warehouse as a temporary view, and return the DataFrame."""
    kpi_df.createOrReplaceTempView(name)
    return kpi_df
