"""The KPI queries in DuckDB SQL."""

from deskmart.queries.inputs_sql import (
    APP_EVENTS,
    CUSTOMERS,
    PLATFORM_LATENCY,
    VISITS,
    active_days,
    recurrence,
    segment_value,
)

KPI_RECURRENCE_30D = f"""
WITH {VISITS}
SELECT *, row_number() OVER (ORDER BY fecha_proceso)::INT AS sort_order FROM {recurrence("visits")}"""

KPI_VALUE_BY_SEGMENT = f"""
WITH {VISITS}, {CUSTOMERS}
SELECT * EXCLUDE (n_pairs), row_number() OVER (ORDER BY segmento, ciudad)::INT AS sort_order
FROM {segment_value("visits")}"""

KPI_PLATFORM_LATENCY = f"""
WITH {APP_EVENTS}
SELECT *, row_number() OVER (
    ORDER BY latencia_promedio DESC NULLS LAST, plataforma NULLS FIRST, event_name NULLS FIRST
)::INT AS sort_order
FROM {PLATFORM_LATENCY}"""

_RATE = """count(DISTINCT id_cliente) AS active_customers,
       count(DISTINCT id_cliente) FILTER (n >= 2) AS recurring_customers,
       100 * recurring_customers / active_customers AS recurring_pct"""

KPI_RECURRENCE_RATE = f"""
WITH {VISITS}
SELECT process_day AS fecha_proceso, {_RATE} FROM {active_days("visits")} GROUP BY 1"""

RECURRENCE_BY_SEGMENT = f"""
WITH {VISITS}, {CUSTOMERS}
SELECT segmento, date_trunc('month', process_day)::DATE AS process_month, {_RATE}
FROM {active_days("visits")} LEFT JOIN customers USING (id_cliente) GROUP BY 1, 2"""

ROLLING_VISIT_COUNT = f"""
WITH {VISITS}
SELECT id_atencion, id_cliente, process_day AS fecha_proceso, n AS atenciones_30d
FROM visits JOIN {active_days("visits")} USING (id_cliente, process_day)"""

TOP_CITIES_BY_SEGMENT = f"""
WITH {VISITS}, {CUSTOMERS}, cities AS (
    SELECT date_trunc('month', fecha_atencion)::DATE AS visit_month, segmento, ciudad,
           round(sum(valor_facturado), 2) AS total_facturado
    FROM visits JOIN customers USING (id_cliente) WHERE completed AND valor_facturado IS NOT NULL GROUP BY ALL
)
SELECT visit_month, segmento,
       row_number() OVER (rivals ORDER BY total_facturado DESC, ciudad)::INT AS city_rank, ciudad,
       total_facturado, total_facturado / nullif(sum(total_facturado) OVER rivals, 0) AS billing_share
FROM cities WINDOW rivals AS (PARTITION BY visit_month, segmento) QUALIFY city_rank <= 3"""

KPI_RECURRENCE_SNAPSHOT = f"""
WITH {VISITS}, requests (requested_at, cached_at) AS (
    VALUES ('2026-03-01T00:00:00Z', '2026-03-01T00:00:00Z'),
           ('2026-03-01T00:59:59Z', '2026-03-01T00:00:00Z'),
           ('2026-03-01T01:00:00Z', '2026-03-01T01:00:00Z')
)
SELECT requested_at, fecha_proceso || ' 00:00:00+00:00' AS fecha_proceso, clientes_recurrentes_30d,
       'v_kpi_recurrencia_30d' AS vista, cached_at
FROM requests, {recurrence("visits")}"""

MATERIALIZE_KPIS = f"""
WITH {VISITS}, {CUSTOMERS}, {APP_EVENTS}
SELECT 'valor_por_segmento' AS kpi, segmento AS key_1, ciudad AS key_2, total_facturado AS total,
       promedio_score_crediticio AS mean
FROM {segment_value("visits")}
UNION ALL
SELECT 'latencia_plataforma', plataforma, event_name, volumen_eventos, latencia_promedio
FROM {PLATFORM_LATENCY}"""
