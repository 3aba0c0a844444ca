"""DuckDB SQL equivalents of the warehouse table jobs. Each query recomputes its result from scratch."""

from deskmart import schemas
from deskmart.queries.inputs_sql import (
    APP_EVENTS,
    CUSTOMERS,
    UPDATED_VISITS,
    VISITS,
    recurrence,
    segment_value,
)

VISITS_IN_DATE_RANGE = f"""
WITH {VISITS}
SELECT id_atencion, id_cliente, fecha_atencion, estado, valor_facturado
FROM visits WHERE fecha_atencion::DATE BETWEEN DATE '2026-01-05' AND DATE '2026-01-11'"""

APPLY_RETENTION = f"""
WITH {VISITS}, {APP_EVENTS}, stored AS (
    SELECT 'atenciones' AS table_name, fecha_atencion::DATE AS stored_day FROM visits
    UNION ALL
    SELECT 'eventos_app', fecha_evento::DATE FROM app_events
)
SELECT table_name, stored_day, count(*) AS rows_before,
       count(*) FILTER (stored_day IS NULL OR stored_day >= DATE '2024-03-01') AS rows_after
FROM stored GROUP BY ALL"""

UPSERT_VISITS = f"WITH {UPDATED_VISITS} SELECT {', '.join(schemas.VISITS.names)}, update_id FROM updated_visits"

REFRESH_RECURRENCE_AFTER_UPDATES = f"""
WITH {UPDATED_VISITS}
SELECT fecha_proceso, coalesce(earlier.clientes_recurrentes_30d, 0) AS recurring_before,
       coalesce(later.clientes_recurrentes_30d, 0) AS recurring_after
FROM {recurrence("visits")} AS earlier
FULL JOIN {recurrence("updated_visits")} AS later USING (fecha_proceso)"""

REFRESH_SEGMENT_VALUE_AFTER_UPDATES = f"""
WITH {UPDATED_VISITS}, {CUSTOMERS}
SELECT segmento, ciudad, earlier.total_facturado AS total_before, later.total_facturado AS total_after,
       later.promedio_score_crediticio AS score_after
FROM {segment_value("visits")} AS earlier
FULL JOIN {segment_value("updated_visits")} AS later USING (segmento, ciudad)"""

MAINTAIN_WAREHOUSE = f"""
WITH {UPDATED_VISITS}, {CUSTOMERS}, {APP_EVENTS},
retained AS (SELECT * FROM updated_visits WHERE fecha_atencion >= DATE '2024-03-01')
SELECT 'recurrencia_30d' AS kpi, fecha_proceso::VARCHAR AS key_1, NULL::VARCHAR AS key_2,
       clientes_recurrentes_30d::DOUBLE AS kpi_value
FROM {recurrence("retained")}
UNION ALL SELECT 'valor_por_segmento', segmento, ciudad, total_facturado FROM {segment_value("retained")}
UNION ALL SELECT 'latencia_plataforma', plataforma, event_name, avg(latencia_ms)
FROM app_events WHERE fecha_evento IS NULL OR fecha_evento >= DATE '2024-03-01' GROUP BY ALL"""
