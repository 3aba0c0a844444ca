"""The latency and error reports in DuckDB SQL."""

from deskmart.queries.inputs_sql import APP_EVENTS, VISITS, iso_seconds, json_number

KPI_JSON_LATENCY = f"""
SELECT plataforma, count(*) AS n_events, count(latency) AS n_measured, avg(latency) AS latencia_promedio
FROM (SELECT plataforma, {json_number("json_detalle", "latencia_ms")} AS latency FROM raw_events)
GROUP BY ALL"""

PLATFORM_HEALTH_DAILY = f"""
WITH {APP_EVENTS}, measured AS (
    SELECT plataforma, fecha_evento::DATE AS event_day, latencia_ms AS ms,
           avg(latencia_ms) OVER (
               PARTITION BY plataforma ORDER BY fecha_evento::DATE
               RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
           ) AS week
    FROM app_events WHERE fecha_evento IS NOT NULL AND latencia_ms IS NOT NULL
)
SELECT plataforma, event_day, count(*) FILTER (ms <= 300) AS n_excellent,
       count(*) FILTER (ms > 300 AND ms <= 800) AS n_acceptable, count(*) FILTER (ms > 800) AS n_critical,
       avg(ms) AS mean_ms, any_value(week) AS previous_week_ms
FROM measured GROUP BY ALL"""

ERROR_RATE_BY_VERSION = f"""
SELECT plataforma, version_app, count(*) AS n_events, count(code) AS n_coded,
       count(*) FILTER (code >= 500 AND code < 600) AS n_errors, n_errors / nullif(n_coded, 0) AS error_rate,
       count(DISTINCT id_cliente) FILTER (code >= 500 AND code < 600) AS customers_affected
FROM (SELECT *, {json_number("json_detalle", "status_code")} AS code FROM raw_events) GROUP BY 1, 2"""

VISIT_TELEMETRY_BY_CHANNEL = f"""
WITH {VISITS}
SELECT canal_ingreso, date_trunc('month', fecha_atencion)::DATE AS visit_month, count(*) AS n_visits,
       count(latency) AS n_measured, avg(latency) AS mean_ms, median(latency) AS median_ms
FROM (SELECT *, {json_number("original_detail", "latencia_ms")} AS latency FROM visits) GROUP BY ALL"""

LATENCY_BANDS = """
SELECT DISTINCT request_id, route, floor(10 * ms + 0.5) / 10 AS gauge_ms,
       CASE WHEN ms <= 300 THEN 'Excelente' WHEN ms <= 800 THEN 'Aceptable' ELSE 'Crítico' END AS band
FROM (
    SELECT *, CASE WHEN latency_ms > 0 AND NOT isnan(latency_ms) THEN least(latency_ms, 2000) ELSE 0 END AS ms
    FROM api_requests
)"""

LATEST_REQUEST_LATENCY = f"""
SELECT coalesce(round(max(latency_ms), 2), 0) AS last_latency_ms,
       {iso_seconds("max(finished_at)")} AS updated_at
FROM (FROM api_requests WHERE isfinite(latency_ms) ORDER BY finished_at DESC, request_id DESC LIMIT 1)"""

ROUTE_SERVICE_LEVELS = """
SELECT route, finished_at::DATE AS request_day, count(*) FILTER (ms <= 300) AS n_excellent,
       count(*) FILTER (ms > 300 AND ms <= 800) AS n_acceptable, count(*) FILTER (ms > 800) AS n_critical,
       avg(ms) AS mean_ms, avg((ms < 1000)::INT) AS share_within_target
FROM (SELECT DISTINCT *, latency_ms AS ms FROM api_requests WHERE isfinite(latency_ms)) GROUP BY ALL"""
