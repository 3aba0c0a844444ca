"""DuckDB SQL reference queries for the customer reports."""

from deskmart.queries.inputs_sql import (
    APP_EVENTS,
    CUSTOMERS,
    VISITS,
    active_days,
    stripped,
)

ENRICH_VISITS = f"""
WITH {VISITS}, {CUSTOMERS}
SELECT id_atencion, id_cliente, fecha_atencion, estado, valor_facturado,
       documento, fecha_registro, segmento, ciudad, score_crediticio
FROM visits LEFT JOIN customers USING (id_cliente)"""

_NORMALIZED_ID = rf"ltrim(regexp_replace({stripped('id_cliente')}, '\.0$', ''), '0')"

ORPHAN_VISITS = f"""
WITH {VISITS}, {CUSTOMERS}
SELECT id_atencion, id_cliente, valor_facturado,
       CASE WHEN id_cliente IN (SELECT upper(id_cliente) FROM raw_customers) THEN 'customer_dropped'
            WHEN {_NORMALIZED_ID} IN (SELECT {_NORMALIZED_ID} FROM customers) THEN 'id_encoding'
            ELSE 'unknown' END AS cause
FROM visits ANTI JOIN customers USING (id_cliente)"""

CUSTOMER_VISIT_HISTORY = f"""
WITH {VISITS}, days AS (
    SELECT id_cliente, fecha_atencion::DATE AS visit_day, count(*) AS n_visits,
           sum(coalesce(valor_facturado, 0)) AS billed
    FROM visits GROUP BY ALL
)
SELECT id_cliente, visit_day, n_visits, (row_number() OVER history)::INT AS day_number,
       (visit_day - lag(visit_day) OVER history)::INT AS days_since_previous,
       sum(billed) OVER history AS billed_to_date
FROM days WINDOW history AS (PARTITION BY id_cliente ORDER BY visit_day)"""

CUSTOMER_DENSITY = f"""
WITH {VISITS}, {CUSTOMERS}
SELECT ['city_segment', 'city', 'segment', 'all'][grouping(ciudad, segmento) + 1] AS group_level,
       ciudad, segmento, count(DISTINCT id_cliente) AS n_customers,
       count(DISTINCT id_cliente) FILTER (id_cliente IN (SELECT id_cliente FROM visits)) AS n_served
FROM customers GROUP BY CUBE (ciudad, segmento) HAVING count(*) > 0"""

CUSTOMER_OVERVIEW = f"""
WITH {VISITS}, {CUSTOMERS}, {APP_EVENTS}
SELECT id AS id_cliente,
       (SELECT count(*) FROM visits WHERE id_cliente = id) AS n_visits,
       (SELECT coalesce(sum(valor_facturado), 0) FROM visits WHERE id_cliente = id AND completed)
           AS completed_billing,
       (SELECT max(fecha_atencion)::DATE FROM visits WHERE id_cliente = id) AS last_visit_day,
       id IN (SELECT id_cliente FROM {active_days("visits")} WHERE n >= 2) AS ever_recurred,
       (SELECT count(*) FROM app_events WHERE upper(id_cliente) = id) AS n_events,
       (SELECT avg(latencia_ms) FROM app_events WHERE upper(id_cliente) = id) AS mean_latency_ms
FROM (SELECT DISTINCT id_cliente AS id FROM customers)"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE {VISITS}, {CUSTOMERS}, uses AS (
    SELECT id_cliente, documento FROM customers UNION SELECT id_cliente, documento_cliente FROM visits
), links AS (
    SELECT one.id_cliente AS reached, other.id_cliente AS linked
    FROM uses AS one JOIN uses AS other USING (documento) WHERE length(documento) > 4
), reach (id_cliente, reached) AS (
    SELECT id_cliente, id_cliente FROM uses
    UNION
    SELECT id_cliente, linked FROM reach JOIN links USING (reached)
)
SELECT id_cliente, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""

RECURRENCE_BY_PERSON = f"""
WITH {VISITS}, people AS ({CUSTOMER_IDENTITY_GROUPS}), person_visits AS (
    SELECT group_id AS id_cliente, process_day FROM visits JOIN people USING (id_cliente)
), recurring_people AS (
    SELECT id_cliente AS group_id, process_day FROM {active_days("person_visits")} WHERE n >= 2
), recurring_ids AS (
    SELECT * FROM {active_days("visits")} JOIN people USING (id_cliente) WHERE n >= 2
)
SELECT process_day AS fecha_proceso, count(id_cliente) AS recurring_ids,
       count(DISTINCT group_id) AS recurring_people, count(*) FILTER (id_cliente IS NULL) AS hidden_people
FROM recurring_people LEFT JOIN recurring_ids USING (group_id, process_day) GROUP BY ALL"""
