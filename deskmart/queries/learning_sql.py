"""The vocabulary queries in DuckDB SQL."""

from deskmart.queries.inputs_sql import VISITS, tokens

_OCCURRENCES = f"""{VISITS}, texts AS (
    SELECT row_number() OVER (ORDER BY fecha_atencion, id_atencion, json_detalle) AS visit, id_atencion,
           fecha_atencion < TIMESTAMP '2026-02-01' AS is_past, {tokens("json_detalle")} AS tokens
    FROM visits
), occurrences AS (
    SELECT visit, is_past, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM texts
)"""

BUILD_VOCABULARY = f"""
WITH {_OCCURRENCES}
SELECT token, row_number() OVER (ORDER BY min([visit, place])) AS token_id, count(*) AS occurrences
FROM occurrences GROUP BY token
UNION ALL
SELECT '<unk>', 0, 0"""

ENCODE_NEW_VISITS = f"""
WITH {_OCCURRENCES}, vocabulary AS (
    SELECT token, row_number() OVER (ORDER BY min([visit, place])) AS token_id
    FROM occurrences WHERE is_past GROUP BY token
), encoded AS (
    SELECT visit, place, coalesce(token_id, 0) AS id FROM occurrences LEFT JOIN vocabulary USING (token)
)
SELECT id_atencion, coalesce(string_agg(id, ' ' ORDER BY place), '') AS token_ids, count(id)::INT AS n_tokens,
       (count(*) FILTER (id = 0))::INT AS n_unknown
FROM texts LEFT JOIN encoded USING (visit) WHERE NOT is_past GROUP BY visit, id_atencion"""
