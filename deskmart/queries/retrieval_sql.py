"""The retrieval and answer queries in DuckDB SQL, using brute-force search."""

from deskmart.queries.inputs_sql import iso_seconds, tokens

_HAS_VALID_EMBEDDING = "(len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384)"

HITS = f"""asked AS (
    SELECT DISTINCT ON (question_id) * FROM questions WHERE length(pregunta) BETWEEN 1 AND 2000 AND {_HAS_VALID_EMBEDDING}
), distances AS (
    SELECT question_id, chunk_id, archivo, fragmento, texto,
           list_sum(list_transform(
               list_zip(q.embedding, c.embedding), lambda pair: (pair[1]::DOUBLE - pair[2]::DOUBLE) ** 2
           )) AS distance
    FROM asked AS q, (SELECT * FROM kb_index WHERE {_HAS_VALID_EMBEDDING}) AS c
), hits AS (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY distance, chunk_id)::INT AS hit_rank
    FROM distances QUALIFY hit_rank <= 5
)"""

ANSWERS = f"""{HITS}, answers AS (
    SELECT question_id, {iso_seconds("asked_at")} AS ts, pregunta,
           coalesce(string_agg(texto, chr(10) || chr(10) ORDER BY hit_rank),
                    'No encontré información precisa en los manuales para tu pregunta.') AS respuesta,
           coalesce(string_agg(archivo || '#' || fragmento, '|' ORDER BY hit_rank), '') AS citas,
           count(hit_rank)::INT AS n_citas
    FROM asked LEFT JOIN (SELECT * FROM hits WHERE distance <= 1.8) USING (question_id) GROUP BY 1, 2, 3
)"""

VALIDATE_QUESTIONS = f"""
SELECT DISTINCT question_id, length(pregunta)::INT AS n_chars,
       CASE WHEN pregunta IS NULL THEN 'missing' WHEN pregunta = '' THEN 'empty'
            WHEN length(pregunta) > 2000 THEN 'too_long' WHEN {_HAS_VALID_EMBEDDING} THEN 'ok'
            ELSE 'bad_vector' END AS verdict
FROM questions"""

NEAREST_CHUNKS = f"""
WITH {HITS}
SELECT question_id, hit_rank, chunk_id, archivo, fragmento, distance, distance <= 1.8 AS within_cutoff
FROM hits"""

ANSWER_QUESTIONS = (
    f"WITH {ANSWERS} SELECT question_id, respuesta, citas, n_citas FROM answers"
)

APPEND_ANSWER_AUDIT = f"""
WITH {ANSWERS}
SELECT question_id, ts, pregunta[:500] AS pregunta, citas, respuesta[:300] AS respuesta_preview FROM answers
UNION ALL
SELECT NULL, ts, pregunta,
       coalesce(array_to_string(list_transform(citas, lambda c: concat(c.archivo, '#', c.fragmento)), '|'), ''),
       respuesta_preview
FROM ask_audit"""

CITATION_GRAPHS = f"""
WITH {HITS}, cited AS (SELECT * FROM hits WHERE distance <= 1.8 AND archivo <> '')
SELECT question_id, 'node' AS element, 0 AS seq, 'query_' || question_id AS node_id, NULL::VARCHAR AS target,
       if(length(pregunta) > 40, pregunta[:40] || '…', pregunta) AS label, 50 AS symbol_size, 0 AS category
FROM asked
UNION ALL
SELECT question_id, 'node', row_number() OVER (PARTITION BY question_id ORDER BY min(hit_rank))::INT,
       archivo, NULL, archivo, 30, 1
FROM cited GROUP BY question_id, archivo
UNION ALL
SELECT question_id, 'link', row_number() OVER (PARTITION BY question_id ORDER BY hit_rank)::INT,
       'query_' || question_id, archivo, NULL, NULL, NULL
FROM cited"""

DISTANCE_CUTOFF_SWEEP = f"""
WITH {HITS}
SELECT *, n_answered / nullif(n_questions, 0) AS answered_share FROM (
    SELECT cutoff, (SELECT count(*) FROM asked) AS n_questions,
           (SELECT count(DISTINCT question_id) FROM hits WHERE distance <= cutoff::DOUBLE) AS n_answered,
           (SELECT count(*) FROM hits WHERE distance <= cutoff::DOUBLE) AS n_citations
    FROM (SELECT unnest(['0.6', '0.9', '1.2', '1.5', '1.8', '2.1']) AS cutoff)
)"""

LEXICAL_CHUNK_SEARCH = f"""
WITH words AS (
    SELECT false AS is_question, chunk_id AS id, unnest({tokens("texto")}) AS token FROM kb_index
    UNION ALL
    SELECT true, question_id, unnest({tokens("pregunta")})
    FROM (SELECT DISTINCT question_id, pregunta FROM questions WHERE length(pregunta) BETWEEN 1 AND 2000)
), rarity AS (
    SELECT token, ln((SELECT count(*) FROM kb_index) / count(DISTINCT id)) AS idf
    FROM words WHERE NOT is_question GROUP BY token
), weights AS (
    SELECT is_question, id, token, count(*) * any_value(idf) AS weight
    FROM words JOIN rarity USING (token) WHERE idf > 0 GROUP BY ALL
), units AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY is_question, id)) AS unit FROM weights
), distances AS (
    SELECT q.id AS question_id, c.id AS chunk_id, abs(round(2 - 2 * sum(q.unit * c.unit), 9)) AS distance
    FROM units AS q JOIN units AS c USING (token) WHERE q.is_question AND NOT c.is_question GROUP BY ALL
)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY distance, chunk_id)::INT AS hit_rank,
       chunk_id, distance
FROM distances WHERE distance <= 1.8 QUALIFY hit_rank <= 5"""
