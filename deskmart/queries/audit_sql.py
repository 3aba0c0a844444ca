"""DuckDB SQL reference queries for the audit log reports."""

from deskmart.queries.inputs_sql import WHITE_SPACE, stripped, utc_time

_CITED = f"""cited AS (
    SELECT audit_id, logged_at, place, cita.archivo, cita.fragmento
    FROM (
        SELECT audit_id, {utc_time("ts")} AS logged_at, unnest(citas) AS cita,
               generate_subscripts(citas, 1) AS place
        FROM ask_audit
    ) WHERE cita.archivo <> ''
)"""

AUDIT_CITATION_STATS = f"""
WITH {_CITED}
SELECT archivo, fragmento, count(*) AS n_citations, count(*) FILTER (place = 1) AS n_first,
       avg(place) AS mean_place, max(logged_at)::DATE AS last_cited_day
FROM cited GROUP BY ALL"""

AUDIT_UNANSWERED_SHARE = f"""
SELECT ({utc_time("ts")})::DATE AS audit_day, count(*) AS n_questions,
       count(*) FILTER (len(citas) = 0) AS n_unanswered, n_unanswered / n_questions AS unanswered_share,
       avg(len(citas)) AS mean_citations
FROM ask_audit GROUP BY 1"""

FREQUENT_UNANSWERED_QUESTIONS = f"""
SELECT *, row_number() OVER (ORDER BY n_unanswered DESC, question_text)::INT AS sort_order
FROM (
    SELECT regexp_replace(lower({stripped("pregunta")}), '{WHITE_SPACE}+', ' ', 'g') AS question_text,
           count(*) FILTER (len(citas) = 0) AS n_unanswered, count(*) AS n_asked
    FROM ask_audit GROUP BY 1
) WHERE n_unanswered > 0 QUALIFY sort_order <= 100"""

INDEX_CITATION_COVERAGE = f"""
WITH {_CITED}, entries AS (
    SELECT archivo, 'chunk' AS kind FROM kb_index
    UNION ALL SELECT archivo, 'uncited' FROM kb_index ANTI JOIN cited USING (archivo, fragmento)
    UNION ALL SELECT archivo, 'citation' FROM cited
    UNION ALL SELECT archivo, 'dangling' FROM cited ANTI JOIN kb_index USING (archivo, fragmento)
)
SELECT archivo, count(*) FILTER (kind = 'chunk') AS n_chunks,
       count(*) FILTER (kind = 'uncited') AS n_uncited_chunks,
       count(*) FILTER (kind = 'citation') AS n_citations, count(*) FILTER (kind = 'dangling') AS n_dangling
FROM entries GROUP BY ALL"""

FILE_COCITATIONS = f"""
WITH {_CITED}, holders AS (
    SELECT *, count(*) OVER (PARTITION BY archivo) AS records FROM (SELECT DISTINCT audit_id, archivo FROM cited)
)
SELECT a.archivo AS archivo_a, b.archivo AS archivo_b, count(*) AS n_together,
       count(*) / (any_value(a.records + b.records) - count(*)) AS overlap
FROM holders AS a JOIN holders AS b USING (audit_id) WHERE a.archivo < b.archivo GROUP BY 1, 2"""

CITED_FILE_GROUPS = f"""
WITH RECURSIVE {_CITED}, links AS (
    SELECT DISTINCT a.archivo AS reached, b.archivo AS linked FROM cited AS a JOIN cited AS b USING (audit_id)
), reach (archivo, reached) AS (
    SELECT archivo, archivo FROM cited UNION SELECT archivo, linked FROM reach JOIN links USING (reached)
)
SELECT archivo, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""

RANK_CITED_FILES = f"""
WITH RECURSIVE {_CITED}, weighted AS (
    SELECT audit_id, archivo, count(*) OVER (PARTITION BY archivo) AS n_citations,
           count(*) OVER (PARTITION BY audit_id) AS record_size, count(DISTINCT archivo) OVER () AS n_files
    FROM cited
), steps AS (
    SELECT a.archivo, b.archivo AS target, b.n_citations, b.n_files,
           sum(1 / a.n_citations / a.record_size) AS chance
    FROM weighted AS a JOIN weighted AS b USING (audit_id) GROUP BY ALL
), scores (iteration, archivo, n_citations, score) AS (
    SELECT DISTINCT 0, archivo, n_citations, 1 / n_files FROM weighted
    UNION ALL
    SELECT iteration + 1, target, steps.n_citations, 0.15::DOUBLE / n_files + 0.85 * sum(score * chance)
    FROM scores JOIN steps USING (archivo) WHERE iteration < 20
    GROUP BY iteration, target, steps.n_citations, n_files
)
SELECT archivo, n_citations, score FROM scores WHERE iteration = 20"""
