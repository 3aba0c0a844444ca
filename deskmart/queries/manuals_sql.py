"""The chunking queries in DuckDB SQL."""

from deskmart.queries.inputs_sql import stripped

# Regexes for hex-encoded UTF-8 (RFC 3629): a continuation byte, and the first two bytes of 3- and 4-byte sequences.
_CONTINUATION_BYTE = "(?:[89AB].)"
_THREE_BYTE_PREFIX = f"(?:E0[AB].|E[1-9ABCEF]{_CONTINUATION_BYTE}|ED[89].)"
_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F[1-3]{_CONTINUATION_BYTE}|F48.)"
_VALID_UTF8 = f"(?:[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|{_THREE_BYTE_PREFIX}{_CONTINUATION_BYTE}|{_FOUR_BYTE_PREFIX}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE})+"

FILE_TEXT = f"""regexp_replace(decode(unhex(array_to_string(list_transform(
    regexp_extract_all(hex(file_bytes), '{_VALID_UTF8}|{_FOUR_BYTE_PREFIX}{_CONTINUATION_BYTE}?|{_THREE_BYTE_PREFIX}|..'),
    lambda piece: if(regexp_full_match(piece, '{_VALID_UTF8}'), piece, 'EFBFBD')
), ''))), '\\r\\n?', chr(10), 'g')"""


def chunks(files_table: str, size: int = 500, stride: int = 450) -> str:
    """Build a subquery that splits the Markdown files in ``files_table`` into numbered chunks."""
    return f"""(
    SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY start)::INT AS fragmento, texto
    FROM (
        SELECT file_path, start, {stripped(f"substr(text, start + 1, {size})")} AS texto
        FROM (
            SELECT *, unnest(range(0, length(text), {stride})) AS start
            FROM (SELECT file_path, {FILE_TEXT} AS text FROM {files_table} WHERE file_path LIKE '%.md')
        )
    ) WHERE texto <> '')"""


CHANGED_FILES = """winners AS (
    SELECT file_path, change_id, if(is_deleted, NULL, file_bytes) AS file_bytes FROM kb_changes
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY change_id DESC) = 1
), changed_files AS (
    SELECT * FROM winners
    UNION ALL
    SELECT file_path, NULL, file_bytes FROM kb_files ANTI JOIN winners USING (file_path)
)"""

CHUNK_KB_FILES = f"""
SELECT file_path, string_split(file_path, '/')[-1] AS archivo, fragmento, texto FROM {chunks("kb_files")}"""

# (chunk size, overlap, derived stride)
_SETTINGS = (
    (250, 25, 225),
    (500, 0, 500),
    (500, 50, 450),
    (500, 500, 500),
    (1000, 100, 900),
)

CHUNKING_SWEEP = " UNION ALL ".join(f"""
    SELECT {size} AS chunk_size, {overlap} AS chunk_overlap, count(DISTINCT file_path) AS n_files,
           count(*) AS n_chunks, coalesce(sum(length(texto)), 0)::BIGINT AS total_chars,
           count(*) FILTER (length(texto) < 50) AS n_short
    FROM {chunks("kb_files", size, stride)}""" for size, overlap, stride in _SETTINGS)

MERGE_KB_CHANGES = f"""
WITH {CHANGED_FILES}
SELECT file_path, fragmento, texto, change_id
FROM {chunks("changed_files")} JOIN changed_files USING (file_path)"""

STALE_INDEX_REPORT = f"""
WITH {CHANGED_FILES}, lists AS (
    SELECT file_path, coalesce(was, []) AS earlier, coalesce(now, []) AS later
    FROM (SELECT file_path, list(texto ORDER BY fragmento) AS was FROM {chunks("kb_files")} GROUP BY ALL)
    FULL JOIN (SELECT file_path, list(texto ORDER BY fragmento) AS now FROM {chunks("changed_files")} GROUP BY ALL)
    USING (file_path)
)
SELECT file_path,
       CASE WHEN earlier = [] THEN 'added' WHEN later = [] THEN 'removed' ELSE 'modified' END AS change_kind,
       len(earlier)::INT AS old_chunks, len(later)::INT AS new_chunks,
       len(list_filter(later, lambda texto: NOT list_contains(earlier, texto)))::INT AS chunks_to_embed
FROM lists WHERE earlier <> later"""
