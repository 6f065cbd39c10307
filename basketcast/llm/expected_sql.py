"""Independent DuckDB SQL reference queries that the tests use to verify the results of the exact queries."""

EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY squeezed ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY squeezed) AS group_size,
       doc_id = keep_id AS kept,
       sha256(squeezed) AS text_sha256
FROM texts
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)
),
judged AS (SELECT *, trimmed <> '' AND count(DISTINCT source) OVER (PARTITION BY trimmed) >= 5 AS goes FROM lines)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') END AS text,
       count(line) AS n_lines,
       count(line) FILTER (goes) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
