-- Lines that ten sources carry go, except from a first holder that mostly consists of them.
WITH lines AS (
    SELECT
        doc_id, source, strlen(text) AS text_bytes,
        unnest(split) AS line, generate_subscripts(split, 1) AS line_number
    FROM (SELECT *, string_split(text, chr(10)) AS split FROM documents)
),
spread AS (
    SELECT line, min(doc_id) AS holder, min_by(text_bytes, doc_id) AS holder_bytes
    FROM lines
    WHERE source IS NOT NULL AND regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY line
    HAVING count(DISTINCT source) >= 10
),
boilerplate AS (
    SELECT
        line, holder,
        2 * sum(strlen(line)) OVER (PARTITION BY holder) > holder_bytes AS has_original
    FROM spread
),
flagged AS (
    SELECT *, holder IS NOT NULL AND NOT (has_original AND holder = doc_id) AS goes
    FROM lines LEFT JOIN boilerplate USING (line)
),
cleaned AS (
    SELECT
        doc_id,
        string_agg(line, chr(10) ORDER BY line_number) FILTER (NOT goes) AS kept,
        count(*) AS n_lines,
        count(*) FILTER (goes) AS n_removed
    FROM flagged
    GROUP BY doc_id
)
SELECT
    doc_id,
    if(text IS NULL, NULL, coalesce(kept, '')) AS text,
    coalesce(n_lines, 0) AS n_lines,
    coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
