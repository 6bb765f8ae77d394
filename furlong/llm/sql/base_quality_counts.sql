-- The counts behind the base quality rules, and whether a document fails those.
WITH docs AS MATERIALIZED {{document_words}},
windows AS (
    SELECT doc_id, first, count(*) OVER (PARTITION BY doc_id, three) AS copies
    FROM (
        SELECT
            doc_id,
            unnest(range(1, len(words) - 1)) AS first,
            unnest([words[place:place + 2] FOR place IN range(1, len(words) - 1)]) AS three
        FROM docs
    )
),
repeats AS (
    SELECT doc_id, count(DISTINCT first + step) AS covered
    FROM windows, range(3) AS steps (step)
    WHERE copies > 1
    GROUP BY doc_id
),
counted AS (
    SELECT
        *,
        [
            line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')
        ] AS lines
    FROM docs LEFT JOIN repeats USING (doc_id)
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM counted
