-- Every two documents that share a shingle are compared, and links are followed to their end.
WITH RECURSIVE lowered AS (
    SELECT
        doc_id,
        [
            translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR word IN words
        ] AS words
    FROM {{document_words}}
),
sets AS MATERIALIZED (
    SELECT
        doc_id,
        list_distinct([
            array_to_string(words[first:first + 2], ' ')
            FOR first IN range(1, greatest(len(words) - 2, sign(len(words))) + 1)
        ]) AS shingles
    FROM lowered
),
members AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS linked_id
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
),
reached (doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, linked_id FROM reached JOIN links ON reached_id = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, min(reached_id) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY ALL
