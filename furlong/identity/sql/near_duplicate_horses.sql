-- Two edits leave one third of an id intact, so the other id must contain that third. DuckDB's
-- distance counts bytes, so each character is first given a one-byte stand-in.
WITH ids AS (SELECT DISTINCT horse_id FROM {{archived_runners}} WHERE horse_id <> ''),
thirds AS (
    SELECT horse_id, upper(horse_id) AS word, length(word) AS size, size // 3 AS third FROM ids
),
close AS (
    SELECT
        a.horse_id AS horse_a, b.horse_id AS horse_b, a.word AS word_a, b.word AS word_b,
        array_to_string(list_distinct(string_split(a.word || b.word, '')), '') AS letters,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS stand_ins
    FROM (SELECT *, unnest(range(size - 2, size + 3)) AS near_size FROM thirds) AS a
    JOIN thirds AS b ON b.size = a.near_size
    WHERE a.horse_id < b.horse_id AND (
        contains(b.word, left(a.word, a.third))
        OR contains(b.word, substr(a.word, a.third + 1, a.third))
        OR contains(b.word, right(a.word, a.third))
    )
)
SELECT
    horse_a, horse_b,
    levenshtein(translate(word_a, letters, stand_ins), translate(word_b, letters, stand_ins))::INT
        AS edit_distance
FROM close
WHERE edit_distance <= 2
