WITH members AS (
    SELECT
        table_name, id, file_day,
        unnest(json_keys(element)) AS key_name,
        unnest(json_type(element, '$.*')) AS kind
    FROM (
        SELECT 'raw_course' AS table_name, id, file_day, element FROM {{listed_races}}
        UNION ALL
        SELECT 'raw_participant', id, file_day, element FROM {{listed_runners}}
    )
    WHERE json_type(element) = 'OBJECT'
)
SELECT
    table_name, key_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS occurrences, count(DISTINCT id) AS documents,
    min(file_day) AS first_day, max(file_day) AS last_day
FROM members
GROUP BY ALL
