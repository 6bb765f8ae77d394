-- The failures of each rule in `rules` among `checked`, which holds each table's rows as JSON.
WITH declared AS (SELECT table_name, rule_name, unnest(column_names) AS column_name FROM rules)
SELECT
    table_name, column_name, rule_name,
    CASE rule_name
        WHEN 'not_null' THEN coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT
        WHEN 'unique' THEN count(value) FILTER (copies > 1)
    END AS failures
FROM (
    SELECT
        table_name, column_name, rule_name, cells ->> column_name AS value, count(cells) AS copies
    FROM declared LEFT JOIN checked USING (table_name)
    GROUP BY ALL
)
GROUP BY table_name, column_name, rule_name
