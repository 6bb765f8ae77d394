WITH checked (table_name, cells) AS (
    SELECT 'raw_course', to_json(one) FROM raw_course AS one
    UNION ALL
    SELECT 'raw_participant', to_json(one) FROM raw_participant AS one
),
rules AS (
    SELECT unnest(['raw_course', 'raw_participant']) AS table_name, *
    FROM (VALUES
        ('not_null', ['id', 'source_file', 'file_hash', 'json_data', 'ingested_at']),
        ('unique', ['id'])
    ) AS shared (rule_name, column_names)
)
SELECT * FROM {{rule_failures}}
