SELECT
    'raw_' || subject AS table_name, name[:8] AS day_prefix, count(*) AS files_seen,
    count(*) - count(reason) AS rows_attempted, count(reason) AS failed_files
FROM {{judged_deliveries}}
WHERE is_newest AND regexp_matches(name, '^[0-9]{8}_') AND ends_with(name, '.json')
GROUP BY ALL
