-- Both raw tables after a backfill. New rows have no id here.
WITH known AS {{raw_documents}},
readable AS (
    SELECT subject, source_file, content, sha256(file_bytes) AS file_hash
    FROM {{judged_deliveries}}
    WHERE is_newest AND ends_with(name, '.json') AND coalesce(reason, 'not_object') = 'not_object'
)
SELECT
    'raw_' || subject AS table_name, source_file, id, file_hash, json_data, ingested_at, updated_at,
    import_count
FROM known
UNION ALL
SELECT
    'raw_' || subject, source_file, NULL, file_hash, content,
    TIMESTAMPTZ '2026-03-30 06:00:00+00', TIMESTAMPTZ '2026-03-30 06:00:00+00', 1
FROM readable
ANTI JOIN known AS by_path USING (subject, source_file)
ANTI JOIN known AS by_hash USING (subject, file_hash)
QUALIFY row_number() OVER (PARTITION BY subject, file_hash ORDER BY source_file) = 1
