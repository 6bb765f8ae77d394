-- Both raw tables after the files of `load_days` were upserted. New rows have no id here.
WITH batch AS (
    SELECT subject, source_file, canonical, TIMESTAMPTZ '2026-03-30 06:00:00+00' AS run_at
    FROM {{canonical_deliveries}}
    WHERE is_newest AND ends_with(name, '.json')
        AND name[:9] IN (SELECT strftime(file_day, '%Y%m%d_') FROM load_days)
)
SELECT
    'raw_' || subject AS table_name, source_file, id,
    coalesce(sha256(canonical), file_hash) AS file_hash,
    coalesce(canonical, json_data) AS json_data,
    coalesce(ingested_at, run_at) AS ingested_at,
    coalesce(run_at, updated_at) AS updated_at,
    if(id IS NULL, 1, import_count + (run_at IS NOT NULL)::INT) AS import_count
FROM {{raw_documents}} FULL JOIN batch USING (subject, source_file)
