SELECT
    'raw_' || subject AS table_name, name[:8] AS day_prefix,
    count(canonical) FILTER (is_current) AS current_files,
    count(canonical) FILTER (id IS NOT NULL AND is_current IS NOT TRUE) AS changed_files,
    count(canonical) FILTER (id IS NULL) AS new_files,
    count(reason) AS bad_files,
    changed_files + new_files > 0 AS needs_load
FROM (
    SELECT *, file_hash IN (sha256(canonical), sha256(file_bytes)) AS is_current
    FROM {{judged_deliveries}}
    LEFT JOIN (SELECT subject, delivery_id, canonical FROM {{canonical_deliveries}})
        USING (subject, delivery_id)
    LEFT JOIN {{raw_documents}} USING (subject, source_file)
)
WHERE is_newest AND regexp_matches(name, '^[0-9]{8}_') AND ends_with(name, '.json')
GROUP BY subject, day_prefix
