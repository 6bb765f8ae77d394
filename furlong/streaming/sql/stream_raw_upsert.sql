SELECT
    'raw_' || subject AS table_name, source_file,
    arg_max(delivery_id, (fetched_at, delivery_id)) AS delivery_id,
    arg_max(canonical, (fetched_at, delivery_id)) AS json_data,
    min(fetched_at) AS ingested_at, max(fetched_at) AS updated_at, count(*)::INT AS import_count
FROM {{canonical_deliveries}}
WHERE ends_with(name, '.json')
GROUP BY subject, source_file
