SELECT
    log_name AS table_name, delivery_id, source_file, reason,
    octet_length(file_bytes) AS size_bytes, is_newest,
    arg_max(delivery_id, (fetched_at, delivery_id)) FILTER (reason IS NULL)
        OVER (PARTITION BY log_name, source_file) AS last_good_delivery_id
FROM {{judged_deliveries}}
QUALIFY reason IS NOT NULL
