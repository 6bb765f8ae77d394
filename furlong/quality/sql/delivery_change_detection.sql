WITH compared AS (
    SELECT
        log_name AS table_name, delivery_id, source_file, fetched_at,
        sha256(file_bytes) AS content_hash, sha256(canonical) AS fingerprint,
        CASE
            WHEN row_number() OVER path = 1 THEN 'first'
            WHEN file_bytes = lag(file_bytes) OVER path THEN 'identical'
            WHEN canonical = lag(canonical) OVER path THEN 'cosmetic'
            ELSE 'changed'
        END AS change_kind
    FROM {{canonical_deliveries}}
    WINDOW path AS (PARTITION BY log_name, source_file ORDER BY fetched_at, delivery_id)
)
SELECT
    * EXCLUDE (fetched_at),
    count(*) FILTER (change_kind IN ('first', 'changed'))
        OVER (PARTITION BY table_name, source_file ORDER BY fetched_at, delivery_id) AS version_num
FROM compared
