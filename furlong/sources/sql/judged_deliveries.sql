-- Each delivery once, with its name, its text, why it is bad, and whether it is its path's newest.
SELECT
    *,
    split_part(source_file, '/', -1) AS name,
    try(decode(file_bytes)) AS content,
    CASE
        WHEN file_bytes IS NULL THEN 'missing'
        WHEN octet_length(file_bytes) = 0 THEN 'empty'
        WHEN content IS NULL THEN 'not_utf8'
        WHEN NOT json_valid(content) THEN 'not_json'
        WHEN json_type(content) <> 'OBJECT' THEN 'not_object'
    END AS reason,
    row_number() OVER (
        PARTITION BY log_name, source_file ORDER BY fetched_at DESC, delivery_id DESC
    ) = 1 AS is_newest
FROM (
    SELECT 'programme_files' AS log_name, 'course' AS subject, * FROM programme_files
    UNION
    SELECT 'runner_files', 'participant', * FROM runner_files
)
