-- Both raw tables with each row's file day and parsed document.
SELECT
    *,
    try_strptime(
        regexp_extract(lower(split_part(source_file, '/', -1)), '^([0-9]{8})_' || subject, 1),
        '%Y%m%d'
    )::DATE AS file_day,
    try_cast(json_data AS JSON) AS document
FROM (
    SELECT 'course' AS subject, * FROM raw_course
    UNION ALL BY NAME
    SELECT 'participant' AS subject, * FROM raw_participant
)
