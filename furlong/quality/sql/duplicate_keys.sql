SELECT
    table_name, key_value, count(*) AS n_records, count(DISTINCT source_file) AS n_files,
    min(source_file) AS first_file, max(source_file) AS last_file
FROM (
    SELECT 'stage_races' AS table_name, course_id_naturel AS key_value, source_file
    FROM {{stage_races}}
    UNION ALL
    SELECT 'stage_runners', participant_course_id_naturel, source_file FROM {{stage_runners}}
)
GROUP BY ALL
HAVING count(*) > 1
