WITH calendar AS (
    SELECT unnest(generate_series(DATE '2013-03-09', DATE '2026-03-30', INTERVAL 1 DAY))::DATE
        AS file_day
),
loaded AS (
    SELECT date_str, source_file FROM race_archive
    UNION
    SELECT strftime(file_day, '%Y%m%d'), source_file FROM {{raw_documents}} WHERE subject = 'course'
)
SELECT
    file_day,
    strftime(file_day, '%d%m%Y') AS url_path,
    strftime(file_day, '%Y%m%d_course.json') AS file_name,
    count(source_file) AS programme_count,
    count(source_file) > 0 AS is_loaded
FROM calendar LEFT JOIN loaded ON date_str = strftime(file_day, '%Y%m%d')
GROUP BY file_day
