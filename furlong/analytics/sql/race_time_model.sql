WITH centred AS (
    SELECT
        course_id_naturel, course_discipline, course_duree_course,
        coalesce(course_duree_course > 0, false) AS is_timed,
        course_distance - avg(course_distance) FILTER (course_duree_course > 0) OVER track AS extra,
        avg(course_duree_course) FILTER (course_duree_course > 0) OVER track AS mean_ms
    FROM {{current_races}}
    WHERE course_distance > 0
        AND course_discipline IS NOT NULL AND reunion_hippodrome_code IS NOT NULL
    WINDOW track AS (PARTITION BY course_discipline, reunion_hippodrome_code)
),
slopes AS (
    SELECT
        course_discipline,
        coalesce(sum(extra * (course_duree_course - mean_ms)) / nullif(sum(extra * extra), 0), 0)
            AS ms_per_metre
    FROM centred WHERE is_timed GROUP BY course_discipline
)
SELECT course_id_naturel, is_timed, ms_per_metre, mean_ms + ms_per_metre * extra AS expected_ms
FROM centred LEFT JOIN slopes USING (course_discipline)
