SELECT
    course_id_naturel,
    count(*) OVER peers AS peer_races,
    median(course_duree_course::DOUBLE) OVER peers AS par_ms,
    100 * par_ms / course_duree_course AS speed_figure,
    course_duree_course / course_distance AS seconds_per_km
FROM {{current_races}}
WHERE course_duree_course > 0 AND course_distance > 0
    AND reunion_hippodrome_code IS NOT NULL AND course_discipline IS NOT NULL
WINDOW peers AS (PARTITION BY reunion_hippodrome_code, course_discipline, course_distance)
