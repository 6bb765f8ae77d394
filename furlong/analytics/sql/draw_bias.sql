WITH drawn AS (
    SELECT *, avg(is_gagnant::INT) OVER (PARTITION BY course_id_naturel) AS chance
    FROM {{starts}}
    WHERE course_discipline = 'PLAT' AND participant_place_corde >= 1
        AND reunion_hippodrome_code IS NOT NULL AND course_distance IS NOT NULL
)
SELECT
    reunion_hippodrome_code AS racecourse, course_distance, participant_place_corde AS stall,
    count(*) AS starts, count(*) FILTER (is_gagnant) AS wins, sum(chance) AS expected_wins,
    wins / nullif(expected_wins, 0) AS impact
FROM drawn
GROUP BY racecourse, course_distance, stall
