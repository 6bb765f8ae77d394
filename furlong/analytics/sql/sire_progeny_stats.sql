WITH offspring AS (
    SELECT
        *,
        participant_nom_pere_normalized AS sire,
        count(*) FILTER (is_gagnant) OVER horse AS horse_wins,
        count(*) FILTER (is_top_3) OVER horse AS horse_top3
    FROM {{starts}}
    WHERE horse_id <> '' AND participant_nom_pere_normalized <> 'UNKNOWN'
    WINDOW horse AS (PARTITION BY participant_nom_pere_normalized, course_discipline, horse_id)
)
SELECT
    sire, course_discipline, count(*) AS starts, count(*) FILTER (is_gagnant) AS wins,
    count(DISTINCT horse_id) AS horses, count(DISTINCT horse_id) FILTER (is_gagnant) AS winners,
    avg(course_distance) FILTER (is_gagnant AND course_distance > 0) AS mean_winning_distance,
    first(horse_id ORDER BY horse_wins DESC, horse_top3 DESC, horse_id) AS best_horse
FROM offspring
GROUP BY sire, course_discipline
