WITH entered AS (
    SELECT DISTINCT course_id_naturel, race_date, horse_id
    FROM {{entries}} WHERE horse_id <> '' AND race_date IS NOT NULL
)
SELECT
    me.course_id_naturel, me.horse_id,
    count(DISTINCT past.rival_id) AS rivals_met, count(score) AS duels,
    count(*) FILTER (score = 1) AS ahead, count(*) FILTER (score = 0) AS behind
FROM entered AS me
JOIN entered AS rival ON rival.course_id_naturel = me.course_id_naturel
LEFT JOIN {{duels}} AS past
    ON past.horse_id = me.horse_id AND past.rival_id = rival.horse_id
    AND past.race_date < me.race_date
GROUP BY ALL
