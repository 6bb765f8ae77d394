-- Every two horses with a finish in the same race, once from each side.
WITH finishes AS (
    SELECT course_id_naturel, race_date, horse_id, min(participant_ordre_arrivee) AS finish
    FROM {{starts}}
    WHERE horse_id <> '' AND participant_ordre_arrivee >= 1
    GROUP BY ALL
)
SELECT
    course_id_naturel, me.race_date, me.horse_id, rival.horse_id AS rival_id,
    (1 + sign(rival.finish - me.finish)) / 2 AS score
FROM finishes AS me JOIN finishes AS rival USING (course_id_naturel)
WHERE me.horse_id <> rival.horse_id
