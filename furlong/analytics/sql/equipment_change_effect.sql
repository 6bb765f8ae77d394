WITH worn AS (
    SELECT
        *,
        unnest(['deferre', 'oeilleres']) AS equipment,
        unnest([participant_deferre, participant_oeilleres]) AS new_value
    FROM {{starts}}
    WHERE horse_id <> ''
),
paired AS (
    SELECT
        *,
        lag(new_value) OVER career AS old_value,
        lag(participant_ordre_arrivee) OVER career AS old_place
    FROM worn
    WINDOW career AS (
        PARTITION BY horse_id, equipment ORDER BY course_heure_depart, participant_course_id_naturel
    )
    QUALIFY row_number() OVER career > 1
)
SELECT
    equipment, old_value, new_value, count(*) AS pairs, count(DISTINCT horse_id) AS horses,
    count(*) FILTER (old_place = 1) AS wins_before, count(*) FILTER (old_place <= 3) AS top3_before,
    count(*) FILTER (is_gagnant) AS wins_after, count(*) FILTER (is_top_3) AS top3_after
FROM paired
GROUP BY ALL
