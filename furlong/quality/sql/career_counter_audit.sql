WITH counters AS (
    UNPIVOT (SELECT * FROM {{starts}} WHERE horse_id <> '')
    ON participant_nombre_courses, participant_nombre_victoires, participant_nombre_places,
        participant_gains_carriere
    INTO NAME counter_name VALUE counter_value
)
SELECT
    participant_course_id_naturel, counter_name, horse_id, counter_value,
    lag(counter_value) OVER career AS previous_value,
    lag(participant_course_id_naturel) OVER career AS previous_runner_key
FROM counters
WINDOW career AS (
    PARTITION BY horse_id, counter_name ORDER BY course_heure_depart, participant_course_id_naturel
)
QUALIFY counter_value < previous_value
