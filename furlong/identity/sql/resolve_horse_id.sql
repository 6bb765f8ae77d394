SELECT
    participant_course_id_naturel, participant_nom_pere_normalized,
    participant_nom_mere_normalized, rebuilt_key, horse_id
FROM {{archived_runners}}
