SELECT
    horse_id AS participant_id_cheval, participant_nom, participant_sexe, participant_race,
    participant_nom_pere_normalized, participant_nom_mere_normalized, source_file
FROM {{archived_runners}}
QUALIFY row_number() OVER (
    PARTITION BY horse_id
    ORDER BY ingested_at DESC, course_date DESC NULLS LAST, participant_course_id_naturel DESC
) = 1
