-- The current runners that have a current race, with its columns.
SELECT
    runner.* EXCLUDE (course_date),
    race.* EXCLUDE (
        row_id, loaded_at, raw_id, source_file, file_hash, ingested_at, course_id_naturel,
        course_num_ordre, course_date
    ),
    race.course_date AS race_date,
    year(race.course_date)::INT AS race_year,
    coalesce(
        participant_statut = 'PARTANT' AND course_is_arrivee_definitive
        AND course_heure_depart IS NOT NULL,
        false
    ) AS is_start
FROM {{archived_runners}} AS runner JOIN {{archived_races}} AS race USING (course_id_naturel)
