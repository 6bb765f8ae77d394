SELECT
    participant_course_id_naturel, runner.row_id AS runner_row_id, race.row_id AS race_row_id,
    race.course_id_naturel AS course_id, race.course_date, course_discipline, course_statut,
    participant_driver, participant_ordre_arrivee
FROM {{current_runners}} AS runner
LEFT JOIN {{archived_races}} AS race ON race.course_id_naturel = runner.course_id_naturel
