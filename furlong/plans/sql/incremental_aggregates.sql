WITH starting AS MATERIALIZED (
    WITH race_archive AS (FROM main.race_archive WHERE loaded_at < '2026-01-01 00:00:00+00'),
    runner_archive AS (FROM main.runner_archive WHERE loaded_at < '2026-01-01 00:00:00+00')
    SELECT whole FROM {{dimension_and_aggregate_rows}}
)
SELECT
    mart, row_key, course_discipline, course_distance, whole NOT IN (FROM starting) AS is_changed,
    course_date, course_statut, course_ordre_arrivee_json, participant_nom, participant_sexe,
    source_file, nb_participations, nb_courses, nb_chevaux_distincts, nb_jours_course, nb_victoires,
    nb_top_3, taux_victoire_pct, taux_top3_pct, moy_partants_par_course, max_partants, min_partants,
    premiere_course, derniere_course, discipline_principale
FROM {{dimension_and_aggregate_rows}}
