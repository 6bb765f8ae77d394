WITH load_days AS (SELECT DATE '2026-03-29' AS file_day),
known AS (SELECT DISTINCT course_id, participant_id_cheval, 1 AS seen FROM {{fact_from_raw}})
SELECT
    course_id, participant_id_cheval, course_date, participant_num, participant_driver,
    participant_statut, participant_ordre_arrivee, participant_cote_directe, is_gagnant, is_top_3,
    seen IS NULL AS is_new
FROM {{fact_after_refresh}} LEFT JOIN known USING (course_id, participant_id_cheval)
