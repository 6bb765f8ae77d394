SELECT
    course_id_naturel,
    min(loaded_at) AS first_seen_at,
    min(loaded_at) FILTER (course_is_arrivee_definitive OR course_statut = 'ANNULEE') AS result_at,
    CASE
        WHEN result_at <= first_seen_at + INTERVAL 24 HOURS THEN 'on_time'
        WHEN result_at IS NOT NULL THEN 'late'
        WHEN max(max(loaded_at)) OVER () > first_seen_at + INTERVAL 24 HOURS THEN 'overdue'
        ELSE 'waiting'
    END AS result_state
FROM race_archive
GROUP BY course_id_naturel
