WITH cells AS (
    SELECT
        row_id, participant_course_id_naturel, loaded_at,
        unnest([
            'participant_ordre_arrivee', 'participant_statut', 'participant_driver',
            'participant_id_cheval'
        ]) AS column_name,
        unnest([
            participant_ordre_arrivee::VARCHAR, participant_statut, participant_driver,
            participant_id_cheval
        ]) AS new_value
    FROM (SELECT DISTINCT * FROM runner_archive)
)
SELECT
    row_id, column_name, participant_course_id_naturel, loaded_at,
    lag(new_value) OVER versions AS old_value, new_value
FROM cells
WINDOW versions AS (
    PARTITION BY participant_course_id_naturel, column_name ORDER BY loaded_at, row_id
)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
