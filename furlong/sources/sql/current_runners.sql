-- The last loaded version of each archived runner.
SELECT * FROM runner_archive
QUALIFY row_number() OVER (
    PARTITION BY participant_course_id_naturel ORDER BY loaded_at DESC, row_id DESC
) = 1
