-- The clean runners after the daily job ran for `load_days`.
WITH loaded AS MATERIALIZED {{raw_after_upsert}},
batch AS (
    WITH raw_participant AS (SELECT * FROM loaded WHERE table_name = 'raw_participant')
    SELECT * FROM {{cleaned_runners}} SEMI JOIN load_days USING (file_day)
)
SELECT * FROM {{cleaned_runners}} ANTI JOIN batch USING (participant_course_id_naturel)
UNION ALL
SELECT * FROM batch
