-- The clean races after the daily job ran for `load_days`.
WITH loaded AS MATERIALIZED {{raw_after_upsert}},
batch AS (
    WITH raw_course AS (SELECT * FROM loaded WHERE table_name = 'raw_course')
    SELECT * FROM {{cleaned_races}} SEMI JOIN load_days USING (file_day)
)
SELECT * FROM {{cleaned_races}} ANTI JOIN batch USING (course_id_naturel)
UNION ALL
SELECT * FROM batch
