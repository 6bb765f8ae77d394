-- The fact after the daily job ran for `load_days`.
WITH merged AS (
    WITH races AS (SELECT * FROM {{races_after_refresh}} SEMI JOIN load_days USING (file_day)),
    runners AS (SELECT * FROM {{runners_after_refresh}} SEMI JOIN load_days USING (file_day))
    SELECT * FROM {{fact_rows}} WHERE course_id IS NOT NULL AND participant_id_cheval IS NOT NULL
)
SELECT * FROM {{fact_from_raw}} ANTI JOIN merged USING (course_id, participant_id_cheval)
UNION ALL
SELECT * FROM merged
