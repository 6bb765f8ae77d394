WITH early_races AS (SELECT * FROM race_archive WHERE loaded_at < '2026-01-01 00:00:00+00'),
early_runners AS (SELECT * FROM runner_archive WHERE loaded_at < '2026-01-01 00:00:00+00'),
stored_fact AS (
    WITH race_archive AS (FROM early_races), runner_archive AS (FROM early_runners)
    SELECT * FROM {{participation_fact}}
),
batch AS (
    WITH races AS (SELECT * FROM {{archived_races}} WHERE date_str = '20251231'),
    staged AS (SELECT * FROM {{current_runners}} WHERE course_date = '2025-12-31'),
    runners AS {{with_clean_values}}
    SELECT * FROM {{fact_rows}}
)
SELECT * FROM stored_fact ANTI JOIN batch USING (course_id, participant_id_cheval)
UNION ALL
SELECT * FROM batch
