-- The pairs that have a prediction for the day after the morning run, and the model that made it.
WITH load_days AS (SELECT DATE '2026-03-29' + unnest([0, 1]) AS file_day),
scored AS (
    SELECT DISTINCT course_id_naturel AS race_id, participant_id_cheval AS horse_id
    FROM {{runners_after_refresh}} JOIN {{races_after_refresh}} AS race USING (course_id_naturel)
    WHERE race.course_date = '2026-03-30' AND length(participant_id_cheval) <= 100
)
SELECT *, 'run_04' AS model_run FROM scored
UNION ALL
SELECT race_id, horse_id, model_run
FROM stored_predictions ANTI JOIN scored USING (race_id, horse_id)
WHERE prediction_date = '2026-03-30'
