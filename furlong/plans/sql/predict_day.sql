WITH batch AS (
    SELECT race_id, horse_id, participant_num, pred_score, course_date, model_run
    FROM {{tree_scores}}
    WHERE model_run = 'run_04' AND course_date = '2026-03-30'
        AND length(race_id) <= 50 AND length(horse_id) <= 100
    QUALIFY row_number() OVER (PARTITION BY race_id, horse_id ORDER BY pred_score, row_id DESC) = 1
)
SELECT * FROM stored_predictions ANTI JOIN batch USING (race_id, horse_id)
UNION ALL
SELECT
    race_id, horse_id, batch.participant_num, batch.pred_score::VARCHAR::DECIMAL(10, 5),
    course_date, batch.model_run,
    coalesce(ingested_at, TIMESTAMPTZ '2026-03-30 06:00:00+00'),
    if(ingested_at IS NULL, TIMESTAMPTZ '2026-03-30 06:00:00+00', updated_at)
FROM batch LEFT JOIN stored_predictions USING (race_id, horse_id)
