SELECT
    race_id, horse_id, participant_num, pred_score, model_run,
    (row_number() OVER (PARTITION BY race_id ORDER BY pred_score DESC NULLS LAST, horse_id))::INT
        AS pred_rank,
    max(pred_score) OVER (PARTITION BY race_id) - pred_score AS gap_to_top
FROM stored_predictions
