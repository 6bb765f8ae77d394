SELECT
    race_id,
    (row_number() OVER (PARTITION BY race_id ORDER BY pred_score DESC, horse_id))::INT AS pred_rank,
    horse_id, row_id, pred_score
FROM (SELECT row_id, pred_score FROM {{tree_scores}} WHERE model_run = 'run_04')
JOIN {{candidates}} USING (row_id)
WHERE is_latest
QUALIFY pred_rank <= 3
