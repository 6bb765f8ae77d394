SELECT row_id, race_id, horse_id, participant_num, pred_score, pred_rank, model_run
FROM {{tree_scores}} WHERE model_run = 'run_04'
