SELECT
    course_date,
    count(*) FILTER (is_prediction) AS predictions,
    count(DISTINCT race_id) FILTER (is_prediction) AS races,
    count(*) FILTER (is_prediction AND pred_score IS NULL) AS missing_scores,
    count(*) FILTER (NOT is_prediction) AS candidates,
    count(*) FILTER (model_run IS NULL) AS unscored
FROM (
    SELECT course_date, race_id, horse_id, false AS is_prediction
    FROM {{candidates}} WHERE course_date IS NOT NULL
    UNION
    SELECT prediction_date, race_id, horse_id, true FROM stored_predictions
)
LEFT JOIN stored_predictions USING (race_id, horse_id)
GROUP BY course_date
