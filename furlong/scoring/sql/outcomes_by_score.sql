-- The runners and wins behind each distinct score, from which the calibration is fitted.
SELECT model_run, pred_score, count(*) AS runners, count(*) FILTER (ordre_arrivee = 1) AS wins
FROM {{settled_predictions}}
WHERE pred_score IS NOT NULL AND row_id IS NOT NULL
GROUP BY ALL
