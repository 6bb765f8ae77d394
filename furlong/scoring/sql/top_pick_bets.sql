-- The top picks that are bets, with their profit.
SELECT
    model_run, prediction_date, coalesce(ordre_arrivee = 1, false) AS won,
    if(won, try_cast(cote_directe::VARCHAR AS DECIMAL(18, 2)) - 1, -1) AS gained
FROM {{settled_predictions}}
WHERE pred_rank = 1 AND pred_score IS NOT NULL AND cote_directe > 1 AND cote_directe <= 1000
