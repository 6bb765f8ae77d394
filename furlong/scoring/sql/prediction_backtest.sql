WITH gains AS (
    SELECT
        *,
        CASE ordre_arrivee WHEN 1 THEN 7 WHEN 2 THEN 3 WHEN 3 THEN 1 ELSE 0 END AS gain,
        row_number() OVER (PARTITION BY race_id ORDER BY gain DESC) AS ideal_rank
    FROM {{settled_predictions}}
),
judged AS (
    SELECT
        arg_min(model_run, pred_rank) AS model_run,
        date_trunc('month', arg_min(prediction_date, pred_rank))::DATE AS month_start,
        min(pred_rank) FILTER (ordre_arrivee = 1) AS winner_rank,
        sum(gain / log2(pred_rank + 1)) FILTER (pred_rank <= 3) AS reached,
        sum(gain / log2(ideal_rank + 1)) FILTER (ideal_rank <= 3) AS ideal
    FROM gains
    GROUP BY race_id
)
SELECT
    model_run, month_start, count(*) AS races,
    count(*) FILTER (winner_rank = 1) AS top_pick_wins,
    count(*) FILTER (winner_rank <= 3) AS winner_in_top3,
    avg(coalesce(1 / winner_rank, 0)) AS mean_reciprocal_rank,
    avg(coalesce(reached / nullif(ideal, 0), 0)) AS mean_ndcg3
FROM judged
GROUP BY ALL
