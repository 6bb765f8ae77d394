WITH ranks AS MATERIALIZED (
    SELECT
        row_id, race_id, horse_id, ordre_arrivee,
        max(pred_rank) FILTER (model_run = 'run_03') AS old_rank,
        max(pred_rank) FILTER (model_run = 'run_04') AS new_rank
    FROM {{tree_scores}}
    GROUP BY ALL
),
swaps AS (
    SELECT race_id, count(*) FILTER (a.old_rank < b.old_rank AND a.new_rank > b.new_rank) AS swapped
    FROM ranks AS a JOIN ranks AS b USING (race_id)
    GROUP BY race_id
)
SELECT
    race_id, count(*) AS runners,
    arg_min(horse_id, old_rank) AS old_pick, arg_min(horse_id, new_rank) AS new_pick,
    max(swapped) AS discordant_pairs,
    min(old_rank) FILTER (ordre_arrivee = 1) AS old_winner_rank,
    min(new_rank) FILTER (ordre_arrivee = 1) AS new_winner_rank
FROM ranks JOIN swaps USING (race_id)
GROUP BY race_id
