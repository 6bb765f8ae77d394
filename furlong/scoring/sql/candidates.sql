-- The feature rows that name a race and a horse.
SELECT
    *,
    row_id = max(row_id) OVER (PARTITION BY race_id, horse_id) AS is_latest,
    coalesce(bool_or(ordre_arrivee = 1) OVER (PARTITION BY race_id), false) AS is_settled
FROM runner_features
WHERE race_id IS NOT NULL AND horse_id IS NOT NULL
