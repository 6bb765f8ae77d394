WITH partnerships AS (
    SELECT
        participant_driver AS driver, participant_entraineur AS entraineur,
        count(*) AS starts, count(*) FILTER (is_gagnant) AS wins
    FROM {{starts}}
    WHERE participant_driver IS NOT NULL AND participant_entraineur IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    wins / starts AS win_rate,
    starts / sum(starts) OVER yard AS trainer_share,
    (sum(wins) OVER yard - wins) / nullif(sum(starts) OVER yard - starts, 0)
        AS trainer_rate_without,
    (sum(wins) OVER rides - wins) / nullif(sum(starts) OVER rides - starts, 0)
        AS driver_rate_without
FROM partnerships
WINDOW yard AS (PARTITION BY entraineur), rides AS (PARTITION BY driver)
