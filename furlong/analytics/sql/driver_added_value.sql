WITH RECURSIVE rides AS MATERIALIZED (
    SELECT
        participant_driver AS driver, horse_id, is_top_3::INT AS outcome,
        is_top_3::INT - avg(is_top_3::INT) OVER () AS surplus
    FROM {{starts}}
    WHERE participant_driver IS NOT NULL AND horse_id <> ''
),
effects (iteration, driver, effect) AS (
    SELECT DISTINCT 0, driver, 0::DOUBLE FROM rides
    UNION ALL
    SELECT iteration + 1, driver, sum(surplus - horse_effect) / (count(*) + 20)
    FROM (
        SELECT
            iteration, driver, surplus,
            sum(surplus - effect) OVER horse / (count(*) OVER horse + 5) AS horse_effect
        FROM effects JOIN rides USING (driver)
        WHERE iteration < 10
        WINDOW horse AS (PARTITION BY horse_id)
    )
    GROUP BY iteration, driver
)
SELECT driver, count(*) AS starts, avg(outcome) AS top3_rate, max(effect) AS added_value
FROM rides JOIN effects USING (driver)
WHERE iteration = 10
GROUP BY driver
