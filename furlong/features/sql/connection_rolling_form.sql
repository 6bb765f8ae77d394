WITH rides AS (
    SELECT
        participant_course_id_naturel, race_date, is_start, is_start AND is_gagnant AS won,
        unnest([true, false]) AS is_driver,
        unnest([participant_driver, participant_entraineur]) AS person
    FROM {{entries}}
    WHERE race_date IS NOT NULL
),
form AS (
    SELECT *, if(person IS NULL, NULL, [
        count(*) FILTER (is_start) OVER last_30, count(*) FILTER (won) OVER last_30,
        count(*) FILTER (is_start) OVER last_365, count(*) FILTER (won) OVER last_365
    ]) AS counts
    FROM rides
    WINDOW
        last_30 AS (
            PARTITION BY is_driver, person ORDER BY race_date
            RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
        ),
        last_365 AS (
            PARTITION BY is_driver, person ORDER BY race_date
            RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
        )
)
SELECT
    participant_course_id_naturel, race_date,
    driver.counts[1] AS driver_starts_30, driver.counts[2] AS driver_wins_30,
    driver.counts[3] AS driver_starts_365, driver.counts[4] AS driver_wins_365,
    trainer.counts[1] AS trainer_starts_30, trainer.counts[2] AS trainer_wins_30,
    trainer.counts[3] AS trainer_starts_365, trainer.counts[4] AS trainer_wins_365
FROM form AS driver JOIN form AS trainer USING (participant_course_id_naturel, race_date)
WHERE driver.is_driver AND NOT trainer.is_driver
