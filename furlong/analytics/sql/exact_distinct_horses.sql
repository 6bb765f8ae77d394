-- The true counts behind the estimates of distinct horses.
WITH yearly AS (
    SELECT
        participant_entraineur AS entraineur, year(course_date)::INT AS race_year, horse_id,
        min(year(course_date)) OVER (PARTITION BY participant_entraineur, horse_id) AS first_year
    FROM {{archived_runners}}
    WHERE participant_entraineur IS NOT NULL AND course_date IS NOT NULL AND horse_id <> ''
)
SELECT
    entraineur, race_year, count(*) AS runners, count(DISTINCT horse_id) AS horses_in_year,
    (sum(count(DISTINCT horse_id) FILTER (race_year = first_year))
        OVER (PARTITION BY entraineur ORDER BY race_year))::BIGINT AS horses_to_date
FROM yearly
GROUP BY entraineur, race_year
