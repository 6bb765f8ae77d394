WITH steps AS (
    SELECT file_day, 1 AS step FROM {{listed_runners}}
    UNION ALL
    SELECT file_day, 2 FROM {{fitting_runners}}
    UNION ALL
    SELECT file_day, unnest([3, if(has_race, 4, 0), if(has_race AND horse_id IS NOT NULL, 5, 0)])
    FROM (
        SELECT *, course_id_naturel IN (SELECT course_id_naturel FROM {{cleaned_races}}) AS has_race
        FROM {{cleaned_runners}}
    )
)
SELECT
    file_day,
    count(*) FILTER (step = 1) AS listed,
    count(*) FILTER (step = 1) - count(*) FILTER (step = 2) AS misfit,
    count(*) FILTER (step = 2) - count(*) FILTER (step = 3) AS superseded,
    count(*) FILTER (step = 3) - count(*) FILTER (step = 4) AS without_race,
    count(*) FILTER (step = 4) - count(*) FILTER (step = 5) AS without_horse_id,
    count(*) FILTER (step = 5) AS in_fact
FROM steps
GROUP BY file_day
