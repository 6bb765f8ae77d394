WITH joined AS (
    SELECT
        reunion_pays_code AS country, reunion_hippodrome_code AS racecourse,
        year(race.course_date)::INT AS race_year, race.course_date AS race_date,
        course_montant_prix, course_nb_declares_partants, participant_course_id_naturel, horse_id,
        row_number() OVER (PARTITION BY course_id_naturel) = 1 AS once
    FROM {{archived_races}} AS race LEFT JOIN {{archived_runners}} USING (course_id_naturel)
)
SELECT
    ['year', 'racecourse', 'country', 'all'][
        1 + bit_count(grouping(country, racecourse, race_year))
    ] AS level_name,
    country, racecourse, race_year,
    count(*) FILTER (once) AS races,
    count(DISTINCT race_date) AS race_days,
    count(participant_course_id_naturel) AS entries,
    count(DISTINCT nullif(horse_id, '')) AS horses,
    round(sum(course_montant_prix) FILTER (once), 2)::DECIMAL(28, 2) AS prize_total,
    avg(course_nb_declares_partants) FILTER (once) AS mean_declared
FROM joined
GROUP BY ROLLUP (country, racecourse, race_year)
