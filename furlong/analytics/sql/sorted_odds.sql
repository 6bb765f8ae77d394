-- All the odds of each group whose percentiles are estimated, in rising order.
SELECT course_discipline, race_year, population, list(odds ORDER BY odds) AS all_odds
FROM (
    SELECT
        course_discipline, race_year, participant_cote_directe::DOUBLE AS odds,
        unnest(if(is_gagnant, ['all', 'winners'], ['all'])) AS population
    FROM {{starts}} WHERE participant_cote_directe > 1
)
GROUP BY ALL
