SELECT
    participant_driver AS driver, year(course_date)::INT AS race_year, count(*) AS rides,
    count(*) FILTER (participant_statut = 'NON_PARTANT') AS non_starters,
    count(*) FILTER (participant_ordre_arrivee = 1) AS wins,
    count(*) FILTER (participant_ordre_arrivee <= 3) AS top3
FROM {{current_runners}}
WHERE participant_driver IS NOT NULL
GROUP BY ALL
