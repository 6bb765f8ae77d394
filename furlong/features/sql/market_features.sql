SELECT
    participant_course_id_naturel, course_id_naturel,
    sum(1 / participant_cote_directe::DOUBLE) OVER (PARTITION BY course_id_naturel) AS overround,
    1 / participant_cote_directe::DOUBLE / overround AS market_probability,
    (rank() OVER (PARTITION BY course_id_naturel ORDER BY participant_cote_directe))::INT
        AS market_rank,
    participant_cote_directe::DOUBLE
        / if(participant_cote_reference > 1, participant_cote_reference::DOUBLE, NULL) AS drift
FROM {{current_runners}}
WHERE participant_statut = 'PARTANT' AND participant_cote_directe > 1
