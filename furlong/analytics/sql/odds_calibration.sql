SELECT
    course_discipline,
    list_max(list_filter(
        [1, 2, 3, 5, 8, 13, 21, 50, 100], lambda band: band <= participant_cote_directe
    )) AS band_from,
    count(*) AS starts,
    count(*) FILTER (is_gagnant) AS wins,
    count(*) FILTER (participant_est_favori) AS favourites,
    wins / starts AS win_rate,
    avg(1 / participant_cote_directe::DOUBLE) AS implied_rate,
    coalesce(sum(participant_cote_directe) FILTER (is_gagnant), 0)::DOUBLE / starts
        AS payout_per_unit
FROM {{starts}}
WHERE participant_cote_directe > 1
GROUP BY course_discipline, band_from
