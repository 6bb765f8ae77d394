WITH paid AS (
    SELECT
        race_year, is_gagnant,
        unnest(['driver', 'trainer', 'owner']) AS role_name,
        unnest([participant_driver, participant_entraineur, participant_proprietaire]) AS person,
        [
            course_montant_offert_1er, course_montant_offert_2eme, course_montant_offert_3eme,
            course_montant_offert_4eme, course_montant_offert_5eme
        ][greatest(participant_ordre_arrivee, 0)] AS prize
    FROM {{starts}}
)
SELECT
    race_year, role_name, person, round(sum(prize), 2)::DECIMAL(28, 2) AS earnings,
    (rank() OVER (PARTITION BY race_year, role_name ORDER BY earnings DESC NULLS LAST))::INT
        AS earnings_rank,
    count(*) AS starts, count(*) FILTER (is_gagnant) AS wins
FROM paid
WHERE person IS NOT NULL
GROUP BY race_year, role_name, person
QUALIFY earnings > 0 AND earnings_rank <= 10
