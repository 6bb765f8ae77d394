-- The record of each driver and each trainer in `fact`, given its `races`.
WITH rides AS (
    SELECT
        unnest(['driver', 'trainer']) AS role_name,
        unnest([participant_driver, participant_entraineur]) AS person,
        participant_id_cheval, fact.course_date, course_discipline, is_gagnant, is_top_3
    FROM fact JOIN races ON course_id = course_id_naturel
)
SELECT
    role_name, person,
    count(*) AS nb_participations,
    count(DISTINCT participant_id_cheval) AS nb_chevaux_distincts,
    count(DISTINCT course_date) AS nb_jours_course,
    count(*) FILTER (is_gagnant) AS nb_victoires,
    count(*) FILTER (is_top_3) AS nb_top_3,
    ((20000 * nb_victoires + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2)
        AS taux_victoire_pct,
    ((20000 * nb_top_3 + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS taux_top3_pct,
    min(course_date) AS premiere_course,
    max(course_date) AS derniere_course,
    first(course_discipline ORDER BY in_discipline DESC, course_discipline)
        AS discipline_principale
FROM (
    SELECT
        *,
        count(course_discipline) OVER (PARTITION BY role_name, person, course_discipline)
            AS in_discipline
    FROM rides
)
WHERE person IS NOT NULL
GROUP BY role_name, person
