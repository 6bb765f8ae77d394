SELECT
    course_conditions AS conditions_course, course_discipline, course_distance,
    count(DISTINCT course_id_naturel) AS nb_courses,
    count(DISTINCT date_str) AS nb_jours_course,
    count(*) AS nb_participations,
    (
        (20 * sum(declared) + sign(sum(declared)) * count(declared))
        // nullif(2 * count(declared), 0) * 0.1
    )::DECIMAL(11, 1) AS moy_partants_par_course,
    max(declared) AS max_partants,
    min(declared) AS min_partants,
    min(race_date) AS premiere_course,
    max(race_date) AS derniere_course
FROM (SELECT *, course_nb_declares_partants AS declared FROM {{entries}})
GROUP BY ALL
