-- The staged runners, with their file day and place in the document.
WITH texts AS {{runner_texts}},
named AS (
    SELECT
        *,
        try_cast(regexp_extract(lower(split_part(source_file, '/', -1)), 'r([0-9]+)', 1) AS INT)
            AS meeting,
        try_cast(regexp_extract(lower(split_part(source_file, '/', -1)), 'c([0-9]+)', 1) AS INT)
            AS race
    FROM texts ANTI JOIN {{misfit_values}} USING (source_file, element_num)
)
SELECT
    raw_id, source_file, file_hash, ingested_at,
    file_day AS course_date, meeting AS reunion_num, race AS course_num_ordre,
    concat(file_day, '_R', meeting, 'C', race) AS course_id_naturel,
    concat(course_id_naturel, '_P', participant_num::INT) AS participant_course_id_naturel,
    * EXCLUDE (raw_id, source_file, file_hash, ingested_at, meeting, race) REPLACE (
    try_cast(participant_num AS INT) AS participant_num,
    try_cast(participant_age AS INT) AS participant_age,
    try_cast(participant_place_corde AS INT) AS participant_place_corde,
    try_cast(participant_driver_change AS BOOLEAN) AS participant_driver_change,
    try_cast(participant_indicateur_inedit AS BOOLEAN) AS participant_indicateur_inedit,
    try_cast(participant_nombre_courses AS INT) AS participant_nombre_courses,
    try_cast(participant_nombre_victoires AS INT) AS participant_nombre_victoires,
    try_cast(participant_nombre_places AS INT) AS participant_nombre_places,
    try_cast(participant_nombre_places_second AS INT) AS participant_nombre_places_second,
    try_cast(participant_nombre_places_troisieme AS INT) AS participant_nombre_places_troisieme,
    try_cast(participant_ordre_arrivee AS INT) AS participant_ordre_arrivee,
    try_cast(participant_jument_pleine AS BOOLEAN) AS participant_jument_pleine,
    try_cast(participant_engagement AS BOOLEAN) AS participant_engagement,
    try_cast(participant_supplement AS DECIMAL(38, 10)) AS participant_supplement,
    try_cast(participant_handicap_poids AS DECIMAL(38, 10)) AS participant_handicap_poids,
    try_cast(participant_poids_condition_monte AS DECIMAL(38, 10))
        AS participant_poids_condition_monte,
    try_cast(participant_poids_condition_monte_change AS BOOLEAN)
        AS participant_poids_condition_monte_change,
    try_cast(participant_gains_carriere AS BIGINT) AS participant_gains_carriere,
    try_cast(participant_gains_victoires AS BIGINT) AS participant_gains_victoires,
    try_cast(participant_gains_place AS BIGINT) AS participant_gains_place,
    try_cast(participant_gains_annee_en_cours AS BIGINT) AS participant_gains_annee_en_cours,
    try_cast(participant_gains_annee_precedente AS BIGINT) AS participant_gains_annee_precedente,
    try_cast(participant_cote_directe AS DECIMAL(38, 10)) AS participant_cote_directe,
    try_cast(participant_cote_reference AS DECIMAL(38, 10)) AS participant_cote_reference,
    try_cast(participant_est_favori AS BOOLEAN) AS participant_est_favori
)
FROM named
