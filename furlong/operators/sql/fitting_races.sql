-- The staged races, with their file day and place in the document.
WITH texts AS {{race_texts}}
SELECT * EXCLUDE (course_json) REPLACE (
    try_cast(reunion_num_officiel AS INT) AS reunion_num_officiel,
    try_cast(reunion_num_externe AS INT) AS reunion_num_externe,
    try_cast(course_num_reunion AS INT) AS course_num_reunion,
    try_cast(course_num_ordre AS INT) AS course_num_ordre,
    try_cast(course_num_externe AS INT) AS course_num_externe,
    try_cast(course_heure_depart AS BIGINT) AS course_heure_depart,
    try_cast(course_montant_prix AS DECIMAL(38, 10)) AS course_montant_prix,
    try_cast(course_distance AS INT) AS course_distance,
    try_cast(course_nb_declares_partants AS INT) AS course_nb_declares_partants,
    try_cast(course_montant_total_offert AS DECIMAL(38, 10)) AS course_montant_total_offert,
    try_cast(course_montant_offert_1er AS DECIMAL(38, 10)) AS course_montant_offert_1er,
    try_cast(course_montant_offert_2eme AS DECIMAL(38, 10)) AS course_montant_offert_2eme,
    try_cast(course_montant_offert_3eme AS DECIMAL(38, 10)) AS course_montant_offert_3eme,
    try_cast(course_montant_offert_4eme AS DECIMAL(38, 10)) AS course_montant_offert_4eme,
    try_cast(course_montant_offert_5eme AS DECIMAL(38, 10)) AS course_montant_offert_5eme,
    try_cast(course_num_course_dedoublee AS INT) AS course_num_course_dedoublee,
    try_cast(course_duree_course AS INT) AS course_duree_course,
    try_cast(course_rapports_definitifs_disponibles AS BOOLEAN)
        AS course_rapports_definitifs_disponibles,
    try_cast(course_is_arrivee_definitive AS BOOLEAN) AS course_is_arrivee_definitive,
    try_cast(course_is_depart_imminent AS BOOLEAN) AS course_is_depart_imminent,
    try_cast(course_replay_disponible AS BOOLEAN) AS course_replay_disponible,
    try_cast(course_has_eparis AS BOOLEAN) AS course_has_eparis
),
    concat(file_day, '_R', course_num_reunion::INT, 'C', course_num_ordre::INT)
        AS course_id_naturel,
    course_json
FROM texts ANTI JOIN {{misfit_values}} USING (source_file, element_num)
