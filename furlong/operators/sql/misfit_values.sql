-- The values among `texts` that don't fit their column's type.
SELECT source_file, element_num, column_name, value
FROM (
    UNPIVOT (SELECT source_file, element_num, COLUMNS('^(reunion|course|participant)_') FROM texts)
    ON COLUMNS(* EXCLUDE (source_file, element_num)) INTO NAME column_name VALUE value
)
WHERE CASE
    WHEN column_name IN (
        'reunion_num_officiel', 'reunion_num_externe', 'course_num_reunion', 'course_num_ordre',
        'course_num_externe', 'course_distance', 'course_nb_declares_partants',
        'course_num_course_dedoublee', 'course_duree_course', 'participant_num',
        'participant_age', 'participant_place_corde', 'participant_nombre_courses',
        'participant_nombre_victoires', 'participant_nombre_places',
        'participant_nombre_places_second', 'participant_nombre_places_troisieme',
        'participant_ordre_arrivee'
    ) THEN NOT regexp_full_match(value, '[+-]?[0-9]+') OR try_cast(value AS INT) IS NULL
    WHEN column_name IN (
        'course_heure_depart', 'participant_gains_carriere', 'participant_gains_victoires',
        'participant_gains_place', 'participant_gains_annee_en_cours',
        'participant_gains_annee_precedente'
    ) THEN NOT regexp_full_match(value, '[+-]?[0-9]+') OR try_cast(value AS BIGINT) IS NULL
    WHEN column_name IN (
        'course_montant_prix', 'course_montant_total_offert', 'course_montant_offert_1er',
        'course_montant_offert_2eme', 'course_montant_offert_3eme',
        'course_montant_offert_4eme', 'course_montant_offert_5eme', 'participant_supplement',
        'participant_handicap_poids', 'participant_poids_condition_monte',
        'participant_cote_directe', 'participant_cote_reference'
    ) THEN try_cast(value AS DECIMAL(38, 10)) IS NULL
    WHEN column_name IN (
        'course_rapports_definitifs_disponibles', 'course_is_arrivee_definitive',
        'course_is_depart_imminent', 'course_replay_disponible', 'course_has_eparis',
        'participant_driver_change', 'participant_indicateur_inedit',
        'participant_jument_pleine', 'participant_engagement',
        'participant_poids_condition_monte_change', 'participant_est_favori'
    ) THEN try_cast(value AS BOOLEAN) IS NULL
END
