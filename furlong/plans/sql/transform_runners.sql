SELECT
    participant_course_id_naturel, course_id_naturel, raw_id, source_file, file_hash, ingested_at,
    course_date, reunion_num, course_num_ordre, participant_num, participant_id_cheval,
    participant_nom, participant_age, participant_sexe, participant_nom_mere_normalized,
    participant_nom_pere_normalized, participant_race, participant_entraineur, participant_driver,
    participant_driver_change, participant_deferre, participant_oeilleres, participant_musique,
    participant_statut, participant_nombre_courses, participant_nombre_victoires,
    participant_nombre_places, participant_nombre_places_second,
    participant_nombre_places_troisieme, participant_ordre_arrivee,
    participant_cote_directe, participant_cote_reference, participant_est_favori,
    participant_taux_victoire, participant_taux_place, is_gagnant, is_top_3, participant_json
FROM {{cleaned_runners}}
