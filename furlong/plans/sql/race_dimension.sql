SELECT
    course_id_naturel, date_str, course_date, course_heure_depart_ts, reunion_num_officiel,
    course_num_ordre, course_libelle, course_discipline, course_distance, course_distance_unit,
    course_statut, course_corde, course_parcours, course_conditions, course_nb_declares_partants,
    course_paris_json, course_ordre_arrivee_json, source_file
FROM {{archived_races}}
