SELECT
    course_id_naturel, raw_id, source_file, file_hash, ingested_at, date_str,
    course_heure_depart_ts, course_date, reunion_num_officiel, reunion_num_externe,
    course_num_reunion, course_num_ordre, course_num_externe, course_libelle, course_discipline,
    course_distance, course_distance_unit, course_nb_declares_partants, course_statut, course_corde,
    course_parcours, course_conditions, course_paris_json, course_ordre_arrivee_json, course_json
FROM {{cleaned_races}}
