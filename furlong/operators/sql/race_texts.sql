-- Each listed race with its declared fields as text.
WITH listed AS {{listed_races}}
SELECT
    id AS raw_id, source_file, file_hash, ingested_at,
    strftime(file_day, '%Y%m%d') AS date_str,
    meeting ->> '$.numOfficiel' AS reunion_num_officiel,
    meeting ->> '$.numExterne' AS reunion_num_externe,
    meeting ->> '$.nature' AS reunion_nature,
    meeting ->> '$.hippodrome.code' AS reunion_hippodrome_code,
    meeting ->> '$.hippodrome.libelleCourt' AS reunion_hippodrome_libelle_court,
    meeting ->> '$.pays.code' AS reunion_pays_code,
    meeting ->> '$.pays.libelle' AS reunion_pays_libelle,
    element ->> '$.numReunion' AS course_num_reunion,
    element ->> '$.numOrdre' AS course_num_ordre,
    element ->> '$.numExterne' AS course_num_externe,
    element ->> '$.heureDepart' AS course_heure_depart,
    element ->> '$.libelle' AS course_libelle,
    element ->> '$.libelleCourt' AS course_libelle_court,
    element ->> '$.montantPrix' AS course_montant_prix,
    element ->> '$.parcours' AS course_parcours,
    element ->> '$.distance' AS course_distance,
    element ->> '$.distanceUnit' AS course_distance_unit,
    element ->> '$.corde' AS course_corde,
    element ->> '$.discipline' AS course_discipline,
    element ->> '$.specialite' AS course_specialite,
    element ->> '$.categorieParticularite' AS course_categorie_particularite,
    element ->> '$.conditionAge' AS course_condition_age,
    element ->> '$.conditionSexe' AS course_condition_sexe,
    element ->> '$.nombreDeclaresPartants' AS course_nb_declares_partants,
    element ->> '$.montantTotalOffert' AS course_montant_total_offert,
    element ->> '$.montantOffert1er' AS course_montant_offert_1er,
    element ->> '$.montantOffert2eme' AS course_montant_offert_2eme,
    element ->> '$.montantOffert3eme' AS course_montant_offert_3eme,
    element ->> '$.montantOffert4eme' AS course_montant_offert_4eme,
    element ->> '$.montantOffert5eme' AS course_montant_offert_5eme,
    element ->> '$.conditions' AS course_conditions,
    element ->> '$.numCourseDedoublee' AS course_num_course_dedoublee,
    element ->> '$.statut' AS course_statut,
    element ->> '$.categorieStatut' AS course_categorie_statut,
    element ->> '$.dureeCourse' AS course_duree_course,
    element ->> '$.rapportsDefinitifsDisponibles' AS course_rapports_definitifs_disponibles,
    element ->> '$.isArriveeDefinitive' AS course_is_arrivee_definitive,
    element ->> '$.isDepartImminent' AS course_is_depart_imminent,
    element ->> '$.replayDisponible' AS course_replay_disponible,
    element ->> '$.hippodrome.codeHippodrome' AS course_hippodrome_code,
    element ->> '$.hippodrome.libelleCourt' AS course_hippodrome_libelle_court,
    element ->> '$.hasEParis' AS course_has_eparis,
    json_normalize(element -> '$.paris')::VARCHAR AS course_paris_json,
    json_normalize(element -> '$.ordreArrivee')::VARCHAR AS course_ordre_arrivee_json,
    element_text AS course_json,
    file_day, element_num
FROM {{with_element_text}}
