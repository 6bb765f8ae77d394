-- Each listed runner with its declared fields as text.
WITH listed AS {{listed_runners}}
SELECT
    id AS raw_id, source_file, file_hash, ingested_at,
    element ->> '$.idCheval' AS participant_id_cheval,
    element ->> '$.nom' AS participant_nom,
    element ->> '$.num' AS participant_num,
    element ->> '$.age' AS participant_age,
    element ->> '$.sexe' AS participant_sexe,
    element ->> '$.race' AS participant_race,
    element ->> '$.statut' AS participant_statut,
    element ->> '$.placeCorde' AS participant_place_corde,
    element ->> '$.proprietaire' AS participant_proprietaire,
    element ->> '$.entraineur' AS participant_entraineur,
    element ->> '$.driver' AS participant_driver,
    element ->> '$.driverChange' AS participant_driver_change,
    element ->> '$.deferre' AS participant_deferre,
    element ->> '$.oeilleres' AS participant_oeilleres,
    element ->> '$.robe.code' AS participant_robe_code,
    element ->> '$.robe.libelleCourt' AS participant_robe_libelle_court,
    element ->> '$.robe.libelleLong' AS participant_robe_libelle_long,
    element ->> '$.indicateurInedit' AS participant_indicateur_inedit,
    element ->> '$.musique' AS participant_musique,
    element ->> '$.nombreCourses' AS participant_nombre_courses,
    element ->> '$.nombreVictoires' AS participant_nombre_victoires,
    element ->> '$.nombrePlaces' AS participant_nombre_places,
    element ->> '$.nombrePlacesSecond' AS participant_nombre_places_second,
    element ->> '$.nombrePlacesTroisieme' AS participant_nombre_places_troisieme,
    element ->> '$.nomPere' AS participant_nom_pere,
    element ->> '$.nomMere' AS participant_nom_mere,
    element ->> '$.nomPereMere' AS participant_nom_pere_mere,
    element ->> '$.ordreArrivee' AS participant_ordre_arrivee,
    element ->> '$.jumentPleine' AS participant_jument_pleine,
    element ->> '$.engagement' AS participant_engagement,
    element ->> '$.supplement' AS participant_supplement,
    element ->> '$.handicapPoids' AS participant_handicap_poids,
    element ->> '$.poidsConditionMonte' AS participant_poids_condition_monte,
    element ->> '$.poidsConditionMonteChange' AS participant_poids_condition_monte_change,
    element ->> '$.allure' AS participant_allure,
    element ->> '$.gainsParticipant.gainsCarriere' AS participant_gains_carriere,
    element ->> '$.gainsParticipant.gainsVictoires' AS participant_gains_victoires,
    element ->> '$.gainsParticipant.gainsPlace' AS participant_gains_place,
    element ->> '$.gainsParticipant.gainsAnneeEnCours' AS participant_gains_annee_en_cours,
    element ->> '$.gainsParticipant.gainsAnneePrecedente' AS participant_gains_annee_precedente,
    element ->> '$.dernierRapportDirect.rapport' AS participant_cote_directe,
    element ->> '$.dernierRapportReference.rapport' AS participant_cote_reference,
    element ->> '$.dernierRapportDirect.favoris' AS participant_est_favori,
    element_text AS participant_json,
    file_day, element_num
FROM {{with_element_text}}
