-- The fact for the clean `races` and `runners`.
SELECT
    races.course_id_naturel AS course_id, participant_id_cheval, races.course_date,
    participant_num, participant_age, participant_entraineur, participant_driver,
    participant_driver_change, participant_deferre, participant_oeilleres, participant_musique,
    participant_statut, participant_nombre_courses, participant_nombre_victoires,
    participant_nombre_places, participant_nombre_places_second,
    participant_nombre_places_troisieme, participant_taux_victoire, participant_taux_place,
    participant_ordre_arrivee, participant_cote_directe, participant_cote_reference,
    participant_est_favori, is_gagnant, is_top_3
FROM runners LEFT JOIN races ON races.course_id_naturel = runners.course_id_naturel
