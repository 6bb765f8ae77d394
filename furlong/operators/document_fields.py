"""Source-to-staging field mappings: column name, JSON path and data type."""

from typing import NamedTuple

from furlong.functions.decimals import ODDS_TYPE

AMOUNT = "decimal(38,10)"
JSON = "json"


class Field(NamedTuple):
    """A staging column definition. The `JSON` type keeps the value as JSON text.

    `clean_type` is set when the clean table uses a narrower type than staging.
    """

    column: str
    path: str
    type: str
    clean_type: str | None = None

    @property
    def can_misfit(self) -> bool:
        """Whether casting a JSON value to this type can fail."""
        return self.type not in ("string", JSON)


MEETING_FIELDS = (
    Field("reunion_num_officiel", "numOfficiel", "int"),
    Field("reunion_num_externe", "numExterne", "int"),
    Field("reunion_nature", "nature", "string"),
    Field("reunion_hippodrome_code", "hippodrome.code", "string"),
    Field("reunion_hippodrome_libelle_court", "hippodrome.libelleCourt", "string"),
    Field("reunion_pays_code", "pays.code", "string"),
    Field("reunion_pays_libelle", "pays.libelle", "string"),
)

RACE_FIELDS = (
    Field("course_num_reunion", "numReunion", "int"),
    Field("course_num_ordre", "numOrdre", "int"),
    Field("course_num_externe", "numExterne", "int"),
    Field("course_heure_depart", "heureDepart", "bigint"),
    Field("course_libelle", "libelle", "string"),
    Field("course_libelle_court", "libelleCourt", "string"),
    Field("course_montant_prix", "montantPrix", AMOUNT),
    Field("course_parcours", "parcours", "string"),
    Field("course_distance", "distance", "int"),
    Field("course_distance_unit", "distanceUnit", "string"),
    Field("course_corde", "corde", "string"),
    Field("course_discipline", "discipline", "string"),
    Field("course_specialite", "specialite", "string"),
    Field("course_categorie_particularite", "categorieParticularite", "string"),
    Field("course_condition_age", "conditionAge", "string"),
    Field("course_condition_sexe", "conditionSexe", "string"),
    Field("course_nb_declares_partants", "nombreDeclaresPartants", "int"),
    Field("course_montant_total_offert", "montantTotalOffert", AMOUNT),
    Field("course_montant_offert_1er", "montantOffert1er", AMOUNT),
    Field("course_montant_offert_2eme", "montantOffert2eme", AMOUNT),
    Field("course_montant_offert_3eme", "montantOffert3eme", AMOUNT),
    Field("course_montant_offert_4eme", "montantOffert4eme", AMOUNT),
    Field("course_montant_offert_5eme", "montantOffert5eme", AMOUNT),
    Field("course_conditions", "conditions", "string"),
    Field("course_num_course_dedoublee", "numCourseDedoublee", "int"),
    Field("course_statut", "statut", "string"),
    Field("course_categorie_statut", "categorieStatut", "string"),
    Field("course_duree_course", "dureeCourse", "int"),
    Field(
        "course_rapports_definitifs_disponibles",
        "rapportsDefinitifsDisponibles",
        "boolean",
    ),
    Field("course_is_arrivee_definitive", "isArriveeDefinitive", "boolean"),
    Field("course_is_depart_imminent", "isDepartImminent", "boolean"),
    Field("course_replay_disponible", "replayDisponible", "boolean"),
    Field("course_hippodrome_code", "hippodrome.codeHippodrome", "string"),
    Field("course_hippodrome_libelle_court", "hippodrome.libelleCourt", "string"),
    Field("course_has_eparis", "hasEParis", "boolean"),
    Field("course_paris_json", "paris", JSON),
    Field("course_ordre_arrivee_json", "ordreArrivee", JSON),
)

RUNNER_FIELDS = (
    Field("participant_id_cheval", "idCheval", "string"),
    Field("participant_nom", "nom", "string"),
    Field("participant_num", "num", "int"),
    Field("participant_age", "age", "int"),
    Field("participant_sexe", "sexe", "string"),
    Field("participant_race", "race", "string"),
    Field("participant_statut", "statut", "string"),
    Field("participant_place_corde", "placeCorde", "int"),
    Field("participant_proprietaire", "proprietaire", "string"),
    Field("participant_entraineur", "entraineur", "string"),
    Field("participant_driver", "driver", "string"),
    Field("participant_driver_change", "driverChange", "boolean"),
    Field("participant_deferre", "deferre", "string"),
    Field("participant_oeilleres", "oeilleres", "string"),
    Field("participant_robe_code", "robe.code", "string"),
    Field("participant_robe_libelle_court", "robe.libelleCourt", "string"),
    Field("participant_robe_libelle_long", "robe.libelleLong", "string"),
    Field("participant_indicateur_inedit", "indicateurInedit", "boolean"),
    Field("participant_musique", "musique", "string"),
    Field("participant_nombre_courses", "nombreCourses", "int"),
    Field("participant_nombre_victoires", "nombreVictoires", "int"),
    Field("participant_nombre_places", "nombrePlaces", "int"),
    Field("participant_nombre_places_second", "nombrePlacesSecond", "int"),
    Field("participant_nombre_places_troisieme", "nombrePlacesTroisieme", "int"),
    Field("participant_nom_pere", "nomPere", "string"),
    Field("participant_nom_mere", "nomMere", "string"),
    Field("participant_nom_pere_mere", "nomPereMere", "string"),
    Field("participant_ordre_arrivee", "ordreArrivee", "int"),
    Field("participant_jument_pleine", "jumentPleine", "boolean"),
    Field("participant_engagement", "engagement", "boolean"),
    Field("participant_supplement", "supplement", AMOUNT),
    Field("participant_handicap_poids", "handicapPoids", AMOUNT),
    Field("participant_poids_condition_monte", "poidsConditionMonte", AMOUNT),
    Field(
        "participant_poids_condition_monte_change",
        "poidsConditionMonteChange",
        "boolean",
    ),
    Field("participant_allure", "allure", "string"),
    Field("participant_gains_carriere", "gainsParticipant.gainsCarriere", "bigint"),
    Field("participant_gains_victoires", "gainsParticipant.gainsVictoires", "bigint"),
    Field("participant_gains_place", "gainsParticipant.gainsPlace", "bigint"),
    Field(
        "participant_gains_annee_en_cours",
        "gainsParticipant.gainsAnneeEnCours",
        "bigint",
    ),
    Field(
        "participant_gains_annee_precedente",
        "gainsParticipant.gainsAnneePrecedente",
        "bigint",
    ),
    Field(
        "participant_cote_directe", "dernierRapportDirect.rapport", AMOUNT, ODDS_TYPE
    ),
    Field(
        "participant_cote_reference",
        "dernierRapportReference.rapport",
        AMOUNT,
        ODDS_TYPE,
    ),
    Field("participant_est_favori", "dernierRapportDirect.favoris", "boolean"),
)
