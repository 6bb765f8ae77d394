"""Build clean tables from staging: deduplicate by key and add horse IDs, rates and outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr

from furlong.functions.dates import race_date, millis_to_timestamp
from furlong.functions.decimals import career_rate, rounded_odds
from furlong.functions.names import horse_name, rebuild_horse_id
from furlong.operators.groups import summarize
from furlong.runtime import materialize

SIRE = "participant_nom_pere_normalized"
DAM = "participant_nom_mere_normalized"
HORSE_ID_INPUTS = {
    f"participant_{name}" for name in ("id_cheval", "nom", "nom_pere", "nom_mere")
}

CLEAN_RACE_COLUMNS = """
    course_id_naturel raw_id source_file file_hash ingested_at date_str course_heure_depart_ts
    course_date reunion_num_officiel reunion_num_externe course_num_reunion course_num_ordre
    course_num_externe course_libelle course_discipline course_distance course_distance_unit
    course_nb_declares_partants course_statut course_corde course_parcours course_conditions
    course_paris_json course_ordre_arrivee_json course_json
""".split()

CLEAN_RUNNER_COLUMNS = """
    participant_course_id_naturel course_id_naturel raw_id source_file file_hash ingested_at
    course_date reunion_num course_num_ordre participant_num participant_id_cheval participant_nom
    participant_age participant_sexe participant_nom_mere_normalized participant_nom_pere_normalized
    participant_race participant_entraineur participant_driver participant_driver_change
    participant_deferre participant_oeilleres participant_musique participant_statut
    participant_nombre_courses participant_nombre_victoires participant_nombre_places
    participant_nombre_places_second participant_nombre_places_troisieme participant_ordre_arrivee
    participant_cote_directe participant_cote_reference participant_est_favori
    participant_taux_victoire participant_taux_place is_gagnant is_top_3 participant_json
""".split()


def flag_superseded(flattened: DataFrame, key: str) -> DataFrame:
    """Add `superseded`, true for a valid row (`fits`) outranked by a valid row with the same key.

    Precedence is latest ingestion time, then greatest source path, then last position in the file.
    Duplicates are rare, so they are detected by key alone and materialized. This gives Spark their
    size, and as long as it is small, the join avoids shuffling the wide rows.
    """
    precedence = "struct(ingested_at, source_file, element_num)"
    key_counts = summarize(
        flattened.filter("fits"), [key], copies="count(*)", winner=f"max({precedence})"
    )
    duplicate_keys = materialize(key_counts.filter("copies > 1").drop("copies"))
    return (
        flattened.join(duplicate_keys, key, "left")
        .withColumn(
            "superseded", expr(f"fits AND coalesce(winner <> {precedence}, false)")
        )
        .drop("winner")
    )


def normalize_pedigree(runners: DataFrame) -> DataFrame:
    """Add the normalized names of each runner's sire and dam."""
    return runners.withColumns(
        {
            SIRE: horse_name("participant_nom_pere"),
            DAM: horse_name("participant_nom_mere"),
        }
    )


def resolve_horse_id(runners: DataFrame) -> DataFrame:
    """Add normalized sire and dam names, `rebuilt_key` and `horse_id`.

    `horse_id` is the source ID, even if empty. A null falls back to the pedigree-derived key.
    """
    return (
        normalize_pedigree(runners)
        .withColumn("rebuilt_key", rebuild_horse_id("participant_nom", DAM, SIRE))
        .withColumn("horse_id", coalesce("participant_id_cheval", "rebuilt_key"))
    )


def horse_id() -> Column:
    """Return the horse ID expression, normalizing sire and dam only when the source ID is null."""
    dam = horse_name("participant_nom_mere")
    sire = horse_name("participant_nom_pere")
    return coalesce(
        "participant_id_cheval", rebuild_horse_id("participant_nom", dam, sire)
    )


def add_career_rates(runners: DataFrame) -> DataFrame:
    """Add each horse's win and place rates as a share of its career starts."""
    starts_col = "participant_nombre_courses"
    return runners.withColumns(
        {
            "participant_taux_victoire": career_rate(
                "participant_nombre_victoires", starts_col
            ),
            "participant_taux_place": career_rate(
                "participant_nombre_places", starts_col
            ),
        }
    )


def add_outcome_flags(runners: DataFrame) -> DataFrame:
    """Add `is_gagnant` and `is_top_3`. Both are false for a null position; 0 counts as top 3."""
    return runners.selectExpr(
        "*",
        "participant_ordre_arrivee <=> 1 AS is_gagnant",
        "coalesce(participant_ordre_arrivee <= 3, false) AS is_top_3",
    )


def clean_races(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add the start timestamp and local date, then select the clean race columns plus `keep`."""
    start_ts = millis_to_timestamp("course_heure_depart")
    enriched = staged.withColumns(
        {"course_heure_depart_ts": start_ts, "course_date": race_date(start_ts)}
    )
    return enriched.selectExpr(*CLEAN_RACE_COLUMNS, *keep)


def clean_runners(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add horse IDs, rates and outcomes, then select the clean runner columns plus `keep`."""
    enriched = add_outcome_flags(add_career_rates(resolve_horse_id(staged)))
    return enriched.withColumns(
        {
            "participant_id_cheval": col("horse_id"),
            "participant_cote_directe": rounded_odds("participant_cote_directe"),
            "participant_cote_reference": rounded_odds("participant_cote_reference"),
        }
    ).selectExpr(*CLEAN_RUNNER_COLUMNS, *keep)
