"""Star schema builders: a participation fact table, two dimensions and three aggregates.

Every builder takes `by`, extra input columns to retain and group by. With `by=["file_day"]`, a
single pass builds independent marts for each day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from furlong.functions.decimals import percentage
from furlong.functions.keys import RACE_KEY, RUNNER_KEY
from furlong.operators.groups import latest, join_lookup, summarize

RACE_DIMENSION_COLUMNS = """
    course_id_naturel date_str course_date course_heure_depart_ts reunion_num_officiel
    course_num_ordre course_libelle course_discipline course_distance course_distance_unit
    course_statut course_corde course_parcours course_conditions course_nb_declares_partants
    course_paris_json course_ordre_arrivee_json source_file
""".split()

HORSE_DIMENSION_COLUMNS = """
    participant_id_cheval participant_nom participant_sexe participant_race
    participant_nom_pere_normalized participant_nom_mere_normalized source_file
""".split()

RECENCY_ORDER = ["ingested_at", "course_date", RUNNER_KEY]

# Distinct counts for each role, mapping the output column to the column being counted.
DISTINCT_COUNTS = {
    "driver": {"nb_jours_course": "course_date"},
    "entraineur": {
        "nb_chevaux_distincts": "participant_id_cheval",
        "nb_jours_course": "course_date",
    },
}

FACT_COLUMNS = """
    course_id participant_id_cheval course_date participant_num participant_age
    participant_entraineur participant_driver participant_driver_change participant_deferre
    participant_oeilleres participant_musique participant_statut participant_nombre_courses
    participant_nombre_victoires participant_nombre_places participant_nombre_places_second
    participant_nombre_places_troisieme participant_taux_victoire participant_taux_place
    participant_ordre_arrivee participant_cote_directe participant_cote_reference
    participant_est_favori is_gagnant is_top_3
""".split()


def race_dimension(races: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the race dimension, with one row per clean race."""
    return races.selectExpr(*by, *RACE_DIMENSION_COLUMNS)


def horse_dimension(runners: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the most recently ingested record for each horse ID. Null IDs form one group."""
    latest_runners = latest(runners, [*by, "participant_id_cheval"], RECENCY_ORDER)
    return latest_runners.selectExpr(*by, *HORSE_DIMENSION_COLUMNS)


def build_participation_fact(
    runners: DataFrame, races: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each clean runner with its race's `course_id` and `course_date`, null if unmatched."""
    race_lookup = races.selectExpr(RACE_KEY, f"{RACE_KEY} AS course_id", "course_date")
    return join_lookup(runners.drop("course_date"), race_lookup, [RACE_KEY]).selectExpr(
        *by, *FACT_COLUMNS
    )


def join_race_columns(fact: DataFrame, races: DataFrame) -> DataFrame:
    """Inner join `fact` to `races`, adding only the race columns it doesn't already have."""
    race_lookup = races.drop(*(set(races.columns) & set(fact.columns)))
    race_lookup = race_lookup.withColumnRenamed(RACE_KEY, "course_id")
    return join_lookup(
        fact.filter("course_id IS NOT NULL"), race_lookup, ["course_id"], "inner"
    )


def driver_performance(
    fact: DataFrame, races: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate entries, wins, top-3 finishes, rates, date range and main discipline by driver."""
    return person_records(person_totals(fact, races, "driver", by), "driver", by)


def trainer_performance(
    fact: DataFrame, races: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the `driver_performance` metrics by trainer, plus a distinct horse count."""
    return person_records(
        person_totals(fact, races, "entraineur", by), "entraineur", by
    )


def person_totals(
    fact: DataFrame, races: DataFrame, role: str, by: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate each person's entries by discipline and by each distinct-count column.

    Grouping sets take one pass, spread skewed keys across tasks and produce small additive counts.
    """
    group_keys = [*by, role]
    breakdown_cols = ["course_discipline", *DISTINCT_COUNTS[role].values()]
    return (
        join_race_columns(fact, races)
        .withColumnRenamed(f"participant_{role}", role)
        .filter(f"{role} IS NOT NULL")
        .groupingSets(
            [[*group_keys, col] for col in breakdown_cols], *group_keys, *breakdown_cols
        )
        .agg(
            expr("grouping(course_discipline) = 0 AS per_discipline"),
            expr("count(*) AS entries"),
            expr("count_if(is_gagnant) AS wins"),
            expr("count_if(is_top_3) AS top3"),
        )
    )


def person_records(totals: DataFrame, role: str, by: Sequence[str] = ()) -> DataFrame:
    """Roll up totals to one row per person. Participations include non-starters and unrun races."""
    group_keys = [*by, role]
    distinct_counts = DISTINCT_COUNTS[role]
    metrics = summarize(
        totals,
        group_keys,
        nb_participations="sum(entries) FILTER (WHERE per_discipline)",
        **{name: f"count({col})" for name, col in distinct_counts.items()},
        nb_victoires="sum(wins) FILTER (WHERE per_discipline)",
        nb_top_3="sum(top3) FILTER (WHERE per_discipline)",
        premiere_course="min(course_date)",
        derniere_course="max(course_date)",
        discipline_principale="""
            min_by(course_discipline, struct(-entries, course_discipline))
            FILTER (WHERE course_discipline IS NOT NULL)
        """,
    )
    return metrics.select(
        *group_keys,
        "nb_participations",
        *distinct_counts,
        "nb_victoires",
        "nb_top_3",
        percentage("nb_victoires", "nb_participations").alias("taux_victoire_pct"),
        percentage("nb_top_3", "nb_participations").alias("taux_top3_pct"),
        "premiere_course",
        "derniere_course",
        "discipline_principale",
    )


def race_profile_stats(
    fact: DataFrame, races: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate races, file days, runners and field size by conditions, discipline and distance."""
    return profile_records(profile_totals(fact, races, by), by)


def profile_totals(
    fact: DataFrame, races: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row of additive counts for each race that has runners.

    Runners are counted before the join to avoid moving the long conditions text once per runner.
    """
    runner_counts = summarize(fact, ["course_id"], runners="count(*)")
    return join_race_columns(runner_counts, races).selectExpr(
        *by,
        "course_conditions AS conditions_course",
        "course_discipline",
        "course_distance",
        "date_str",
        "course_date",
        "course_nb_declares_partants",
        "runners",
        "1L AS races",
    )


def profile_records(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up totals to one row per race profile. Mean field size is weighted by runner count."""
    return summarize(
        totals,
        [*by, "conditions_course", "course_discipline", "course_distance"],
        nb_courses="sum(races)",
        nb_jours_course="count(DISTINCT date_str)",
        nb_participations="sum(runners)",
        moy_partants_par_course="""
            CAST(
                CAST(sum(decimal(course_nb_declares_partants) * runners) AS DECIMAL(24))
                / sum(if(course_nb_declares_partants IS NULL, NULL, runners))
                AS DECIMAL(11, 1)
            )
        """,
        max_partants="max(course_nb_declares_partants)",
        min_partants="min(course_nb_declares_partants)",
        premiere_course="min(course_date)",
        derniere_course="max(course_date)",
    )
