"""Data quality rules for each table, keyed by the table name shown in reports."""

from furlong.functions.keys import RACE_KEY, RUNNER_KEY
from furlong.operators.checks import TableRules
from furlong.operators.staging import LINEAGE

_HORSE_ID = "participant_id_cheval"
_RAW = TableRules(
    not_null=["id", "source_file", "file_hash", "json_data", "ingested_at"],
    unique=["id"],
)
_RACE_REQUIRED_COLUMNS = [*LINEAGE, RACE_KEY, "course_num_reunion", "course_num_ordre"]
_RUNNER_REQUIRED_COLUMNS = [
    *LINEAGE,
    RACE_KEY,
    RUNNER_KEY,
    "reunion_num",
    "course_num_ordre",
    "participant_num",
    "participant_nom",
]
_PERFORMANCE_COLUMNS = ["nb_participations", "nb_victoires", "nb_top_3"]

RULES = {
    "raw_course": _RAW,
    "raw_participant": _RAW,
    "stage_races": TableRules(
        not_null=[*_RACE_REQUIRED_COLUMNS, "date_str", "reunion_num_officiel"],
        unique=[RACE_KEY],
    ),
    "stage_runners": TableRules(
        not_null=[*_RUNNER_REQUIRED_COLUMNS, "course_date"], unique=[RUNNER_KEY]
    ),
    "transform_races": TableRules(not_null=_RACE_REQUIRED_COLUMNS, unique=[RACE_KEY]),
    "transform_runners": TableRules(
        not_null=[*_RUNNER_REQUIRED_COLUMNS, _HORSE_ID],
        unique=[RUNNER_KEY],
        references={RACE_KEY: ("transform_races", RACE_KEY)},
    ),
    "dim_course": TableRules(
        not_null=[
            RACE_KEY,
            "date_str",
            "course_date",
            "course_discipline",
            "course_distance",
            "source_file",
        ],
        unique=[RACE_KEY],
    ),
    "dim_participant": TableRules(
        not_null=[_HORSE_ID, "participant_nom", "source_file"], unique=[_HORSE_ID]
    ),
    "fct_course_participant": TableRules(
        not_null=[
            "course_id",
            _HORSE_ID,
            "participant_num",
            "participant_nombre_courses",
            "is_gagnant",
            "is_top_3",
        ],
        references={
            "course_id": ("dim_course", RACE_KEY),
            _HORSE_ID: ("dim_participant", _HORSE_ID),
        },
    ),
    "agg_driver": TableRules(
        not_null=["driver", *_PERFORMANCE_COLUMNS], unique=["driver"]
    ),
    "agg_entraineur": TableRules(
        not_null=["entraineur", *_PERFORMANCE_COLUMNS], unique=["entraineur"]
    ),
    "agg_hippodrome": TableRules(
        not_null=[
            "conditions_course",
            "course_discipline",
            "course_distance",
            "nb_courses",
        ]
    ),
}
