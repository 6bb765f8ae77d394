"""Table definitions for the batch warehouse, grouped by layer.

Merged tables are partitioned by the file date embedded in their key, not by the race date: a race
delayed past midnight changes its date but must stay in the same partition.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from furlong.functions.dates import Days, utc_date
from furlong.functions.keys import RACE_KEY, RUNNER_KEY, file_day, key_day
from furlong.sources.warehouse import TableSpec, Warehouse


def day_partitioned_spec(name: str, *key_cols: str) -> TableSpec:
    """Build the spec for a table whose first key column is a race or runner key.

    A race and its runners are assigned to the same bucket.
    """
    return TableSpec(
        name,
        key_cols,
        partial(key_day, key_cols[0]),
        f"substring_index({key_cols[0]}, '_P', 1)",
    )


def file_keyed_spec(name: str, subject: str, *extra_key_cols: str) -> TableSpec:
    """Build the spec for a table whose first key column is the source file path."""
    return TableSpec(
        name,
        ("source_file", *extra_key_cols),
        partial(file_day, subject),
        "source_file",
    )


def run_log_spec(name: str) -> TableSpec:
    """Build the spec for an append-only log table partitioned by run date."""
    return TableSpec(name, day=partial(utc_date, "run_at"), is_log=True)


@dataclass(frozen=True)
class Feed:
    """A source document type and its raw, clean and quarantine tables.

    `subject` is both its landing directory name and the token after the date in its file names.
    """

    subject: str
    delivery_log: str
    raw: TableSpec
    rejected_files: TableSpec
    clean: TableSpec
    rejected_rows: TableSpec


PROGRAMMES = Feed(
    subject="course",
    delivery_log="programme_files",
    raw=file_keyed_spec("raw_course", "course"),
    rejected_files=file_keyed_spec("quarantine_course_files", "course", "delivery_id"),
    clean=day_partitioned_spec("clean_course", RACE_KEY),
    rejected_rows=day_partitioned_spec("quarantine_course", RACE_KEY),
)
RUNNER_LISTS = Feed(
    subject="participant",
    delivery_log="runner_files",
    raw=file_keyed_spec("raw_participant", "participant"),
    rejected_files=file_keyed_spec(
        "quarantine_participant_files", "participant", "delivery_id"
    ),
    clean=day_partitioned_spec("clean_participant", RUNNER_KEY),
    rejected_rows=day_partitioned_spec("quarantine_participant", RUNNER_KEY),
)
FEEDS = (PROGRAMMES, RUNNER_LISTS)

RACE_DIMENSION = TableSpec("dim_course")
HORSE_DIMENSION = TableSpec("dim_participant")
FACT = day_partitioned_spec(
    "fct_course_participant", "course_id", "participant_id_cheval"
)
REJECTED_FACT = day_partitioned_spec("quarantine_fact", RUNNER_KEY)
DRIVER_PERFORMANCE = TableSpec("agg_driver")
TRAINER_PERFORMANCE = TableSpec("agg_entraineur")
RACE_PROFILES = TableSpec("agg_hippodrome")
MARTS = (
    RACE_DIMENSION,
    HORSE_DIMENSION,
    FACT,
    DRIVER_PERFORMANCE,
    TRAINER_PERFORMANCE,
    RACE_PROFILES,
)

FEATURE_STORE = day_partitioned_spec("feature_store", RUNNER_KEY)
PREDICTIONS = day_partitioned_spec("dim_prediction", "race_id", "horse_id")
REJECTED_PREDICTIONS = day_partitioned_spec(
    "quarantine_prediction", "race_id", "horse_id"
)
TRAINED_MODELS = TableSpec("trained_models", ("model_run",))
MODEL_METRICS = TableSpec("model_metrics", ("model_run", "metric"))
SCORE_CALIBRATION = TableSpec("score_calibration", ("model_run",))

LOAD_LOG = run_log_spec("load_log")
CHECK_RESULTS = run_log_spec("check_results")
DAILY_CHECK_RESULTS = run_log_spec("daily_check_results")
AUDIT_RESULTS = run_log_spec("audit_results")
FACT_DIFFERENCES = run_log_spec("fact_differences")
GATE_DECISIONS = run_log_spec("gate_decisions")
REJECTED_DELIVERIES = TableSpec("quarantine_deliveries")
TYPE_VIOLATIONS = TableSpec("type_violations")
HORSE_SKETCHES = TableSpec("trainer_horse_sketches")


def race_days(warehouse: Warehouse, races: DataFrame) -> Days:
    """Return the file dates of clean races, as a cheap estimate of a downstream table's dates."""
    return warehouse[PROGRAMMES.clean].slice_of(races).days
