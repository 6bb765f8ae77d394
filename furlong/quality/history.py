"""Audits of historical data: change tracking across reloads and consistency checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format, expr

from furlong.functions import json_text
from furlong.functions.keys import RACE_KEY, RUNNER_KEY
from furlong.operators.groups import PreviousValue, join_lookup, scan_groups, summarize
from furlong.runtime import materialize
from furlong.sources.archive import CAREER_ORDER, VERSION_ORDER

TRACKED_COLUMNS = (
    "participant_ordre_arrivee",
    "participant_statut",
    "participant_driver",
    "participant_id_cheval",
)
CAREER_COUNTERS = (
    "participant_nombre_courses",
    "participant_nombre_victoires",
    "participant_nombre_places",
    "participant_gains_carriere",
)


def runner_change_feed(versions: DataFrame) -> DataFrame:
    """Return one row for each tracked column changed by each reload of a runner.

    No deduplication is needed: duplicate versions sort next to each other and produce no changes.
    """
    with_previous = scan_groups(
        versions.select(RUNNER_KEY, *VERSION_ORDER, *TRACKED_COLUMNS),
        [RUNNER_KEY],
        VERSION_ORDER,
        {"before": PreviousValue(f"struct({', '.join(TRACKED_COLUMNS)})")},
    )
    stack_args = ", ".join(
        f"'{name}', string(before.{name}), string({name})" for name in TRACKED_COLUMNS
    )
    return (
        with_previous.filter("before IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(TRACKED_COLUMNS)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            "row_id", "column_name", RUNNER_KEY, "loaded_at", "old_value", "new_value"
        )
    )


def find_orphan_runners(runners: DataFrame, races: DataFrame) -> DataFrame:
    """Return runners with no matching race, flagging whether their meeting exists."""
    meeting_key = ["date_str", "reunion_num"]
    meetings = races.selectExpr(
        "date_str", "reunion_num_officiel AS reunion_num", "true AS known"
    )
    orphans = join_lookup(runners, races.select(RACE_KEY), [RACE_KEY], "left_anti")
    orphans = orphans.withColumn("date_str", date_format("course_date", "yyyyMMdd"))
    return join_lookup(orphans, meetings.dropna().distinct(), meeting_key).selectExpr(
        RUNNER_KEY,
        RACE_KEY,
        "course_date",
        "source_file",
        "known IS NOT NULL AS meeting_known",
    )


def reconcile_races(races: DataFrame, runners: DataFrame) -> DataFrame:
    """Reconcile each race's declared runner count and official finish order with its runners."""
    races = materialize(_with_finish_order(races))
    finishers_expr = (
        "transform(finish, tied -> transform(tied, (number, at) -> struct(number, at)))"
    )
    finishers = races.selectExpr(
        RACE_KEY, f"posexplode(flatten({finishers_expr})) AS (earlier, mention)"
    )
    official_positions = summarize(
        finishers.withColumn("number", col("mention.number")),
        [RACE_KEY, "number"],
        official="1 + min(earlier - mention.at)",
    )
    runner_positions = runners.selectExpr(
        RACE_KEY,
        "string(participant_num) AS number",
        "if(participant_ordre_arrivee >= 1, participant_ordre_arrivee, NULL) AS position",
    )
    runner_positions = summarize(
        runner_positions, runner_positions.columns, runners="count(*)"
    )
    race_counts = summarize(
        runner_positions.join(official_positions, [RACE_KEY, "number"], "full"),
        [RACE_KEY],
        found="sum(runners)",
        mismatches="sum(runners) FILTER (WHERE position IS DISTINCT FROM official)",
        unknown="count_if(runners IS NULL)",
    )
    return races.join(race_counts, RACE_KEY, "left").selectExpr(
        RACE_KEY,
        "declared",
        "coalesce(found, 0) AS runners_found",
        "declared - coalesce(found, 0) AS field_gap",
        "if(finish IS NULL, NULL, coalesce(mismatches, 0)) AS position_mismatches",
        "if(finish IS NULL, NULL, coalesce(unknown, 0)) AS unknown_finishers",
    )


def _with_finish_order(races: DataFrame) -> DataFrame:
    """Parse the finish order into `finish`: saddlecloth numbers as strings, grouped by position.

    `finish` is null unless the list is non-empty and contains only integers.
    """
    json_column = "course_ordre_arrivee_json"
    return (
        races.withColumn("parsed", json_text.parse_with_envelope(json_column))
        .withColumn(
            "finish",
            json_text.extract_json_value(
                json_column, "parsed", "", "array<array<variant>>"
            ),
        )
        .withColumn(
            "finish",
            expr("transform(finish, tied -> transform(tied, n -> to_json(n)))"),
        )
        .selectExpr(
            RACE_KEY,
            "course_nb_declares_partants AS declared",
            """
            if(
                size(finish) > 0 AND forall(flatten(finish), number -> number RLIKE '^-?[0-9]+$'),
                finish,
                NULL
            ) AS finish
            """,
        )
    )


def career_counter_audit(starts: DataFrame) -> DataFrame:
    """Return the starts where a horse's career counter is below its previous non-null value."""
    counters = materialize(starts.select("horse_id", *CAREER_ORDER, *CAREER_COUNTERS))
    previous_values = {
        f"last_{name}": PreviousValue(
            f"if({name} IS NULL, NULL, struct(bigint({name}) AS value, {RUNNER_KEY} AS runner))"
        )
        for name in CAREER_COUNTERS
    }
    stack_args = ", ".join(
        f"'{name}', bigint({name}), last_{name}" for name in CAREER_COUNTERS
    )
    return (
        scan_groups(counters, ["horse_id"], CAREER_ORDER, previous_values)
        .selectExpr(
            "*",
            f"stack({len(CAREER_COUNTERS)}, {stack_args}) AS (counter_name, counter_value, before)",
        )
        .filter("counter_value < before.value")
        .selectExpr(
            RUNNER_KEY,
            "counter_name",
            "horse_id",
            "counter_value",
            "before.value AS previous_value",
            "before.runner AS previous_runner_key",
        )
    )
