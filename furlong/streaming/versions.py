"""Streaming jobs for race and runner versions, where later versions supersede earlier ones."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from furlong.functions.dates import race_date, millis_to_timestamp
from furlong.functions.keys import RACE_KEY, RUNNER_KEY
from furlong.operators.cleaning import add_outcome_flags
from furlong.operators.groups import join_lookup, summarize
from furlong.runtime import concurrently, materialize
from furlong.sources.archive import VERSION_ORDER
from furlong.sources.catalog import day_partitioned_spec
from furlong.sources.links import slices_to_rematch
from furlong.sources.manifest import Slice
from furlong.sources.warehouse import Table, TableSpec, Warehouse
from furlong.streaming.batches import Inbox, keep_latest, start_job

RACE_VERSION_SCHEMA = f"""
    row_id BIGINT, loaded_at TIMESTAMP, {RACE_KEY} STRING, course_heure_depart BIGINT,
    course_discipline STRING, course_statut STRING, course_is_arrivee_definitive BOOLEAN
"""
RUNNER_VERSION_SCHEMA = f"""
    row_id BIGINT, loaded_at TIMESTAMP, {RUNNER_KEY} STRING, {RACE_KEY} STRING, course_date DATE,
    participant_driver STRING, participant_statut STRING, participant_ordre_arrivee INT
"""

LIVE_RACES = day_partitioned_spec("live_races", RACE_KEY)
LIVE_FACT = day_partitioned_spec("live_participations", RUNNER_KEY)
PARTICIPATION_LINKS = TableSpec("live_participation_links")
LIVE_RIDES = day_partitioned_spec("live_rides", RUNNER_KEY)
DRIVER_TOTALS = TableSpec(
    "live_driver_totals",
    ("driver", "race_year"),
    partial(expr, "make_date(race_year, 1, 1)"),
    bucket_by="driver",
)
RESULT_STATES = day_partitioned_spec("live_result_states", RACE_KEY)

RIDE_COUNTS = {
    "rides": "true",
    "non_starters": "participant_statut <=> 'NON_PARTANT'",
    "wins": "is_gagnant",
    "top3": "is_top_3",
}
IS_DECIDED = "course_is_arrivee_definitive OR course_statut = 'ANNULEE'"
DEADLINE_MICROS = 24 * 3600 * 10**6


def start_participation_fact(
    warehouse: Warehouse, races: Inbox, runners: Inbox, interval: str | None = None
) -> StreamingQuery:
    """Maintain the join of the latest runner and race versions, regardless of arrival order."""
    race_table = warehouse[LIVE_RACES]
    fact = warehouse[LIVE_FACT]
    race_stream = races.stream(warehouse.spark, RACE_VERSION_SCHEMA).select(
        RACE_KEY,
        *VERSION_ORDER,
        race_date(millis_to_timestamp("course_heure_depart")).alias("course_date"),
        "course_discipline",
        "course_statut",
    )
    runner_stream = runners.stream(warehouse.spark, RUNNER_VERSION_SCHEMA).select(
        RUNNER_KEY,
        RACE_KEY,
        *VERSION_ORDER,
        "participant_driver",
        "participant_ordre_arrivee",
    )

    def apply_batch(batch: DataFrame, _: int) -> None:
        race_slice, runner_slice = slices_to_rematch(
            warehouse[PARTICIPATION_LINKS], batch
        )

        def get_latest(
            table: Table, scope: Slice, condition: str, columns: list[str]
        ) -> DataFrame:
            existing = table.read(scope, default_schema=batch.schema).select(columns)
            updates = batch.filter(condition).select(columns)
            return keep_latest(table.spec.key, VERSION_ORDER)(existing, updates)

        race_df = get_latest(
            race_table, race_slice, f"{RUNNER_KEY} IS NULL", race_stream.columns
        )
        runner_df = get_latest(
            fact, runner_slice, f"{RUNNER_KEY} IS NOT NULL", runner_stream.columns
        )
        # Materialize so both writes reuse these rows and the join is planned on their actual size.
        race_df = materialize(race_df)
        race_dim = race_df.selectExpr(
            RACE_KEY,
            "row_id AS race_row_id",
            f"{RACE_KEY} AS course_id",
            "course_date",
            "course_discipline",
            "course_statut",
        )
        concurrently(
            warehouse.spark,
            partial(race_table.replace_days, race_df, race_slice),
            partial(
                fact.replace_days,
                join_lookup(runner_df, race_dim, [RACE_KEY]),
                runner_slice,
            ),
        )

    stream = runner_stream.unionByName(race_stream, allowMissingColumns=True)
    return start_job(warehouse, LIVE_FACT.name, stream, apply_batch, interval)


def start_driver_totals(
    warehouse: Warehouse, runners: Inbox, interval: str | None = None
) -> StreamingQuery:
    """Maintain each driver's yearly totals, retracting the counts of superseded versions.

    Applying a delta is not idempotent, so the totals record the ID of the last applied batch and
    are committed before the rides from which the delta was computed.
    """
    rides = warehouse[LIVE_RIDES]
    totals = warehouse[DRIVER_TOTALS]
    merge_latest = keep_latest([RUNNER_KEY], VERSION_ORDER)

    def apply_delta(existing: DataFrame, delta: DataFrame) -> DataFrame:
        sums = {name: f"sum({name})" for name in RIDE_COUNTS}
        return summarize(existing.unionByName(delta), DRIVER_TOTALS.key, **sums).filter(
            "rides > 0"
        )

    def compute_delta(before: DataFrame, after: DataFrame) -> DataFrame:
        """Return the net change in totals. Unchanged rides cancel out, which avoids a join."""
        signed = after.selectExpr("*", "1 AS sign")
        signed = signed.unionByName(before.selectExpr("*", "-1 AS sign"))
        sums = {name: f"sum(if({name}, sign, 0))" for name in RIDE_COUNTS}
        delta = summarize(
            signed.filter("driver IS NOT NULL"), DRIVER_TOTALS.key, **sums
        )
        return delta.filter(" OR ".join(f"{name} <> 0" for name in RIDE_COUNTS))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch_slice = rides.slice_of(batch)
        before = rides.read(batch_slice, default_schema=batch.schema)
        after = materialize(merge_latest(before, batch))
        if totals.mark("batch") != batch_id:
            delta = materialize(compute_delta(before, after))
            totals.merge(delta, combine=apply_delta, marks={"batch": batch_id})
        rides.replace_days(after, batch_slice)

    stream = add_outcome_flags(
        runners.stream(warehouse.spark, RUNNER_VERSION_SCHEMA)
    ).selectExpr(
        RUNNER_KEY,
        *VERSION_ORDER,
        "participant_driver AS driver",
        "year(course_date) AS race_year",
        *(f"{condition} AS {name}" for name, condition in RIDE_COUNTS.items()),
    )
    return start_job(warehouse, DRIVER_TOTALS.name, stream, apply_batch, interval)


def start_overdue_results(
    warehouse: Warehouse, races: Inbox, interval: str | None = None
) -> StreamingQuery:
    """Track whether each race gets a result or cancellation within 24 hours of its first load.

    Stream time is the maximum load time across the stream, so a race can become overdue without
    receiving an update. Only days with a load in the last 24 hours can have waiting races, so the
    table records those days with their last load time, and each batch scans them for expired races.
    """
    states = warehouse[RESULT_STATES]
    deadline = f"unix_micros(first_seen_at) + {DEADLINE_MICROS}"

    def update_states(
        existing: DataFrame, batch: DataFrame, stream_time: int
    ) -> DataFrame:
        return summarize(
            existing.unionByName(batch),
            [RACE_KEY],
            first_seen_at="min(first_seen_at)",
            result_at="min(result_at)",
        ).selectExpr(
            "*",
            f"""
            CASE
                WHEN unix_micros(result_at) <= {deadline} THEN 'on_time'
                WHEN result_at IS NOT NULL THEN 'late'
                WHEN {stream_time} > {deadline} THEN 'overdue'
                ELSE 'waiting'
            END AS result_state
            """,
        )

    def apply_batch(batch: DataFrame, _: int) -> None:
        last_loads = states.mark("open_days") or {}
        open_days = [date.fromisoformat(key) if key else None for key in last_loads]
        batch_loads = summarize(
            batch, [RESULT_STATES.day()], at="max(unix_micros(first_seen_at))"
        )
        for day, ts in batch_loads.collect():
            key = day.isoformat() if day else ""
            last_loads[key] = max(ts, last_loads.get(key, ts))
        stream_time = max(last_loads.values(), default=0)
        recent = {
            key: ts
            for key, ts in last_loads.items()
            if stream_time - ts <= DEADLINE_MICROS
        }
        open_races = states.read(open_days, default_schema=batch.schema)
        expired = open_races.filter(
            f"result_state = 'waiting' AND {stream_time} > {deadline}"
        )
        merge_fn = partial(update_states, stream_time=stream_time)
        states.merge(
            batch.unionByName(expired), combine=merge_fn, marks={"open_days": recent}
        )

    stream = races.stream(warehouse.spark, RACE_VERSION_SCHEMA).selectExpr(
        RACE_KEY,
        "loaded_at AS first_seen_at",
        f"if({IS_DECIDED}, loaded_at, NULL) AS result_at",
        "'waiting' AS result_state",
    )
    return start_job(warehouse, RESULT_STATES.name, stream, apply_batch, interval)
