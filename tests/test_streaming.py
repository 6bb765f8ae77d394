"""Tests for streaming jobs across restarts, with late, duplicate and malformed records."""

from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from furlong.sources.catalog import PROGRAMMES, RUNNER_LISTS
from furlong.sources.landing import DELIVERY_SCHEMA
from furlong.sources.warehouse import Table
from furlong.streaming import batches, deliveries, picks, versions
from furlong.streaming.batches import Inbox
from tests.builders import (
    DAY,
    FormModel,
    make_arrow_table,
    as_bytes,
    at,
    read_last_write_values,
    runner,
    make_runner_list,
    collect_sorted_rows,
)

RACE = "2026-04-15_R1C1"
OTHER_RACE = "2019-01-01_R1C1"
RUNNER_LIST_PATH = "/20260415_participant_r1_c1.json"


class FileSourceFixture:
    """A streaming file source that tests populate with Parquet files."""

    def __init__(self, folder, schema: str):
        folder.mkdir()
        self.inbox = Inbox(str(folder), files_per_batch=1)
        self._schema, self._numbers = schema, count()

    def drop(self, *rows) -> Inbox:
        path = f"{self.inbox.path}/{next(self._numbers)}.parquet"
        pq.write_table(make_arrow_table(self._schema, list(rows)), path)
        return self.inbox


@pytest.fixture
def crash_while_writing(monkeypatch):
    """Run a job with a merge failure injected for one table, leaving other writes in place."""

    def run(spec, start_job) -> None:
        original_merge = Table.merge

        def failing_merge(table, *args, **kwargs):
            if table.spec.name == spec.name:
                raise ConnectionError
            original_merge(table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "merge", failing_merge)
            start_job().awaitTermination()

    return run


def make_delivery_row(
    delivery_id: int, fetched_at, content, path: str = RUNNER_LIST_PATH
) -> tuple:
    return delivery_id, path, fetched_at, as_bytes(content)


def make_ride_row(
    row_id: int, hour: int, runner_num: int, driver: str, position=None, race=RACE
) -> tuple:
    return (
        row_id,
        at(hour),
        f"{race}_P{runner_num}",
        race,
        DAY,
        driver,
        "PARTANT",
        position,
    )


def test_raw_upsert_keeps_latest_valid_delivery(
    tmp_path, warehouse, crash_while_writing
):
    source = FileSourceFixture(tmp_path / "in", DELIVERY_SCHEMA)
    raw_table = warehouse[PROGRAMMES.raw]

    def start_job():
        return deliveries.start_raw_upsert(warehouse, PROGRAMMES, source.inbox)

    latest_row = make_delivery_row(2, at(9), {"v": 2, "cached": True})
    source.drop(latest_row, latest_row)
    start_job().awaitTermination()
    original_ids = collect_sorted_rows(raw_table.read(), "id")

    late_row = make_delivery_row(1, at(3), {"v": 1})
    malformed_row = make_delivery_row(3, at(10), b"cut off")
    source.drop(
        latest_row, late_row, malformed_row, make_delivery_row(4, at(11), {}, "/x.tmp")
    )
    crash_while_writing(deliveries.accepted_deliveries_spec(PROGRAMMES), start_job)
    start_job().awaitTermination()

    columns = ("json_data", "ingested_at", "updated_at", "import_count")
    assert collect_sorted_rows(raw_table.read(), *columns) == [
        ('{"v": 2}', at(3), at(9), 2)
    ]
    assert collect_sorted_rows(raw_table.read(), "id") == original_ids
    rejected_df = warehouse[PROGRAMMES.rejected_files].read()
    assert collect_sorted_rows(rejected_df, "delivery_id", "reason") == [
        (3, "not_json"),
        (4, "bad_name"),
    ]


def test_late_runner_list_does_not_overwrite_results(tmp_path, warehouse):
    source = FileSourceFixture(tmp_path / "in", DELIVERY_SCHEMA)
    result_payload = make_runner_list(
        runner(1, ordreArrivee=1), runner(2, age="N/C"), runner(None)
    )
    for row in (
        make_delivery_row(2, at(20), result_payload),
        make_delivery_row(1, at(3), make_runner_list(runner(1), runner(2))),
    ):
        deliveries.start_runner_results(warehouse, source.drop(row)).awaitTermination()
    results_df = warehouse[deliveries.RUNNER_RESULTS].read()
    assert collect_sorted_rows(results_df, "horse_id", "is_gagnant") == [
        ("H1", True),
        ("H2", False),
    ]
    rejected_df = warehouse[deliveries.REJECTED_RESULTS].read()
    assert collect_sorted_rows(rejected_df, "reason") == [
        ("incomplete_key",),
        ("misfit",),
    ]


def test_load_monitor_deduplicates_deliveries(tmp_path, warehouse, crash_while_writing):
    source = FileSourceFixture(tmp_path / "in", DELIVERY_SCHEMA)

    def start_job():
        return deliveries.start_load_monitor(warehouse, {RUNNER_LISTS: source.inbox})

    late_row = make_delivery_row(1, at(0, day=17), b"{}")
    source.drop(late_row, make_delivery_row(2, at(23, day=16, minute=59), b"[]"))
    crash_while_writing(deliveries.LOAD_MONITOR, start_job)
    source.drop(
        late_row, make_delivery_row(3, at(0, day=17, minute=14), None, "/undated.json")
    )
    start_job().awaitTermination()
    assert collect_sorted_rows(
        warehouse[deliveries.LOAD_MONITOR].read().drop("table_name")
    ) == [
        (at(23, day=16, minute=45), 1, 2, 1, 0),
        (at(0, day=17), 2, 2, 1, 1),
    ]


def test_runner_is_enriched_when_race_arrives_or_changes(tmp_path, warehouse):
    race_source = FileSourceFixture(tmp_path / "races", versions.RACE_VERSION_SCHEMA)
    runner_source = FileSourceFixture(
        tmp_path / "runners", versions.RUNNER_VERSION_SCHEMA
    )

    def run_and_collect() -> list[tuple]:
        versions.start_participation_fact(
            warehouse, race_source.inbox, runner_source.inbox
        ).awaitTermination()
        return collect_sorted_rows(
            warehouse[versions.LIVE_FACT].read(), "participant_driver", "course_statut"
        )

    runner_source.drop(
        make_ride_row(1, 3, 1, "DA"), make_ride_row(2, 3, 1, "DB", race=OTHER_RACE)
    )
    assert run_and_collect() == [("DA", None), ("DB", None)]
    race_source.drop((2, at(9), RACE, 0, "PLAT", "PROGRAMMEE"))
    assert run_and_collect() == [("DA", "PROGRAMMEE"), ("DB", None)]
    race_source.drop((3, at(20), RACE, 0, "PLAT", "TERMINEE"))
    race_source.drop((4, at(3), RACE, 0, "PLAT", "stale"))
    assert run_and_collect() == [("DA", "TERMINEE"), ("DB", None)]


def test_runner_joins_race_when_key_date_prefixes_differ(tmp_path, warehouse):
    race_source = FileSourceFixture(tmp_path / "races", versions.RACE_VERSION_SCHEMA)
    runner_source = FileSourceFixture(
        tmp_path / "runners", versions.RUNNER_VERSION_SCHEMA
    )
    events = [
        (runner_source, (1, at(3), f"{OTHER_RACE}_P1", RACE)),
        (race_source, (2, at(3), RACE)),
        (runner_source, (3, at(3), f"{OTHER_RACE}_P2", OTHER_RACE)),
    ]
    for source, row in events:
        source.drop(row)
        versions.start_participation_fact(
            warehouse, race_source.inbox, runner_source.inbox
        ).awaitTermination()
    fact_df = warehouse[versions.LIVE_FACT].read()
    assert collect_sorted_rows(fact_df, "row_id", "race_row_id") == [(1, 2), (3, None)]


def test_driver_totals_retract_superseded_ride_exactly_once(
    tmp_path, warehouse, crash_while_writing
):
    source = FileSourceFixture(tmp_path / "in", versions.RUNNER_VERSION_SCHEMA)

    def start_job():
        return versions.start_driver_totals(warehouse, source.inbox)

    def run_and_collect() -> list[tuple]:
        start_job().awaitTermination()
        return collect_sorted_rows(
            warehouse[versions.DRIVER_TOTALS].read(), "driver", "rides", "wins", "top3"
        )

    source.drop(make_ride_row(1, 9, 1, "DA", 1), make_ride_row(2, 9, 2, "DB", 2))
    assert run_and_collect() == [("DA", 1, 1, 1), ("DB", 1, 0, 1)]
    source.drop(make_ride_row(3, 20, 1, "DB", 4), make_ride_row(4, 3, 2, "stale", 1))
    crash_while_writing(versions.LIVE_RIDES, start_job)
    assert run_and_collect() == [("DB", 2, 0, 1)]


def test_race_becomes_overdue_without_receiving_an_update(tmp_path, warehouse):
    source = FileSourceFixture(tmp_path / "in", versions.RACE_VERSION_SCHEMA)

    def ingest_and_get_states(race: str, loaded_at, status: str = "PROGRAMMEE") -> dict:
        inbox = source.drop(
            (1, loaded_at, race, 0, "PLAT", status, status == "TERMINEE")
        )
        versions.start_overdue_results(warehouse, inbox).awaitTermination()
        states_df = warehouse[versions.RESULT_STATES].read()
        return dict(collect_sorted_rows(states_df, "course_id_naturel", "result_state"))

    assert ingest_and_get_states(RACE, at(3)) == {RACE: "waiting"}
    assert ingest_and_get_states(OTHER_RACE, at(3, day=16))[RACE] == "waiting"
    assert ingest_and_get_states(OTHER_RACE, at(4, day=16), "ANNULEE") == {
        RACE: "overdue",
        OTHER_RACE: "on_time",
    }
    assert (
        ingest_and_get_states(RACE, at(3, day=16, minute=1), "TERMINEE")[RACE] == "late"
    )


def test_score_update_promotes_another_horse_into_top_picks(tmp_path, warehouse):
    source = FileSourceFixture(tmp_path / "in", picks.FEATURE_SCHEMA)

    def ingest_and_get_picks(*scores: tuple) -> str:
        columns = ("row_id", "horse_id", "indice_forme")
        inbox = source.drop(*(dict(zip(columns, row), race_id=RACE) for row in scores))
        picks.start_top_picks(warehouse, inbox, FormModel()).awaitTermination()
        ranked_rows = collect_sorted_rows(
            warehouse[picks.TOP_PICKS].read(), "pred_rank", "horse_id"
        )
        return "".join(horse for _, horse in ranked_rows)

    assert (
        ingest_and_get_picks(
            (2, "A", 4.0), (3, "B", 3.0), (4, "C", 3.0), (5, "D", 1.0), (6, None, 9.0)
        )
        == "ABC"
    )
    assert ingest_and_get_picks((7, "A", 0.0), (1, "D", 9.0)) == "BCD"


def test_runner_results_resume_after_crash(tmp_path, warehouse, crash_while_writing):
    source = FileSourceFixture(tmp_path / "in", DELIVERY_SCHEMA)
    start_job = partial(deliveries.start_runner_results, warehouse, source.inbox)
    source.drop(
        make_delivery_row(1, at(3), make_runner_list(runner(1), runner(2, age="N/C")))
    )
    crash_while_writing(deliveries.RUNNER_RESULTS, start_job)
    start_job().awaitTermination()
    assert collect_sorted_rows(
        warehouse[deliveries.RUNNER_RESULTS].read(), "horse_id"
    ) == [("H1",)]
    assert collect_sorted_rows(
        warehouse[deliveries.REJECTED_RESULTS].read(), "horse_id"
    ) == [("H2",)]


def test_participation_fact_resumes_after_crash(
    tmp_path, warehouse, crash_while_writing
):
    race_inbox = FileSourceFixture(
        tmp_path / "races", versions.RACE_VERSION_SCHEMA
    ).drop((7, at(9), RACE))
    runner_source = FileSourceFixture(
        tmp_path / "runners", versions.RUNNER_VERSION_SCHEMA
    )
    runner_source.drop(make_ride_row(1, 3, 1, "DA"))
    start_job = partial(
        versions.start_participation_fact, warehouse, race_inbox, runner_source.inbox
    )
    crash_while_writing(versions.LIVE_RACES, start_job)
    start_job().awaitTermination()
    assert collect_sorted_rows(
        warehouse[versions.LIVE_FACT].read(), "row_id", "race_row_id"
    ) == [(1, 7)]
    assert collect_sorted_rows(warehouse[versions.LIVE_RACES].read(), "row_id") == [
        (7,)
    ]


def test_race_becomes_overdue_after_crash_recovery(
    tmp_path, warehouse, crash_while_writing
):
    source = FileSourceFixture(tmp_path / "in", versions.RACE_VERSION_SCHEMA)
    start_job = partial(
        versions.start_overdue_results, warehouse, source.drop((1, at(3), RACE))
    )
    start_job().awaitTermination()
    source.drop((2, at(4, day=16), OTHER_RACE))
    crash_while_writing(versions.RESULT_STATES, start_job)
    start_job().awaitTermination()
    states = collect_sorted_rows(
        warehouse[versions.RESULT_STATES].read(), "course_id_naturel", "result_state"
    )
    assert states == [(OTHER_RACE, "waiting"), (RACE, "overdue")]


def test_single_row_batch_rewrites_only_affected_bucket_after_crash(
    tmp_path, warehouse, crash_while_writing
):
    source = FileSourceFixture(tmp_path / "in", picks.FEATURE_SCHEMA)
    start_job = partial(picks.start_top_picks, warehouse, source.inbox, FormModel())
    source.drop(
        *((race_num, f"2026-04-15_R1C{race_num}", "A") for race_num in range(1, 161))
    )
    start_job().awaitTermination()
    source.drop((200, RACE, "B"))
    crash_while_writing(picks.TOP_PICKS, start_job)
    start_job().awaitTermination()
    for spec in (picks.LIVE_SCORES, picks.TOP_PICKS):
        rewritten_keys = read_last_write_values(warehouse, spec, "race_id")
        assert rewritten_keys.count(RACE) == 2 and len(rewritten_keys) < 20
        assert warehouse[spec].read().count() == 161


def test_replay_batch_size_stays_bounded_as_table_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "REPLAY_FILE_BYTES", 4000)
    rows_per_batch = []
    for row_count in (40_000, 80_000):
        spark.range(row_count, numPartitions=1).write.parquet(
            path := str(tmp_path / str(row_count))
        )
        inbox = Inbox.replaying(spark, path, "id BIGINT", arrival="id")
        files = spark.read.parquet(inbox.path).inputFiles()
        rows_per_batch.append(row_count / len(files) * inbox.files_per_batch)
    assert max(rows_per_batch) < 1100 * spark.sparkContext.defaultParallelism


@pytest.fixture
def merged(monkeypatch) -> dict:
    """Capture the last batch merged into each table, keyed by table name."""
    original_merge = Table.merge
    last_batch_by_table = {}

    def merge_spy(table, batch, *args, **kwargs):
        last_batch_by_table[table.spec.name] = batch
        original_merge(table, batch, *args, **kwargs)

    monkeypatch.setattr(Table, "merge", merge_spy)
    return last_batch_by_table


def test_overdue_check_scans_only_partitions_with_waiting_races(
    tmp_path, warehouse, merged
):
    source = FileSourceFixture(tmp_path / "in", versions.RACE_VERSION_SCHEMA)
    start_job = partial(versions.start_overdue_results, warehouse, source.inbox)
    states_table = warehouse[versions.RESULT_STATES]
    source.drop((1, at(3, day=1), OTHER_RACE), (2, at(3), RACE))
    start_job().awaitTermination()
    existing_files = set(states_table.read().inputFiles())
    waiting_race_files = set(states_table.read([DAY]).inputFiles())
    source.drop((3, at(4, day=16), OTHER_RACE, 0, "PLAT", "ANNULEE"))
    start_job().awaitTermination()
    assert (
        existing_files & set(merged[states_table.spec.name].inputFiles())
        == waiting_race_files
    )
    states = collect_sorted_rows(
        states_table.read(), "course_id_naturel", "result_state"
    )
    assert states == [(OTHER_RACE, "late"), (RACE, "overdue")]


def test_races_are_deduplicated_once_per_batch(tmp_path, warehouse, merged, capsys):
    race_source = FileSourceFixture(tmp_path / "races", versions.RACE_VERSION_SCHEMA)
    runner_source = FileSourceFixture(
        tmp_path / "runners", versions.RUNNER_VERSION_SCHEMA
    )
    race_source.drop((7, at(9), RACE), (8, at(3), RACE))
    runner_source.drop(make_ride_row(1, 3, 1, "DA"))
    versions.start_participation_fact(
        warehouse, race_source.inbox, runner_source.inbox
    ).awaitTermination()
    assert collect_sorted_rows(
        warehouse[versions.LIVE_FACT].read(), "row_id", "race_row_id"
    ) == [(1, 7)]
    for spec, expected_window_count in (
        (versions.LIVE_RACES, 0),
        (versions.LIVE_FACT, 1),
    ):
        merged[spec.name].explain()
        assert capsys.readouterr().out.count("Window [") == expected_window_count


def test_rides_are_deduplicated_once_and_unchanged_totals_are_not_rewritten(
    tmp_path, warehouse, monkeypatch
):
    original_latest, dedup_calls = batches.latest, []

    def latest_spy(df, *args):
        dedup_calls.append(df)
        return original_latest(df, *args)

    monkeypatch.setattr(batches, "latest", latest_spy)
    source = FileSourceFixture(tmp_path / "in", versions.RUNNER_VERSION_SCHEMA)
    totals_table = warehouse[versions.DRIVER_TOTALS]
    files_per_run = []
    initial_rows = [make_ride_row(1, 9, 1, "DA", 1), make_ride_row(2, 9, 2, "DB", 2)]
    reloaded_rows = [make_ride_row(3, 20, 1, "DA", 1), make_ride_row(4, 3, 1, "stale")]
    for rows in (initial_rows, reloaded_rows):
        versions.start_driver_totals(warehouse, source.drop(*rows)).awaitTermination()
        files_per_run.append(set(totals_table.read().inputFiles()))
    assert collect_sorted_rows(totals_table.read(), "driver", "rides", "wins") == [
        ("DA", 1, 1),
        ("DB", 1, 0),
    ]
    assert collect_sorted_rows(warehouse[versions.LIVE_RIDES].read(), "row_id") == [
        (2,),
        (3,),
    ]
    assert len(dedup_calls) == 2 and files_per_run[0] == files_per_run[1]
