"""Tests for the landing-to-marts jobs: reruns, late-arriving results, recovery and quality gates."""

from datetime import date
from functools import partial

import pytest

from furlong import cli
from furlong.operators.checks import ChecksFailed
from furlong.plans import audit, daily, gated, ingest, queries, star_schema
from furlong.plans.run import Run
from furlong.sources import catalog, manifest
from furlong.sources.catalog import FACT, PROGRAMMES, RUNNER_LISTS
from furlong.sources.landing import Landing
from tests.builders import (
    DAY,
    NOON_MILLIS,
    FormModel,
    write_landing_files,
    programme,
    race,
    make_raw_table,
    read_last_write_values,
    runner,
    make_runner_list,
    collect_sorted_rows,
)

OUTCOME_COLUMNS = (
    "left(course_id, 10)",
    "participant_id_cheval",
    "participant_ordre_arrivee",
)


def make_daily_files(day: int, *runners, **race_fields) -> dict:
    """Build the programme and runner list files for a day in April with one race."""
    start_millis = NOON_MILLIS + (day - DAY.day) * 86_400_000
    return {
        f"course/202604{day}_course.json": programme(
            race(1, heureDepart=start_millis, **race_fields)
        ),
        f"participant/202604{day}_participant_r1_c1.json": make_runner_list(*runners),
    }


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path))


def test_restatement_upserts_results_and_is_idempotent(tmp_path, landing, warehouse):
    orphan_files = {
        "participant/20260415_participant_r9_c1.json": make_runner_list(runner(9))
    }
    write_landing_files(
        tmp_path,
        make_daily_files(14, runner(1))
        | make_daily_files(15, *map(runner, (1, 2, 3)))
        | orphan_files,
    )
    daily.rebuild_history(landing, warehouse)
    other_day_files = warehouse[FACT].read([date(2026, 4, 14)]).inputFiles()

    results = runner(1, ordreArrivee=2), runner(2, idCheval="NEW", ordreArrivee=1)
    write_landing_files(tmp_path, make_daily_files(15, *results))
    for _ in range(2):
        daily.restate_previous_day(landing, warehouse, date(2026, 4, 16))
        assert collect_sorted_rows(warehouse[FACT].read(), *OUTCOME_COLUMNS) == [
            ("2026-04-14", "H1", None),
            ("2026-04-15", "H1", 2),
            ("2026-04-15", "H2", None),
            ("2026-04-15", "H3", None),
            ("2026-04-15", "NEW", 1),
        ]
        assert collect_sorted_rows(
            warehouse[catalog.REJECTED_FACT].read(), *OUTCOME_COLUMNS
        ) == [(None, "H9", None)]
    assert warehouse[FACT].read([date(2026, 4, 14)]).inputFiles() == other_day_files
    drivers_df = warehouse[catalog.DRIVER_PERFORMANCE].read()
    assert collect_sorted_rows(
        drivers_df, "driver", "nb_participations", "nb_victoires"
    ) == [("DA", 5, 1)]
    layers_df = warehouse[catalog.CHECK_RESULTS].read().select("layer").distinct()
    assert collect_sorted_rows(layers_df) == [
        ("clean",),
        ("marts",),
        ("raw",),
        ("staging",),
    ]

    audit_result = audit.audit_warehouse(warehouse)
    assert audit_result.report.count() == 88
    assert collect_sorted_rows(audit_result.report.filter("failures > 0")) == [
        ("clean", "transform_runners", "course_id_naturel", "relationships", 5, 1),
        (
            "marts",
            "fct_course_participant",
            "participant_id_cheval",
            "relationships",
            5,
            1,
        ),
    ]

    merged_df = warehouse[FACT].read()
    daily.refresh_day(landing, warehouse, DAY, full_refresh=True)
    assert collect_sorted_rows(
        audit.fact_differences(merged_df, warehouse[FACT].read()).drop("course_id")
    ) == [
        ("H2", 1, 0, "id_changed"),
        ("H3", 1, 0, "vanished"),
    ]
    assert [
        horse
        for _, horse, _ in collect_sorted_rows(
            warehouse[FACT].read([DAY]), *OUTCOME_COLUMNS
        )
    ] == ["H1", "NEW"]


def test_strict_run_skips_downstream_layers_after_failed_check(
    tmp_path, landing, warehouse
):
    write_landing_files(tmp_path, make_daily_files(15, runner(1), runner(1)))
    with pytest.raises(ChecksFailed, match="staging.*unique"):
        daily.refresh_day(landing, warehouse, DAY, strict=True)
    assert warehouse[RUNNER_LISTS.raw].exists()
    assert not warehouse[RUNNER_LISTS.clean].exists()


def test_catch_up_resumes_after_stop_and_crash(
    tmp_path, landing, warehouse, monkeypatch
):
    for day in (14, 15, 17):
        write_landing_files(tmp_path, make_daily_files(day, runner(1)))

    catch_up = partial(
        daily.catch_up, landing, warehouse, date(2026, 4, 14), date(2026, 4, 17)
    )

    def raise_connection_error(*_):
        raise ConnectionError

    assert not catch_up(
        days_per_batch=1, should_stop=lambda loaded_through: loaded_through == DAY
    )
    assert warehouse[RUNNER_LISTS.raw].read().count() == 2
    assert warehouse[FACT].read().count() == 1

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(star_schema, "update_fact", raise_connection_error)
        catch_up()
    assert catch_up()
    assert (
        collect_sorted_rows(warehouse[RUNNER_LISTS.raw].read(), "import_count")
        == [(1,)] * 3
    )
    trainer_table = warehouse[catalog.TRAINER_PERFORMANCE]
    assert collect_sorted_rows(
        trainer_table.read(), "nb_participations", "nb_jours_course"
    ) == [(3, 3)]

    assert catch_up()
    assert (warehouse[FACT].version(), trainer_table.version()) == (2, 1)


def test_gated_refresh_blocks_each_day_at_its_first_failing_layer(spark, warehouse):
    files = {
        **make_daily_files(11, runner(1), runner(2)),
        **make_daily_files(
            12, runner(1, age="N/C"), runner(2, nom=None), discipline=None
        ),
        **make_daily_files(13, runner(1), numOrdre=2),
        **make_daily_files(14, runner(1), discipline=None),
        "course/20260415_course.json": {},
        "course/copy_20260411_course.json": programme(race(1)),
    }
    raw_tables = {
        feed: make_raw_table(
            spark, {k: v for k, v in files.items() if k.startswith(feed.subject)}
        )
        for feed in (PROGRAMMES, RUNNER_LISTS)
    }
    status_df = gated.gated_refresh(warehouse, raw_tables)
    assert [(day.day, *rest) for day, *rest in collect_sorted_rows(status_df)] == [
        (11, None, 0, 2),
        (12, "staging", 2, 0),
        (13, "clean", 1, 0),
        (14, "marts", 2, 0),
        (15, None, 0, 0),
    ]
    mart_checks_df = (
        warehouse[catalog.DAILY_CHECK_RESULTS].read().filter("layer = 'marts'")
    )
    assert collect_sorted_rows(
        mart_checks_df.select("file_day").distinct(), "day(file_day)"
    ) == [(11,), (14,)]

    with pytest.raises(ChecksFailed, match="3 days"):
        gated.gated_refresh(warehouse, raw_tables, strict=True)
    assert (
        collect_sorted_rows(warehouse[FACT].read(), "course_id")
        == [("2026-04-11_R1C1",)] * 2
    )


def test_cli_runs_end_to_end_from_landing_to_predictions(tmp_path, warehouse):
    def make_runners(settled: bool) -> list[dict]:
        odds = {1: 2.0, 2: 6.0, 3: 30.0}
        return [
            runner(
                number,
                dernierRapportReference={"rapport": price},
                ordreArrivee=number if settled else None,
            )
            for number, price in odds.items()
        ]

    def run_cli(*args: str) -> int:
        return cli.main([*args, "--warehouse", warehouse.root])

    write_landing_files(
        tmp_path, make_daily_files(14, *make_runners(settled=True), statut="TERMINEE")
    )
    assert run_cli("backfill", "--landing", str(tmp_path)) == 0
    write_landing_files(
        tmp_path, make_daily_files(15, *make_runners(settled=False), conditions=None)
    )
    day_args = ("--day", "15042026")
    assert run_cli("load-day", "--landing", str(tmp_path), *day_args) == 0
    assert run_cli("transform", *day_args, "--strict") == 0
    assert run_cli("build-marts", *day_args, "--strict") == cli.EXIT_CHECKS_FAILED
    assert run_cli("build-features") == 0
    assert run_cli("predict", *day_args, "--model-run", "own") == cli.EXIT_REFUSED
    assert run_cli("train", *day_args, "--model-run", "own") == 0
    assert run_cli("predict", *day_args, "--model-run", "own") == 0

    predictions = collect_sorted_rows(
        warehouse[catalog.PREDICTIONS].read(), "-pred_score", "horse_id"
    )
    assert [horse for _, horse in predictions] == ["H1", "H2", "H3"]
    assert run_cli("predictions", *day_args, "--output", str(tmp_path / "ranked")) == 0
    ranked_df = warehouse.spark.read.parquet(str(tmp_path / "ranked"))
    assert collect_sorted_rows(ranked_df, "pred_rank", "horse_id") == [
        (1, "H1"),
        (2, "H2"),
        (3, "H3"),
    ]
    with pytest.raises(SystemExit):
        run_cli("transform", "--day", "20260415")


class WinsModel(FormModel):
    """Stub model that scores each horse by its prior win count."""

    def score(self, df):
        return df.prior_wins.cast("double")


def test_duplicate_id_across_days_fails_daily_check_and_audit(spark, warehouse):
    raw_df = make_raw_table(
        spark, {f"/202604{day}_course.json": {} for day in (14, 15)}
    )
    ingest.import_raw(warehouse, PROGRAMMES, raw_df.withColumn("id", raw_df.id * 0))
    with pytest.raises(ChecksFailed, match="id unique: 1"), Run(
        warehouse, strict=True
    ) as run:
        ingest.check_raw(run, [DAY])

    audit_result = audit.audit_warehouse(warehouse)
    assert "raw_course.id unique: 1" in audit_result.failures
    assert "agg_driver.driver unique: a table is absent" in audit_result.failures
    assert not audit_result.passed and audit_result.report.count() == 88


@pytest.mark.parametrize(
    ("query", "day", "tables"),
    [
        (
            queries.refresh_day,
            queries.TODAY,
            [RUNNER_LISTS.raw, RUNNER_LISTS.clean, FACT],
        ),
        (queries.incremental_fact_merge, queries.LAST_ARCHIVED_DAY, [FACT]),
    ],
)
def test_daily_job_writes_only_rows_for_target_day(
    spark, smallest_export, warehouse, query, day, tables
):
    query(spark, smallest_export, warehouse=warehouse)
    for spec in tables:
        assert warehouse[spec].version() == 2
        assert set(read_last_write_values(warehouse, spec, manifest.DAY)) - {0} == {
            day.toordinal()
        }
