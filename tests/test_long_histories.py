"""Test that jobs over months of history avoid writing one small file per bucket per day."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, udf

from furlong.features import queries as features
from furlong.functions.keys import RACE_KEY, RUNNER_KEY
from furlong.plans import incremental, star_schema
from furlong.plans import queries as jobs
from furlong.quality import queries as quality
from furlong.sources import catalog
from furlong.sources.archive import Archive
from furlong.streaming import queries as streams
from furlong.streaming import versions
from tests.builders import collect_sorted_rows
from tests.tiny_export import MAY, write_tiny_export

DAYS, LAST_DAY = 450, date(2025, 12, 1)


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory) -> str:
    """Write synthetic archives with one single-runner race per day, each loaded on its race date."""
    seed_dir = tmp_path_factory.mktemp("tiny")
    history_dir = tmp_path_factory.mktemp("history")
    write_tiny_export(seed_dir)
    archive = Archive(spark, str(seed_dir))
    date_expr = f"date_sub(DATE '{LAST_DAY}', int(age))"
    column_overrides = {
        "row_id": f"{DAYS} - age",
        "loaded_at": f"timestamp_seconds(unix_date({date_expr}) * 86400L)",
        "course_heure_depart": f"unix_date({date_expr}) * 86400000L",
        "course_date": date_expr,
        "date_str": f"date_format({date_expr}, 'yyyyMMdd')",
        RACE_KEY: f"concat({date_expr}, '_R1C1')",
        RUNNER_KEY: f"concat({date_expr}, '_R1C1_P1')",
    }
    templates = {
        "race_archive": archive.races().filter(f"{RACE_KEY} = '{MAY}'"),
        "runner_archive": archive.runners().filter(f"{RUNNER_KEY} = '{MAY}_P1'"),
    }
    for name, template_df in templates.items():
        replicated_df = spark.range(DAYS).toDF("age").crossJoin(template_df)
        columns = [
            expr(column_overrides.get(column, column)).alias(column)
            for column in template_df.columns
        ]
        replicated_df.select(columns).write.parquet(
            str(history_dir / f"{name}.parquet")
        )
    return str(history_dir)


def assert_few_files(warehouse, spec) -> None:
    """Assert that the table has one row per day and far fewer Parquet files across all writes."""
    assert warehouse[spec].read().count() == DAYS
    assert len(list(Path(warehouse.root, spec.name).rglob("*.parquet"))) < DAYS / 4


def test_incremental_marts_initial_load_writes_few_files(spark, history, warehouse):
    aggregates_df = jobs.incremental_aggregates(spark, history, warehouse=warehouse)
    drivers_df = aggregates_df.filter("mart = 'agg_driver'")
    assert collect_sorted_rows(drivers_df, "nb_participations", "nb_jours_course") == [
        (DAYS, DAYS)
    ]
    assert_few_files(warehouse, incremental.CURRENT_RUNNERS)


def test_result_states_replay_writes_few_files(spark, history, warehouse):
    streams.stream_overdue_results(spark, history, warehouse=warehouse)
    assert_few_files(warehouse, versions.RESULT_STATES)


def test_live_fact_replay_writes_few_files(spark, history, warehouse):
    fact_df = streams.stream_participation_fact(spark, history, warehouse=warehouse)
    assert collect_sorted_rows(fact_df, "runner_row_id", "race_row_id") == [
        (n, n) for n in range(1, DAYS + 1)
    ]
    assert_few_files(warehouse, versions.LIVE_FACT)
    assert_few_files(warehouse, versions.LIVE_RACES)


def test_rides_replay_writes_few_files(spark, history, warehouse):
    totals_df = streams.stream_driver_totals(spark, history, warehouse=warehouse)
    assert collect_sorted_rows(totals_df, "race_year", "rides") == [
        (2024, 115),
        (2025, 335),
    ]
    assert_few_files(warehouse, versions.LIVE_RIDES)


def test_mart_quality_report_uses_fact_table_with_few_files(spark, history, warehouse):
    report_df = quality.mart_quality_report(spark, history, warehouse=warehouse)
    assert collect_sorted_rows(
        report_df.filter("rule_name = 'relationships'"), "failures"
    ) == [(0,), (0,)]
    assert_few_files(warehouse, catalog.FACT)


def test_mart_rebuild_writes_few_fact_files(spark, history, warehouse):
    totals_df = jobs.build_marts(spark, history, warehouse=warehouse)
    assert (
        collect_sorted_rows(totals_df.dropna(subset="participations"), "participations")
        == [(DAYS,)] * 4
    )
    assert_few_files(warehouse, catalog.FACT)


def test_mart_rebuild_computes_each_clean_row_once(spark, history, warehouse):
    call_count = spark.sparkContext.accumulator(0)

    @udf("string", useArrow=False)
    def count_calls(key):
        call_count.add(1)
        return key

    archive = Archive(spark, history)
    races_df = archive.clean_races(LAST_DAY).withColumn(RACE_KEY, count_calls(RACE_KEY))
    horse_id_col = "participant_id_cheval"
    runners_df = archive.clean_runners(LAST_DAY).withColumn(
        horse_id_col, count_calls(horse_id_col)
    )
    written_marts = star_schema.build_marts_from(
        warehouse, star_schema.CleanRows(races_df, runners_df)
    )
    assert [df.count() for df in written_marts.values()] == [1] * 6
    assert call_count.value == 2


def test_incremental_fact_merge_writes_few_files(spark, history, warehouse):
    jobs.incremental_fact_merge(spark, history, LAST_DAY, warehouse=warehouse)
    assert warehouse[catalog.FACT].version() == 2
    assert_few_files(warehouse, catalog.FACT)
