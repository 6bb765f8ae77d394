"""Test physical plan properties that only matter at scale."""

import re
from datetime import date

import pytest

from furlong.analytics import queries as analytics
from furlong.identity import queries as identity
from furlong.operators import cleaning, staging
from furlong.plans import ingest
from furlong.runtime import BROADCAST_BYTES_SETTING
from furlong.sources.archive import Archive
from furlong.sources.catalog import RUNNER_LISTS
from furlong.sources.dataset import read_table
from furlong.sources.landing import Landing
from furlong.sources.warehouse import Table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("table", "stage", "clean"),
    [
        ("raw_course", staging.stage_races, cleaning.clean_races),
        ("raw_participant", staging.stage_runners, cleaning.clean_runners),
    ],
)
def test_documents_are_cleaned_in_the_jvm_without_a_shuffle(
    spark, export, plan_of, table, stage, clean
):
    plan = plan_of(clean(stage(read_table(spark, export, table))))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_replace(json_data") == plan.count("parseJson(") == 1


def test_report_prunes_unused_archive_columns(spark, export, plan_of):
    schemas = re.findall(
        "ReadSchema: (.*)", plan_of(analytics.odds_calibration(spark, export))
    )
    assert sorted(schema.count(":") for schema in schemas) == [6, 8]


def test_current_runners_require_a_single_shuffle(spark, export, plan_of):
    plan = plan_of(identity.resolve_horse_id(spark, export))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_single_day_log_and_archive_reads_push_down_range_filters(
    spark, export, plan_of
):
    files_df = Landing(spark, export).scan_day_files(RUNNER_LISTS, [date(2026, 3, 29)])
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(delivery_id,", plan_of(files_df)
    )
    runners_df = Archive(spark, export).runners(date(2025, 12, 31))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(\w+,2025-12-31_", plan_of(runners_df)
    )


def test_backfill_shuffles_documents_once_with_broadcast_disabled(
    spark, export, warehouse, settings, plan_of, monkeypatch
):
    settings({BROADCAST_BYTES_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
    plans = {}
    monkeypatch.setattr(ingest, "FEEDS", [RUNNER_LISTS])
    monkeypatch.setattr(
        Table, "append", lambda table, df, **_: plans.update({table.spec: plan_of(df)})
    )
    ingest.backfill_history(Landing(spark, export), warehouse)
    shuffle_inputs = re.findall(r"\(\d+\) Exchange\nInput.*", plans[RUNNER_LISTS.raw])
    assert (
        sum(
            "file_bytes" in columns or "json_data" in columns
            for columns in shuffle_inputs
        )
        == 1
    )
