"""Tests that high-volume days are parsed once, in balanced partitions and bounded batches."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, col, spark_partition_id

from furlong.operators import loading
from furlong.plans import audit, daily, ingest, morning
from furlong.plans.transform import RUNNERS, Entity
from furlong.quality.queries import duplicate_keys
from furlong.sources.catalog import FEEDS, PROGRAMMES, RUNNER_LISTS
from furlong.sources.landing import Landing
from tests.builders import (
    DAY,
    FormModel,
    programme,
    race,
    make_raw_table,
    runner,
    make_runner_list,
    collect_sorted_rows,
)

RACES = range(1, 401)


@pytest.fixture
def raw(spark) -> dict:
    """Build synthetic raw tables for one high-volume day."""
    runner_lists = {
        f"/20260415_participant_r1_c{n}.json": make_runner_list(runner(1))
        for n in RACES
    }
    return {
        PROGRAMMES: make_raw_table(
            spark, {"/20260415_course.json": programme(*map(race, RACES))}
        ),
        RUNNER_LISTS: make_raw_table(spark, runner_lists),
    }


@pytest.fixture
def largest_shares(spark, warehouse, raw, monkeypatch) -> list[int]:
    """Ingest the day and record the largest partition's row count whenever runner lists are staged."""
    for feed, df in raw.items():
        ingest.import_raw(warehouse, feed, df)
    # Adding many low-volume days makes Spark pack the high-volume day's files into few partitions.
    low_volume_files = {
        f"/2025{n // 28 + 1:02}{n % 28 + 1:02}_participant.json": {} for n in range(120)
    }
    warehouse[RUNNER_LISTS.raw].append(
        make_raw_table(spark, low_volume_files).withColumn("id", -col("id"))
    )
    original_stage = Entity.stage
    max_partition_sizes = []

    def stage_spy(entity, documents_df, *args):
        if entity is RUNNERS:
            partition_sizes = Counter(
                documents_df.select(spark_partition_id()).collect()
            )
            max_partition_sizes.append(max(partition_sizes.values(), default=0))
        return original_stage(entity, documents_df, *args)

    monkeypatch.setattr(Entity, "stage", stage_spy)
    return max_partition_sizes


def assert_balanced_partitions(spark, max_partition_sizes: list[int]) -> None:
    assert (
        0
        < max(max_partition_sizes)
        < 2.5 * len(RACES) / spark.sparkContext.defaultParallelism
    )


def test_rebuild_avoids_partition_skew(spark, warehouse, largest_shares):
    daily.bootstrap_warehouse(
        warehouse, {feed: warehouse[feed.raw].read() for feed in FEEDS}
    )
    assert collect_sorted_rows(audit.reconcile_full_refresh(warehouse)) == []
    assert_balanced_partitions(spark, largest_shares)


def test_parse_documents_limits_arrow_batch_size(spark):
    @arrow_udf("long")
    def batch_bytes(files: pa.Array) -> pa.Array:
        return pa.array([files.nbytes] * len(files), pa.int64())

    # Synthetic documents of 100 kB each.
    document_expr = (
        """binary(concat('{"n": ', id, ', "text": "', repeat('x', 100000), '"}'))"""
    )
    files_df = (
        spark.newSession()
        .range(200, numPartitions=1)
        .selectExpr(f"{document_expr} AS file_bytes")
    )
    parsed_df = loading.parse_documents(files_df).withColumn(
        "held", batch_bytes("file_bytes")
    )
    [(max_batch_bytes, intact_count)] = collect_sorted_rows(
        parsed_df, "max(held)", "count_if(json_data = string(file_bytes))"
    )
    assert max_batch_bytes < 9 * 2**20 and intact_count == 200


def test_duplicate_key_check_decodes_each_element_at_most_once(
    spark, tmp_path, raw, capsys
):
    copy_df = make_raw_table(
        spark, {"/b/20260415_participant_r1_c1.json": make_runner_list(runner(1))}
    )
    invalid_df = make_raw_table(
        spark,
        {"/b/20260415_participant_r1_c2.json": make_runner_list(runner(1, age="?"))},
    )
    raw[RUNNER_LISTS] = raw[RUNNER_LISTS].union(copy_df).union(invalid_df)
    for feed, df in raw.items():
        df.write.parquet(str(tmp_path / f"{feed.raw.name}.parquet"))
    duplicates_df = duplicate_keys(spark, str(tmp_path))
    assert collect_sorted_rows(duplicates_df, "key_value", "n_records", "n_files") == [
        ("2026-04-15_R1C1_P1", 2, 2)
    ]
    duplicates_df.explain("formatted")
    assert capsys.readouterr().out.count("variant_get(") <= len(raw)


def test_morning_pipeline_avoids_partition_skew(
    spark, tmp_path, warehouse, largest_shares
):
    landing = Landing(spark, str(tmp_path))
    assert (
        morning.run_morning_pipeline(
            landing, warehouse, DAY, FormModel(), "form"
        ).scored_rows
        == 400
    )
    assert_balanced_partitions(spark, largest_shares)


def test_catch_up_avoids_partition_skew(spark, tmp_path, warehouse, largest_shares):
    landing = Landing(spark, str(tmp_path))
    first_day = DAY.replace(year=2025, month=1, day=1)
    assert daily.catch_up(landing, warehouse, first_day, DAY, days_per_batch=500)
    assert_balanced_partitions(spark, largest_shares)


def test_audit_avoids_partition_skew(spark, warehouse, largest_shares):
    report_df = audit.audit_warehouse(warehouse).report
    assert set(
        collect_sorted_rows(
            report_df.filter("table_name = 'stage_runners'"), "rows_checked"
        )
    ) == {(400,)}
    assert_balanced_partitions(spark, largest_shares)
