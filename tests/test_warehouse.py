"""Tests that table writes are atomic and merges touch only the affected day partitions."""

import re
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from furlong.operators.merging import SchemaMismatchError
from furlong.runtime import (
    concurrently,
    materialize,
    get_checkpoint_dir,
    temporary_rows,
)
from furlong.sources.catalog import day_partitioned_spec
from furlong.sources.files import Folder
from tests.builders import make_dataframe, read_last_write_values, collect_sorted_rows

SPEC = day_partitioned_spec("results", "race", "horse")
SCHEMA = "race STRING, horse STRING, place INT"
FIRST = "2026-04-15_R1C1"
SECOND = "2026-04-16_R1C1"
EXISTING_ROWS = [(None, "A", 0), (FIRST, "A", 1), (FIRST, "B", 2), (SECOND, "A", 3)]


@pytest.fixture
def table(spark, warehouse):
    partitioned_table = warehouse[SPEC]
    partitioned_table.full_refresh(make_dataframe(spark, SCHEMA, EXISTING_ROWS))
    return partitioned_table


def test_merge_upserts_by_key_and_preserves_unmatched_rows(spark, warehouse):
    table = warehouse[SPEC]
    table.merge(make_dataframe(spark, SCHEMA, EXISTING_ROWS))
    table.merge(
        make_dataframe(
            spark, SCHEMA, [(FIRST, "A", 7), (FIRST, "A", 8), (None, "A", 9)]
        )
    )
    first_day_rows = [(FIRST, "A", 7), (FIRST, "A", 8), (FIRST, "B", 2)]
    assert collect_sorted_rows(table.read([date(2026, 4, 15)])) == first_day_rows
    assert collect_sorted_rows(table.read([None])) == [(None, "A", 0), (None, "A", 9)]

    table.replace_days(make_dataframe(spark, SCHEMA, []), [date(2026, 4, 15), None])
    assert collect_sorted_rows(table.read()) == [(SECOND, "A", 3)]


def test_merge_does_not_read_or_rewrite_unaffected_partitions(spark, table):
    original_files = set(table.read().inputFiles())
    affected_files = set(table.read([date(2026, 4, 15)]).inputFiles())

    def combine(existing_df, batch_df):
        assert set(existing_df.inputFiles()) == affected_files
        return batch_df

    table.merge(make_dataframe(spark, SCHEMA, [(FIRST, "A", 7)]), combine=combine)
    assert len(affected_files) == 1
    assert original_files - set(table.read().inputFiles()) == affected_files


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.full_refresh(make_dataframe(spark, SCHEMA, []))
    assert collect_sorted_rows(snapshot_df) == EXISTING_ROWS
    assert collect_sorted_rows(table.read()) == []


def test_failed_write_leaves_data_and_progress_markers_unchanged(table):
    failing_df = table.read().selectExpr(
        "race", "horse", "if(place = 3, raise_error('lost'), 1) place"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.full_refresh(failing_df, marks={"job": 1})
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS
    assert table.mark("job") is None


def test_merging_empty_batch_is_noop(spark, table):
    table.merge(make_dataframe(spark, SCHEMA, []))
    assert table.version() == 1


@pytest.mark.parametrize(
    "schema",
    [
        "race STRING, horse STRING",
        f"{SCHEMA}, more INT",
        SCHEMA.replace("INT", "BIGINT"),
    ],
)
def test_rejects_batch_with_schema_mismatch(spark, table, schema):
    batch_df = make_dataframe(spark, schema, [{"race": FIRST, "horse": "A"}])
    for write in (table.merge, table.append):
        with pytest.raises(SchemaMismatchError):
            write(batch_df)
    assert table.version() == 1


def test_rejects_batch_with_rows_outside_declared_partitions(spark, warehouse):
    table = warehouse[SPEC]
    table.full_refresh(make_dataframe(spark, SCHEMA, EXISTING_ROWS))
    for write in (table.merge, table.replace_days):
        with pytest.raises(ValueError, match="outside its stated days"):
            write(
                make_dataframe(spark, SCHEMA, [(SECOND, "A", 7)]), [date(2026, 4, 15)]
            )
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS


def test_merge_rewrites_only_affected_buckets_within_partition(spark, warehouse):
    table = warehouse[SPEC]
    race_keys = [
        f"2026-04-{day}_R1C{race_num}" for day in (15, 16) for race_num in range(1, 49)
    ]
    table.full_refresh(
        make_dataframe(spark, SCHEMA, [(key, "A", 0) for key in [None, *race_keys]])
    )
    for place in (1, 2):
        table.merge(
            make_dataframe(spark, SCHEMA, [(FIRST, "A", place), (None, "A", place)])
        )
        written_keys = read_last_write_values(warehouse, SPEC, "race")
        assert written_keys.count(None) == 1
        assert {FIRST} <= set(written_keys) - {None} <= set(race_keys[:48]) and len(
            written_keys
        ) < 10
    null_key_rows = [(None, "A", place) for place in (0, 1, 2)]
    assert collect_sorted_rows(table.read()) == null_key_rows + [
        (key, "A", 2 * (key == FIRST)) for key in sorted(race_keys)
    ]


def test_single_day_read_prunes_file_listing_and_pushes_down_partition_filter(
    spark, warehouse, capsys
):
    warehouse[SPEC].full_refresh(
        make_dataframe(spark, SCHEMA, [*EXISTING_ROWS, ("2026-05-01_R1C1", "A", 4)])
    )
    day_df = warehouse[SPEC].read([date(2026, 4, 16)])
    day_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*\(_day#\d+ = ", capsys.readouterr().out)
    assert len(day_df.inputFiles()) == 1
    assert collect_sorted_rows(day_df) == [(SECOND, "A", 3)]


def history(start_date: date, days: int, races: int) -> list[tuple]:
    keys = (
        f"{start_date + timedelta(offset)}_R1C{n + 1}"
        for offset in range(days)
        for n in range(races)
    )
    return [(None, "A", 0), *sorted((key, "A", 0) for key in keys)]


def test_long_history_writes_one_file_per_month_except_latest_month(spark, warehouse):
    table = warehouse[SPEC]
    rows = history(date(2024, 1, 1), days=184, races=3)
    table.full_refresh(make_dataframe(spark, SCHEMA, rows))
    monthly_file_count = 6
    daily_file_count = 2
    undated_file_count = 1
    assert (
        len(table.read().inputFiles())
        == monthly_file_count + daily_file_count + undated_file_count
    )
    assert collect_sorted_rows(table.read()) == rows
    assert collect_sorted_rows(table.read([None])) == rows[:1]
    for day in (
        date(2024, 1, 1),
        date(2024, 2, 29),
        date(2024, 6, 30),
        date(2024, 7, 1),
    ):
        assert (
            collect_sorted_rows(table.read([day])) == history(day, days=1, races=3)[1:]
        )
        assert len(table.read([day]).inputFiles()) == 1


def test_merges_split_month_partition_into_days_then_buckets(spark, warehouse):
    table = warehouse[SPEC]
    rows = history(date(2024, 1, 1), days=184, races=20)
    table.full_refresh(make_dataframe(spark, SCHEMA, rows))
    updated_key = "2024-02-29_R1C1"
    rewritten_row_counts = []
    for place in (1, 2, 3):
        table.merge(make_dataframe(spark, SCHEMA, [(updated_key, "A", place)]))
        rewritten_row_counts.append(
            len(read_last_write_values(warehouse, SPEC, "race"))
        )
        assert collect_sorted_rows(table.read()) == [
            (key, "A", place * (key == updated_key)) for key, *_ in rows
        ]
    assert rewritten_row_counts[:2] == [29 * 20, 20] and rewritten_row_counts[2] < 10


def test_replace_days_preserves_rest_of_month_and_rejects_undeclared_days(
    spark, warehouse
):
    table = warehouse[SPEC]
    rows = history(date(2024, 1, 1), days=184, races=1)
    table.full_refresh(make_dataframe(spark, SCHEMA, rows))
    with pytest.raises(ValueError, match="outside its stated days"):
        table.replace_days(make_dataframe(spark, SCHEMA, rows[2:3]), [date(2024, 1, 1)])
    assert collect_sorted_rows(table.read()) == rows

    month_starts = [date(2024, month, 1) for month in range(1, 8)]
    table.replace_days(make_dataframe(spark, SCHEMA, []), month_starts)
    assert collect_sorted_rows(table.read()) == [
        row for row in rows if "-01_" not in str(row[0])
    ]


@pytest.mark.parametrize("year", [2020, 2030])
def test_incorrect_expected_days_cause_no_data_loss(spark, warehouse, year):
    incorrect_days = [date(year, 1, 1) + timedelta(offset) for offset in range(200)]
    warehouse[SPEC].full_refresh(
        make_dataframe(spark, SCHEMA, EXISTING_ROWS), expected_days=incorrect_days
    )
    warehouse[SPEC].merge(make_dataframe(spark, SCHEMA, [(SECOND, "A", 7)]))
    assert collect_sorted_rows(warehouse[SPEC].read()) == [
        *EXISTING_ROWS[:3],
        (SECOND, "A", 7),
    ]


def test_current_data_files_match_table_rows_and_columns(spark, warehouse):
    table = warehouse[SPEC]
    table.full_refresh(make_dataframe(spark, SCHEMA, EXISTING_ROWS))
    table.merge(make_dataframe(spark, SCHEMA, [(SECOND, "A", 7)]))
    files = table.read().inputFiles()
    assert collect_sorted_rows(spark.read.schema(SCHEMA).parquet(*files)) == [
        *EXISTING_ROWS[:3],
        (SECOND, "A", 7),
    ]
    assert all(pq.read_schema(file).names == table.read().columns for file in files)


def test_rejects_legacy_table_layout(spark, warehouse):
    folder = Folder(spark, f"{warehouse.root}/{SPEC.name}")
    folder.publish_text(f"_versions/{1:010}.json", '{"version": 1, "files": []}')
    with pytest.raises(ValueError, match="older layout"):
        warehouse[SPEC].read()


def test_finds_latest_version_for_any_commit_count(spark, warehouse):
    folder = Folder(spark, f"{warehouse.root}/{SPEC.name}")
    for version in range(10):
        assert warehouse[SPEC].version() == version
        folder.publish_text(f"_versions/{version + 1:010}.json", "")


def test_write_conflict_fails_without_overwriting_concurrent_commit(spark, table):
    def combine_with_concurrent_append(existing_df, batch_df):
        table.append(make_dataframe(spark, SCHEMA, [(SECOND, "Z", 4)]))
        return batch_df

    with pytest.raises(FileExistsError):
        table.merge(
            make_dataframe(spark, SCHEMA, [(FIRST, "A", 7)]),
            combine=combine_with_concurrent_append,
        )
    assert collect_sorted_rows(table.read()) == [*EXISTING_ROWS, (SECOND, "Z", 4)]


def test_reading_missing_table_raises_without_default_schema(warehouse):
    assert collect_sorted_rows(warehouse[SPEC].read(default_schema=SCHEMA)) == []
    with pytest.raises(FileNotFoundError):
        warehouse[SPEC].read()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in path for path in files
    )


def test_job_cleans_up_only_its_own_intermediate_data(spark):
    outer_df = materialize(spark.range(3))
    with temporary_rows(spark):
        [scoped_df] = concurrently(spark, lambda: materialize(spark.range(3)))
        path = scoped_df.inputFiles()[0]
        assert Folder(spark, path).exists()
    assert not Folder(spark, path).exists()
    assert outer_df.count() == 3


def test_only_replaced_partitions_are_listed_as_unused(spark, table):
    assert table.unused_folders() == []
    [replaced_file] = table.read([date(2026, 4, 15)]).inputFiles()
    table.merge(make_dataframe(spark, SCHEMA, [(FIRST, "A", 7)]))
    [unused_folder] = table.unused_folders()
    assert unused_folder in replaced_file


def test_tables_can_be_queried_in_sql(spark, warehouse, table):
    warehouse.create_views([SPEC])
    assert collect_sorted_rows(spark.sql("SELECT * FROM results")) == EXISTING_ROWS
