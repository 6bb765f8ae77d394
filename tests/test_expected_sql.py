"""Tests that compare the built-in queries with their reference SQL."""

import pytest
from furlong.crosscheck import expected_sql
from furlong.plans import queries as jobs
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.side_by_side import run_queries, get_selected_query_names


@pytest.fixture(scope="module")
def results(request, spark, export):
    return run_queries(spark, export, get_selected_query_names(request))


@pytest.mark.parametrize(
    ("load", "sql"),
    [
        (jobs.daily_raw_load, "raw_after_daily_load"),
        (jobs.backfill_raw_load, "raw_after_backfill"),
    ],
)
def test_raw_load_preserves_existing_ids_and_assigns_unique_new_ids(
    spark, export, load, sql
):
    actual = load(spark, export).toArrow()
    expected = run_duckdb_query(export, expected_sql(sql))
    assert_same_rows(actual.drop_columns("id"), expected.drop_columns("id"))

    ids = {
        (row["table_name"], row["source_file"]): row["id"] for row in actual.to_pylist()
    }
    assert None not in ids.values()
    assert len({(table, row_id) for (table, _), row_id in ids.items()}) == len(ids)
    for row in expected.to_pylist():
        assert row["id"] in (None, ids[row["table_name"], row["source_file"]])


@pytest.mark.parametrize("name", ["audit_warehouse"])
def test_audit_covers_all_rules_and_entire_merged_fact_table(results, export, name):
    report = results[name].result().to_pylist()
    assert len(report) == 88 and all(row["failures"] is not None for row in report)
    row_counts = {row["table_name"]: row["rows_checked"] for row in report}
    merged_fact = run_duckdb_query(export, expected_sql("restate_previous_day"))
    assert row_counts["fct_course_participant"] == len(merged_fact)
