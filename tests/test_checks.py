"""Tests that data quality checks count every injected defect, with no false positives."""

import pytest

from furlong.operators.checks import (
    ChecksFailed,
    TableRules,
    enforce_contract,
    build_quality_report,
)
from furlong.operators.merging import SchemaMismatchError
from furlong.plans.run import check_layer
from furlong.sources.catalog import CHECK_RESULTS
from tests.builders import at, make_dataframe, make_raw_table, collect_sorted_rows

SCHEMA = "day INT, id STRING, parent STRING"
RULES = {
    "child": TableRules(
        not_null=["id"], unique=["id"], references={"parent": ("parents", "id")}
    ),
    "parents": TableRules(),
}
CHILD_ROWS = [
    (1, "a", "p"),
    (1, "a", "x"),
    (1, "a", "x"),
    (1, None, None),
    (2, None, "p"),
]


def report(spark, child_rows: list, by=()):
    tables = {
        "child": make_dataframe(spark, SCHEMA, child_rows),
        "parents": make_dataframe(spark, SCHEMA, [(1, "p")]),
    }
    return collect_sorted_rows(
        build_quality_report(tables, RULES, by), *by, "rule_name", "failures"
    )


def test_unique_rule_counts_values_and_other_rules_count_rows(spark):
    assert report(spark, CHILD_ROWS) == [
        ("not_null", 2),
        ("relationships", 2),
        ("unique", 1),
    ]


def test_empty_table_passes_all_rules(spark):
    assert report(spark, []) == [("not_null", 0), ("relationships", 0), ("unique", 0)]


def test_groups_are_validated_independently(spark):
    assert report(spark, CHILD_ROWS, by=["day"]) == [
        *((1, "not_null", 1), (1, "relationships", 2), (1, "unique", 1)),
        *((2, "not_null", 1), (2, "relationships", 1), (2, "unique", 0)),
    ]


def test_contract_enforces_schema_and_primary_key(spark):
    valid_df = make_dataframe(spark, SCHEMA, CHILD_ROWS[:1])
    reordered_df = valid_df.select("parent", "id", "day")
    assert (
        enforce_contract(reordered_df, valid_df.schema, "id").columns
        == valid_df.columns
    )
    with pytest.raises(SchemaMismatchError):
        enforce_contract(valid_df.drop("day"), valid_df.schema, "id")
    with pytest.raises(ChecksFailed, match="id not_null: 2.*id unique: 1"):
        enforce_contract(
            make_dataframe(spark, SCHEMA, CHILD_ROWS), valid_df.schema, "id"
        )


def test_check_layer_stores_results_and_reports_pass_or_fail(spark, warehouse):
    for document, should_pass in (({}, True), (None, False)):
        tables = {
            "raw_course": make_raw_table(spark, {"/20260415_course.json": document})
        }
        assert check_layer(warehouse, "raw", tables, at(3)).passed is should_pass
    results_df = warehouse[CHECK_RESULTS].read()
    assert results_df.count() == 12
    assert collect_sorted_rows(
        results_df.filter("failures > 0"), "layer", "column_name"
    ) == [("raw", "json_data")]
