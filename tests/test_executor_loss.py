"""Tests that job results are unchanged when shuffle output is lost, as after an executor failure."""

import pytest

from furlong.cli import discover_queries
from furlong.crosscheck import expected_sql
from furlong.operators.groups import GROUP_ROWS_SETTING
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.faults import losing_shuffle_output


@pytest.mark.parametrize(
    "name", ["rebuild_history", "trainer_spells", "driver_added_value"]
)
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, hot_export, settings, name
):
    settings({GROUP_ROWS_SETTING: 1, "spark.sql.autoBroadcastJoinThreshold": "-1"})
    with losing_shuffle_output(spark) as losses:
        actual = discover_queries()[name](spark, hot_export).toArrow()
    assert len(losses) > 1
    assert_same_rows(actual, run_duckdb_query(hot_export, expected_sql(name)))
