"""Test query results under skew, where one race, horse or person accounts for a third of the data.

Thresholds are lowered so small tables exercise the code for oversized groups and large race fields.
"""

from datetime import date

import pytest

from furlong.crosscheck import expected_sql
from furlong.features import head_to_head, queries, ratings
from furlong.features.duels import MAX_FIELD_SIZE_CONF
from furlong.operators.groups import GROUP_ROWS_SETTING
from furlong.runtime import materialize
from tests.builders import make_dataframe, collect_sorted_rows
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.side_by_side import run_queries, get_selected_query_names


@pytest.fixture(scope="module")
def results(request, spark, hot_export):
    session = spark.newSession()
    conf_overrides = {
        GROUP_ROWS_SETTING: 1,
        MAX_FIELD_SIZE_CONF: 20,
        "spark.sql.shuffle.partitions": 16,
    }
    for setting, value in conf_overrides.items():
        session.conf.set(setting, value)
    with pytest.MonkeyPatch.context() as patcher:
        patcher.setattr(ratings, "SEATS_PER_LANE", 4)
        patcher.setattr(head_to_head, "LISTED_RACES", 8)
        return run_queries(session, hot_export, get_selected_query_names(request))


@pytest.mark.parametrize(
    "name",
    [
        "career_counter_audit",
        "delivery_change_detection",
        "head_to_head_features",
        "horse_rating_history",
        "horse_strength_ratings",
        "market_features",
        "runner_change_feed",
        "speed_figures",
        "trainer_losing_runs",
        "trainer_spells",
    ],
)
def test_query_with_split_groups_matches_reference_sql(results, hot_export, name):
    actual = results[name].result()
    assert len(actual)
    assert_same_rows(actual, run_duckdb_query(hot_export, expected_sql(name)))


def test_head_to_head_matches_sql_when_half_of_races_exceed_max_field_size(
    spark, smallest_export, settings
):
    settings({MAX_FIELD_SIZE_CONF: 10})
    actual = queries.head_to_head_features(spark, smallest_export).toArrow()
    assert_same_rows(
        actual, run_duckdb_query(smallest_export, expected_sql("head_to_head_features"))
    )


def test_large_races_with_same_horses_do_not_materialize_pairs(spark, monkeypatch):
    num_horses, materialized_counts = 3000, []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(head_to_head, "materialize", materialize_and_count)
    schema = """
        course_id_naturel STRING, race_date DATE, horse_id STRING, participant_ordre_arrivee INT,
        is_start BOOLEAN
    """
    rows = [
        (f"R{day}", date(2026, 4, day), f"H{horse:04}", horse + 1, True)
        for day in (1, 2)
        for horse in range(num_horses)
    ]
    result_df = head_to_head.head_to_head_features(make_dataframe(spark, schema, rows))
    num_rivals = num_horses - 1
    assert collect_sorted_rows(result_df)[num_horses:] == [
        ("R2", f"H{horse:04}", num_rivals, num_rivals, num_rivals - horse, horse)
        for horse in range(num_horses)
    ]
    assert max(materialized_counts) <= len(rows)
