"""Test that the skew-aware group operators match plain Python and distribute work across tasks."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from furlong.operators.groups import (
    GROUP_ROWS_SETTING,
    PreviousValue,
    RecentValues,
    RunningSum,
    GroupTotal,
    latest,
    join_lookup,
    scan_groups,
    summarize,
)
from furlong.runtime import SPLIT_SKEW_SETTING
from tests.builders import make_dataframe, collect_sorted_rows


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_groups_matches_python_reference(spark, group_sizes):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["a", "b", None]),
            step,
            rng.choice([None] * 9 + [1, 2, 5]),
        )
        for step in range(300)
    ]
    result_df = scan_groups(
        make_dataframe(spark, "key STRING, step INT, value INT", rows),
        ["key"],
        [desc("step")],
        {
            "running": RunningSum("nvl(value, 0)"),
            "previous": PreviousValue("value"),
            "recent": RecentValues("value", 3),
            "size": GroupTotal("count(*)"),
        },
        {"rises": RunningSum("int(nvl(value > previous, false))")},
    )

    expected = []
    values_by_key = defaultdict(list)
    increase_counts = defaultdict(int)
    for key, step, value in reversed(rows):
        recent = values_by_key[key][::-1][:3]
        if value is not None:
            values_by_key[key].append(value)
            increase_counts[key] += bool(recent) and value > recent[0]
        size = sum(row[0] == key for row in rows)
        expected.append(
            (
                step,
                sum(values_by_key[key]),
                (recent or [None])[0],
                recent,
                size,
                increase_counts[key],
            )
        )
    columns = ("step", "running", "previous", "recent", "size", "rises")
    assert collect_sorted_rows(result_df, *columns) == expected[::-1]


def test_scan_groups_handles_empty_input(spark, group_sizes):
    empty_df = make_dataframe(spark, "key STRING, step INT", [])
    assert (
        collect_sorted_rows(
            scan_groups(empty_df, ["key"], ["step"], {"place": RunningSum("1")})
        )
        == []
    )


def test_scan_groups_splits_oversized_group_across_partitions(spark, settings):
    settings(
        {
            GROUP_ROWS_SETTING: 100,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    hot_key_df = scan_groups(df, ["key"], ["id"], {"place": RunningSum("1")}).filter(
        "key = -1"
    )
    assert collect_sorted_rows(hot_key_df, "place") == [
        (row_number,) for row_number in range(1, 2001)
    ]
    assert hot_key_df.select(spark_partition_id()).distinct().count() > 1


def test_join_lookup_enables_skew_join_with_aggregated_table(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id", "if(id % 10 > 0, -1, id) AS key"
    )
    counts_df = summarize(skewed_df, ["key"], size="count(*)")
    assert "skew=true" not in get_executed_plan(
        skewed_df.join(counts_df, "key", "left")
    )
    assert "skew=true" in get_executed_plan(join_lookup(skewed_df, counts_df, ["key"]))


@pytest.mark.parametrize("chosen", [None, "false"])
def test_join_lookup_forces_skew_optimization_unless_already_configured(spark, chosen):
    session = spark.newSession()
    session.conf.unset(SPLIT_SKEW_SETTING)
    if chosen:
        session.conf.set(SPLIT_SKEW_SETTING, chosen)
    join_lookup(session.range(3), session.range(2), ["id"])
    assert session.conf.get(SPLIT_SKEW_SETTING) == (chosen or "true")


def test_latest_deduplicates_by_key_and_limits_before_shuffle(spark):
    rows = [
        ("a", 1, 9),
        ("a", 2, 1),
        ("a", 2, 1),
        ("a", None, 99),
        (None, 1, 1),
        (None, 1, 2),
    ]
    versions_df = make_dataframe(spark, "key STRING, major INT, minor INT", rows)
    latest_df = latest(versions_df, ["key"], ["major", "minor"])
    assert collect_sorted_rows(latest_df) == [(None, 1, 2), ("a", 2, 1)]
    assert "row_number(), 1, Partial" in get_executed_plan(latest_df)
