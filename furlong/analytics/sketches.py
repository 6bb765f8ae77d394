"""Estimate distinct horses per trainer by merging yearly sketches, without rescanning history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import hll_sketch_estimate, hll_union_agg

from furlong.operators.groups import summarize

# 2^13 HyperLogLog registers: about 4 KB per sketch and a standard error near 1%.
SKETCH_PRECISION = 13


def yearly_horse_sketches(runners: DataFrame) -> DataFrame:
    """Count runners and build a HyperLogLog `sketch` of their horse IDs per trainer and year."""
    with_year = runners.selectExpr(
        "participant_entraineur AS entraineur",
        "year(course_date) AS race_year",
        "horse_id",
    )
    return summarize(
        with_year.dropna(subset=["entraineur", "race_year"]),
        ["entraineur", "race_year"],
        runners="count(*)",
        sketch=f"hll_sketch_agg(horse_id, {SKETCH_PRECISION})",
    )


def estimate_distinct_horses(sketches: DataFrame) -> DataFrame:
    """Estimate each trainer's yearly and cumulative distinct horse counts."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("entraineur").orderBy("race_year")
    )
    return sketches.select(
        "entraineur",
        "race_year",
        "runners",
        hll_sketch_estimate("sketch").alias("horses_in_year"),
        hll_sketch_estimate(cumulative_sketch).alias("horses_to_date"),
    )
