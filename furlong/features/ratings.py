"""Ratings from pairwise race results: all-time strength and quarterly Elo.

Both iterate the same step: join each horse's skill to its `seats` (one row per race it finished),
then aggregate its actual and expected points. Horses and races are assigned numeric ids first, to
keep long string ids out of the repeated shuffles.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lead, lit

from furlong.features import duels
from furlong.functions.keys import RACE_KEY
from furlong.operators.groups import join_lookup, summarize
from furlong.runtime import (
    PARQUET_OPTIONS,
    concurrently,
    materialize,
    assign_row_ids,
    scratch_path,
)

STRENGTH_ITERATIONS = 15
INITIAL_ELO = 1500
ELO_K_FACTOR = 32
ELO_PER_SKILL = 400 / math.log(10)

# To limit skew, a horse with more rows than this is salted across several buckets (`lanes`).
SEATS_PER_LANE = 100_000
STEPS_PER_CHECKPOINT = 3

_SKILL_STATE_SCHEMA = """
    horse BIGINT, lanes BIGINT, quarter STRING, next_quarter STRING, races BIGINT,
    skill_before DOUBLE, skill DOUBLE
"""


def strength_ratings(
    starts: DataFrame, iterations: int = STRENGTH_ITERATIONS
) -> DataFrame:
    """Fit Bradley-Terry strengths by minorization-maximization (Hunter, 2004).

    Each horse is also credited with one win and one loss against a horse of strength 1, which keeps
    the strengths of unbeaten and winless horses finite. Skill is the logarithm of strength.
    """
    inputs = _Seating.of(starts)
    updated_skill = (
        "skill + ln((points + 1) / (expected + 2 / (1 + exp(-skill)))) AS skill"
    )
    state = inputs.horses.selectExpr("horse", "lanes", "0D AS skill")
    for steps in batched(range(iterations), STEPS_PER_CHECKPOINT):
        for _ in steps:
            scored = _score_races(state, inputs.seats, any(inputs.crowded.values()))
            state = scored.selectExpr("horse", "lanes", updated_skill)
        state = materialize(state)
    totals = summarize(
        inputs.seats, ["horse"], duels="sum(rivals)", points="sum(points)"
    )
    rated = inputs.horses.join(totals, "horse").join(
        state.select("horse", "skill"), "horse"
    )
    return rated.selectExpr("horse_id", "duels", "points", "exp(skill) AS strength")


def rating_history(starts: DataFrame) -> DataFrame:
    """Compute each horse's Elo rating before and after every quarter in which it raced.

    All races in a quarter use the ratings from its start, so each quarter is one parallel step.
    A step reads only that quarter's partition and tags each new rating with the next quarter in
    which the horse races, so inactive horses add no work.
    """
    spark = starts.sparkSession
    inputs = _Seating.of(starts)
    entries_path = scratch_path(spark, "seats")
    skills_path = scratch_path(spark, "skills")
    active_quarters = summarize(inputs.seats, ["horse", "quarter"], races="count(*)")
    horse_window = Window.partitionBy("horse").orderBy("quarter")
    active_quarters = active_quarters.withColumn(
        "next_quarter", lead("quarter").over(horse_window)
    )
    entries = join_lookup(inputs.seats, active_quarters, ["horse", "quarter"])
    entries.hint("rebalance", "quarter").write.partitionBy("quarter").parquet(
        entries_path
    )

    def append_skills(skills: DataFrame) -> DataFrame:
        """Append to the skill history and reload it. Sorting lets each step skip other quarters."""
        writer = skills.sortWithinPartitions("next_quarter").write.options(
            **PARQUET_OPTIONS
        )
        writer.mode("append").parquet(skills_path)
        return spark.read.schema(_SKILL_STATE_SCHEMA).parquet(skills_path)

    debuts = summarize(inputs.seats, ["horse"], next_quarter="min(quarter)")
    debuts = debuts.join(inputs.horses.select("horse", "lanes"), "horse")
    skills = append_skills(debuts.selectExpr("*", "0D AS skill"))
    updated_skill = expr(
        f"skill + {ELO_K_FACTOR / ELO_PER_SKILL!r}D * (points - expected)"
    )
    for quarter, has_large_field in sorted(inputs.crowded.items()):
        state = skills.filter(col("next_quarter") == quarter).select(
            "horse", "lanes", "skill"
        )
        quarter_entries = spark.read.schema(entries.schema).parquet(
            f"{entries_path}/quarter={quarter}"
        )
        scored = _score_races(
            state, quarter_entries, has_large_field, "rivals", ["next_quarter", "races"]
        )
        updates = {
            "quarter": lit(quarter),
            "skill_before": col("skill"),
            "skill": updated_skill,
        }
        skills = append_skills(scored.withColumns(updates).drop("points", "expected"))

    return (
        skills.filter("quarter IS NOT NULL")
        .join(inputs.horses, "horse")
        .selectExpr(
            "horse_id",
            "date(quarter) AS quarter_start",
            "races",
            f"{INITIAL_ELO} + {ELO_PER_SKILL!r}D * skill_before AS rating_before",
            f"{INITIAL_ELO} + {ELO_PER_SKILL!r}D * skill AS rating_after",
        )
    )


@dataclass(frozen=True)
class _Seating:
    """Rating inputs: horses with numeric ids, race entries and a large-field flag per quarter."""

    horses: DataFrame
    seats: DataFrame
    crowded: dict[str, bool]

    @classmethod
    def of(cls, starts: DataFrame) -> "_Seating":
        """Build the inputs, with one entry per finisher of each race with two or more finishers."""
        spark = starts.sparkSession
        finishes = materialize(
            duels.race_finishes(starts)
            .filter("finish IS NOT NULL")
            .withColumn("quarter", expr("string(trunc(race_date, 'quarter'))"))
        )
        salt_counts = summarize(
            finishes, ["horse_id"], lanes=f"ceil(count(*) / {SEATS_PER_LANE})"
        )
        horses, races, points = concurrently(
            spark,
            lambda: assign_row_ids(salt_counts, "horse"),
            lambda: assign_row_ids(finishes.select(RACE_KEY).distinct(), "race"),
            lambda: duels.points_by_finish(finishes).filter("field_size > 1"),
        )
        entries = (
            join_lookup(finishes, points, [RACE_KEY, "finish"], "inner")
            .join(races, RACE_KEY)
            .join(horses, "horse_id")
            .selectExpr(
                "horse",
                "pmod(xxhash64(race), lanes) AS lane",
                "race",
                "quarter",
                "points",
                "field_size - 1 AS rivals",
                f"field_size > {duels.get_max_field_size(spark)} AS is_crowded",
            )
        )
        entries = materialize(entries.sortWithinPartitions("is_crowded"))
        large_field_flags = summarize(
            entries, ["quarter"], is_crowded="bool_or(is_crowded)"
        )
        return cls(horses, entries, dict(large_field_flags.collect()))


def _score_races(
    state: DataFrame,
    entries: DataFrame,
    has_large_field: bool,
    divisor: str = "1",
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each entered horse's state with its total `points` and `expected` points.

    Each race's contribution is divided by `divisor`. The state is carried through the aggregation
    instead of being joined back afterwards, so it is read once and the query plan grows linearly
    with the number of steps. Large fields are processed separately.
    """
    if has_large_field:
        state = materialize(state)
    salted_state = state.selectExpr("*", "explode(sequence(0, lanes - 1)) AS lane")
    scored = duels.add_expected_points(
        entries.filter("NOT is_crowded").join(salted_state, ["horse", "lane"])
    )
    if has_large_field:
        large_fields = materialize(
            entries.filter("is_crowded").join(salted_state, ["horse", "lane"])
        )
        scored = scored.unionByName(
            duels.add_expected_points_for_large_fields(large_fields)
        )
    return summarize(
        scored,
        ["horse", "lanes", *passthrough_cols],
        skill="max(skill)",
        points=f"sum(points / {divisor})",
        expected=f"sum(expected / {divisor})",
    )
