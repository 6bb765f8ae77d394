"""Aggregate duels (pairwise comparisons of a race's finishers) without generating a row per pair.

A horse scores one point per rival beaten and half a point for a dead heat. Given each horse's
`skill`, its probability of beating a rival is `1 / (1 + exp(rival's skill - own skill))`.
"""

from pyspark.sql import DataFrame, SparkSession

from furlong.functions.keys import RACE_KEY
from furlong.operators.groups import (
    RunningSum,
    GroupTotal,
    join_lookup,
    scan_groups,
    summarize,
)

# Race fields up to this size are collected into one array. The Spark config overrides the default.
MAX_FIELD_SIZE_CONF = "spark.furlong.maxFieldSize"
DEFAULT_MAX_FIELD_SIZE = 256

# This band width and number of terms keep the series truncation error below double precision.
BAND_WIDTH = 0.25
SERIES_TERMS = 18


def get_max_field_size(spark: SparkSession) -> int:
    """Return the size above which a field is treated as large. Only a bad race key exceeds it."""
    return int(spark.conf.get(MAX_FIELD_SIZE_CONF, str(DEFAULT_MAX_FIELD_SIZE)))


def race_finishes(entries: DataFrame) -> DataFrame:
    """Deduplicate by race and horse. `finish` is the best position (>= 1) among its starts."""
    has_valid_finish = "is_start AND participant_ordre_arrivee >= 1"
    return summarize(
        entries,
        [RACE_KEY, "race_date", "horse_id"],
        finish=f"min(participant_ordre_arrivee) FILTER (WHERE {has_valid_finish})",
    )


def points_by_finish(finishes: DataFrame) -> DataFrame:
    """Compute the `points` for each race and finishing position, with the race's `field_size`."""
    finish_counts = summarize(finishes, [RACE_KEY, "finish"], tied="count(*)")
    measures = {"through": RunningSum("tied"), "field_size": GroupTotal("sum(tied)")}
    return scan_groups(finish_counts, [RACE_KEY], ["finish"], measures).selectExpr(
        RACE_KEY,
        "finish",
        "field_size",
        "field_size - through + (tied - 1) / 2 AS points",
    )


def add_expected_points(entries: DataFrame) -> DataFrame:
    """Add `expected`, the sum of each entry's win probabilities against the others in its `race`.

    Fields must not exceed the maximum field size. The sum starts at -0.5 to cancel the self-pair.
    """
    expected_expr = "aggregate(field, -0.5D, (total, rival) -> total + 1 / (1 + exp(rival - skill)))"
    with_field = entries.selectExpr(
        "*", "collect_list(skill) OVER (PARTITION BY race) AS field"
    )
    return with_field.selectExpr(*entries.columns, f"{expected_expr} AS expected")


def add_expected_points_for_large_fields(entries: DataFrame) -> DataFrame:
    """Add `expected` in time linear in field size, matching `add_expected_points` to double precision.

    Let p be the win probability against the centre of a narrow skill band, and u = exp(offset) - 1
    for a rival at that offset from the centre. The win probability against that rival is
    p * sum(((p - 1) * u) ^ k). The power sums of u therefore summarize all horses in a band, and
    can be partially aggregated across tasks.
    """
    centre_expr = f"rint(skill / {BAND_WIDTH}D) * {BAND_WIDTH}D"
    banded = entries.selectExpr(
        "race", f"{centre_expr} AS centre", "expm1(skill - centre) AS u"
    )
    power_sums = ", ".join(f"sum(pow(u, {k}))" for k in reversed(range(SERIES_TERMS)))
    bands = summarize(banded, ["race", "centre"], powers=f"array({power_sums})")
    bands_by_race = summarize(
        bands, ["race"], bands="collect_list(struct(centre, powers))"
    )
    p = "(1 / (1 + exp(band.centre - skill)))"
    series_expr = (
        f"{p} * aggregate(band.powers, 0D, (rest, power) -> power + ({p} - 1) * rest)"
    )
    return join_lookup(entries, bands_by_race, ["race"]).selectExpr(
        *entries.columns,
        f"aggregate(bands, -0.5D, (total, band) -> total + {series_expr}) AS expected",
    )
