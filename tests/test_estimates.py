"""Tests for results with no SQL equivalent: estimates vs. exact values, and fits vs. brute force."""

import math
import random
from bisect import bisect_left, bisect_right
from decimal import Decimal
from itertools import accumulate

import pytest

from furlong.analytics import queries as analytics
from furlong.analytics import sketches
from furlong.crosscheck import expected_sql
from furlong.scoring import calibration, returns
from furlong.scoring import queries as scoring
from tests.builders import make_dataframe, collect_sorted_rows
from tests.comparison import assert_same_rows, run_duckdb_query

OUTCOMES_SCHEMA = (
    "model_run STRING, pred_score DECIMAL(10, 5), runners BIGINT, wins BIGINT"
)


def test_approx_distinct_horses_is_close_to_exact_counts(spark, export):
    exact = run_duckdb_query(export, expected_sql("exact_distinct_horses")).to_pylist()
    exact = sorted(tuple(row.values()) for row in exact)
    estimated = collect_sorted_rows(analytics.approx_distinct_horses(spark, export))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for actual, expected in zip(estimated, exact):
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_yearly_sketches_stay_small_and_deduplicate_horses_across_years(spark):
    runners_df = spark.range(200_000).selectExpr(
        "'T' AS participant_entraineur",
        "make_date(2024 + id DIV 100000, 1, 1) AS course_date",
        "string(id % 150000) AS horse_id",
    )
    sketches_df = sketches.yearly_horse_sketches(runners_df)
    assert max(collect_sorted_rows(sketches_df, "length(sketch)")) < (10_000,)
    first_year, second_year = collect_sorted_rows(
        sketches.estimate_distinct_horses(sketches_df)
    )
    assert first_year[2:] + second_year[2:] == pytest.approx(
        [100_000] * 5 + [150_000], rel=0.05
    )


def test_approx_odds_quantiles_are_observed_values_within_rank_tolerance(spark, export):
    groups = run_duckdb_query(export, expected_sql("sorted_odds")).to_pylist()
    groups = {tuple(row.values())[:3]: row["all_odds"] for row in groups}
    actual = collect_sorted_rows(analytics.approx_odds_quantiles(spark, export))
    assert len(actual) == 6 * len(groups)
    for *group_key, percentile, starts, odds in actual:
        sorted_odds = groups[tuple(group_key)]
        assert starts == len(sorted_odds) and odds in sorted_odds
        assert (
            bisect_right(sorted_odds, odds) >= (percentile / 100 - 0.005) * starts - 1
        )
        assert bisect_left(sorted_odds, odds) <= (percentile / 100 + 0.005) * starts + 1


def test_profit_interval_matches_exact_bootstrap_distribution(spark):
    bets = (
        [("many", Decimal(4))] * 40
        + [("many", Decimal(-1))] * 160
        + [("few", Decimal(2))] * 29
    )
    bets = make_dataframe(spark, "model_run STRING, profit DECIMAL(18, 2)", bets)
    small_sample, large_sample = collect_sorted_rows(
        returns.bootstrap_profit_intervals(bets)
    )
    assert small_sample == ("few", 29, 2.0, None, None)
    assert large_sample[:3] == ("many", 200, 0.0)

    cdf = list(
        accumulate(math.comb(200, k) * 0.2**k * 0.8 ** (200 - k) for k in range(201))
    )

    def exact_quantile(probability: float) -> float:
        return (5 * bisect_left(cdf, probability) - 200) / 200

    assert exact_quantile(0.01) <= large_sample[3] <= exact_quantile(0.05)
    assert exact_quantile(0.95) <= large_sample[4] <= exact_quantile(0.99)
    assert collect_sorted_rows(
        returns.bootstrap_profit_intervals(bets.repartition(5))
    ) == [small_sample, large_sample]


def test_calibration_matches_isotonic_regression_min_max_formula(spark, group_sizes):
    rng, points = random.Random(5), []
    scores = [rng.choice([1, 900]) * rng.uniform(-2, 2) for _ in range(70)]
    for rank, score in enumerate(sorted({Decimal(f"{score:.5f}") for score in scores})):
        num_runners = rng.randint(1, 6)
        points.append(
            ("m", score, num_runners, rng.binomialvariate(num_runners, rank / 90))
        )
    outcomes_df = make_dataframe(
        spark, OUTCOMES_SCHEMA, [*points, ("other", Decimal(0), 4, 1)]
    )
    calibration_steps = calibration.fit_calibration(outcomes_df)

    def pooled_win_rate(first: int, last: int) -> float:
        pool = points[first : last + 1]
        return sum(point[3] for point in pool) / sum(point[2] for point in pool)

    expected = [
        max(
            min(pooled_win_rate(first, last) for last in range(i, len(points)))
            for first in range(i + 1)
        )
        for i in range(len(points))
    ]
    actual = collect_sorted_rows(
        calibration.apply_calibration(outcomes_df, calibration_steps)
    )
    assert [row[-1] for row in actual] == pytest.approx([*expected, 0.25])


def test_calibration_covers_all_stored_scores_and_preserves_total_wins(spark, export):
    actual = scoring.calibrate_scores(spark, export).toArrow()
    expected = run_duckdb_query(export, expected_sql("outcomes_by_score"))
    assert_same_rows(actual.drop_columns("win_probability"), expected)
    residuals = [
        row["runners"] * row["win_probability"] - row["wins"]
        for row in actual.to_pylist()
    ]
    assert sum(residuals) == pytest.approx(0, abs=1e-8)
