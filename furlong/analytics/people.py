"""Driver, trainer and owner reports. Starts are pre-aggregated before any step keyed by person."""

from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from furlong.functions.keys import RACE_KEY
from furlong.operators.groups import RunningSum, join_lookup, scan_groups, summarize
from furlong.runtime import materialize, assign_row_ids

ROLES = {
    "driver": "participant_driver",
    "trainer": "participant_entraineur",
    "owner": "participant_proprietaire",
}

# Prize money columns for first to fifth place.
PRIZE_COLUMNS = [
    f"course_montant_offert_{place}"
    for place in ("1er", "2eme", "3eme", "4eme", "5eme")
]

# Pseudo-counts: shrink effects towards 0 by adding this many average starts per horse or driver.
HORSE_PRIOR_STARTS = 5
DRIVER_PRIOR_STARTS = 20
ITERATIONS_PER_CHECKPOINT = 3


def unpivot_by_role(runners: DataFrame, *columns: str) -> DataFrame:
    """Unpivot the role columns to `role_name` and non-null `person` rows, keeping `columns`."""
    stack_args = ", ".join(f"'{role}', {col_name}" for role, col_name in ROLES.items())
    people = runners.selectExpr(
        *columns, f"stack({len(ROLES)}, {stack_args}) AS (role_name, person)"
    )
    return people.filter("person IS NOT NULL")


def driver_trainer_pairs(starts: DataFrame) -> DataFrame:
    """Compare each driver-trainer pair's win rate to their win rates with other partners."""
    pair_starts = starts.selectExpr(
        "participant_driver AS driver",
        "participant_entraineur AS entraineur",
        "is_gagnant",
    )
    pair_keys = ["driver", "entraineur"]
    pairs = summarize(
        pair_starts.dropna(), pair_keys, starts="count(*)", wins="count_if(is_gagnant)"
    )
    with_totals = pairs
    for role, key in zip(("driver", "trainer"), pair_keys):
        agg_exprs = {f"{role}_starts": "sum(starts)", f"{role}_wins": "sum(wins)"}
        with_totals = join_lookup(
            with_totals, summarize(pairs, [key], **agg_exprs), [key]
        )
    return with_totals.selectExpr(
        *pairs.columns,
        "wins / starts AS win_rate",
        "starts / trainer_starts AS trainer_share",
        "try_divide(trainer_wins - wins, trainer_starts - starts) AS trainer_rate_without",
        "try_divide(driver_wins - wins, driver_starts - starts) AS driver_rate_without",
    )


def prize_money_leaders(starts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's `top_n` drivers, trainers and owners by prize money, including ties."""
    prize_cases = " ".join(
        f"WHEN {place} THEN {prize}" for place, prize in enumerate(PRIZE_COLUMNS, 1)
    )
    with_prize = starts.withColumn(
        "prize", expr(f"CASE participant_ordre_arrivee {prize_cases} END")
    )
    totals = summarize(
        unpivot_by_role(with_prize, "race_year", "prize", "is_gagnant"),
        ["race_year", "role_name", "person"],
        earnings="try_cast(try_sum(prize) AS DECIMAL(28, 2))",
        starts="count(*)",
        wins="count_if(is_gagnant)",
    )
    # The rank filter lets each task shuffle only its local top N (window group limit).
    rank = F.rank().over(
        Window.partitionBy("race_year", "role_name").orderBy(desc("earnings"))
    )
    return (
        totals.filter("earnings > 0")
        .withColumn("earnings_rank", rank)
        .filter(f"earnings_rank <= {top_n}")
        .select(
            "race_year",
            "role_name",
            "person",
            "earnings",
            "earnings_rank",
            "starts",
            "wins",
        )
    )


def trainer_losing_runs(starts: DataFrame) -> DataFrame:
    """Compute each trainer's longest and current streak of races without a winner.

    Uses gaps and islands: losses with the same cumulative win count belong to the same streak.
    """
    races = summarize(
        starts.filter("participant_entraineur IS NOT NULL"),
        [col("participant_entraineur").alias("entraineur"), "start_time", RACE_KEY],
        won="bool_or(is_gagnant)",
    )
    with_cumulative_wins = scan_groups(
        materialize(races),
        ["entraineur"],
        ["start_time", RACE_KEY],
        {"wins": RunningSum("int(won)")},
    )
    streaks = summarize(
        with_cumulative_wins,
        ["entraineur", "wins"],
        races="count(*)",
        lost="count_if(NOT won)",
        opener=f"min_by({RACE_KEY}, struct(start_time, {RACE_KEY})) FILTER (WHERE NOT won)",
    )
    return summarize(
        streaks,
        ["entraineur"],
        races="sum(races)",
        races_won="max(wins)",
        longest_run="max(lost)",
        longest_run_from="min_by(opener, struct(-lost, wins))",
        current_run="max_by(lost, wins)",
    )


def driver_added_value(starts: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each driver's effect on top-3 finishes, controlling for horse quality.

    Fits horse and driver effects by alternating least squares, on one numeric row per pair.
    """
    pair_totals = summarize(
        starts.filter("participant_driver IS NOT NULL"),
        ["participant_driver", "horse_id"],
        starts="count(*)",
        top3="count_if(is_top_3)",
    )
    pair_totals = materialize(pair_totals)
    driver_totals = summarize(
        pair_totals, ["participant_driver"], starts="sum(starts)", top3="sum(top3)"
    )
    indexed_drivers = assign_row_ids(driver_totals, "driver")
    indexed_pairs = materialize(
        pair_totals.join(
            indexed_drivers.select("participant_driver", "driver"), "participant_driver"
        )
        .join(
            assign_row_ids(pair_totals.select("horse_id").distinct(), "horse"),
            "horse_id",
        )
        .select("driver", "horse", "starts", "top3")
    )
    global_mean = indexed_drivers.selectExpr(
        "coalesce(sum(top3) / sum(starts), 0)"
    ).first()[0]

    def fit_effects(key: str, other_effects: DataFrame, prior_starts: int) -> DataFrame:
        joined = join_lookup(
            indexed_pairs, other_effects, other_effects.columns[:1], "inner"
        )
        residual_expr = f"sum(top3 - starts * ({global_mean!r}D + effect))"
        return summarize(
            joined, [key], effect=f"{residual_expr} / (sum(starts) + {prior_starts})"
        )

    driver_effects = indexed_drivers.selectExpr("driver", "0D AS effect")
    for batch in batched(range(iterations), ITERATIONS_PER_CHECKPOINT):
        for _ in batch:
            horse_effects = fit_effects("horse", driver_effects, HORSE_PRIOR_STARTS)
            driver_effects = fit_effects("driver", horse_effects, DRIVER_PRIOR_STARTS)
        driver_effects = materialize(driver_effects)
    return indexed_drivers.join(driver_effects, "driver").selectExpr(
        "participant_driver AS driver",
        "starts",
        "top3 / starts AS top3_rate",
        "effect AS added_value",
    )
