"""Simulated returns from staking one unit on each race's top pick."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from furlong.operators.groups import summarize, top_n_per_group
from furlong.scoring.alignment import (
    RACE_HORSE_KEY,
    get_latest_outcomes,
    get_settled_races,
)

MAX_ODDS = 1000
MIN_BETS_FOR_INTERVAL = 30
RESAMPLES = 4000
RESAMPLING_SEED = 20130309


def get_top_pick_bets(predictions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return `won` and `profit` for each settled race's top pick with a score and valid odds."""
    top_picks = top_n_per_group(
        predictions, ["race_id"], [desc("pred_score"), "horse_id"], 1, "pred_rank"
    )
    return (
        top_picks.where("pred_score IS NOT NULL")
        .join(get_settled_races(candidates), "race_id", "left_semi")
        .join(get_latest_outcomes(candidates), RACE_HORSE_KEY)
        .where(f"cote_directe > 1 AND cote_directe <= {MAX_ODDS}")
        .selectExpr(
            "model_run",
            "prediction_date",
            "ordre_arrivee <=> 1 AS won",
            "if(won, CAST(cote_directe AS DECIMAL(6, 2)), 0) - 1 AS profit",
        )
    )


def compute_daily_returns(bets: DataFrame) -> DataFrame:
    """Compute daily profit, cumulative profit and drawdown."""
    daily_totals = summarize(
        bets,
        ["prediction_date"],
        bets="count(*)",
        wins="count_if(won)",
        profit="sum(profit)",
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = Window.orderBy("prediction_date")
    money_type = "DECIMAL(18, 2)"
    return (
        daily_totals.withColumn("running", F.sum("profit").over(cumulative_window))
        .withColumn("peak", F.max("running").over(cumulative_window))
        .selectExpr(
            "prediction_date",
            "bets",
            "wins",
            f"CAST(profit AS {money_type}) AS profit",
            f"CAST(running AS {money_type}) AS cumulative_profit",
            f"CAST(greatest(peak, 0) - running AS {money_type}) AS drawdown",
        )
    )


def bootstrap_profit_intervals(bets: DataFrame) -> DataFrame:
    """Compute each model's mean profit per bet with a 95% bootstrap confidence interval.

    Profits are whole cents below `MAX_ODDS`, so each model has fewer than 100,000 distinct values
    regardless of its bet count. Resampling the value counts is equivalent to resampling the bets.
    """

    def bootstrap_interval(counts_pdf: pd.DataFrame) -> pd.DataFrame:
        counts_pdf = counts_pdf.sort_values("cents")
        cents = counts_pdf["cents"].to_numpy()
        weights = counts_pdf["bets"].to_numpy()
        num_bets = int(weights.sum())
        low = high = None
        if num_bets >= MIN_BETS_FOR_INTERVAL:
            rng = np.random.default_rng(RESAMPLING_SEED)
            sums = [
                rng.multinomial(num_bets, weights / num_bets) @ cents
                for _ in range(RESAMPLES)
            ]
            low, high = np.quantile(sums, [0.025, 0.975], method="inverted_cdf") / (
                100 * num_bets
            )
        mean = int(weights @ cents) / (100 * num_bets)
        return pd.DataFrame(
            [(counts_pdf["model_run"].iloc[0], num_bets, mean, low, high)]
        )

    profit_cents = bets.selectExpr("model_run", "bigint(profit * 100) AS cents")
    profit_counts = summarize(profit_cents, ["model_run", "cents"], bets="count(*)")
    return profit_counts.groupBy("model_run").applyInPandas(
        bootstrap_interval,
        "model_run STRING, bets BIGINT, mean_profit DOUBLE, profit_low DOUBLE, profit_high DOUBLE",
    )
