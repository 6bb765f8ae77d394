"""Calibrate each model's scores to win probabilities with exact isotonic regression.

Adjacent scores that are pooled within a score range are also pooled in the global solution. Narrow
ranges are therefore pooled first, in parallel, and only the resulting pools feed the wider ranges.
Scores have five decimal places, which bounds the group size in the first pass. Pools have distinct
win rates, which keeps groups small in later passes.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from furlong.operators.groups import (
    PreviousValue,
    GroupTotal,
    join_lookup,
    scan_groups,
    summarize,
)
from furlong.runtime import materialize
from furlong.scoring.alignment import (
    RACE_HORSE_KEY,
    get_latest_outcomes,
    get_settled_races,
)

# Score range width for each successive pooling pass, before the final pass over each whole model.
RANGE_WIDTHS = (1, 512)

POOL_SCHEMA = """
    model_run STRING, from_score DECIMAL(10, 5), to_score DECIMAL(10, 5),
    runners BIGINT, wins BIGINT
"""


def aggregate_outcomes_by_score(
    predictions: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count `runners` and `wins` in settled races per model and distinct score."""
    labelled = predictions.where("pred_score IS NOT NULL").join(
        get_latest_outcomes(candidates), RACE_HORSE_KEY
    )
    outcomes = summarize(
        join_lookup(labelled, get_settled_races(candidates), ["race_id"], "left_semi"),
        ["model_run", "pred_score"],
        runners="count(*)",
        wins="count_if(ordre_arrivee = 1)",
    )
    return materialize(outcomes)


def fit_calibration(outcomes: DataFrame) -> DataFrame:
    """Fit a step function mapping each `from_score` to `to_score` range to a `win_probability`."""

    def pool_adjacent_violators(pools: pd.DataFrame) -> pd.DataFrame:
        merged = []
        for model_run, low, high, runners, wins in pools.sort_values(
            "from_score"
        ).values.tolist():
            while merged and merged[-1][4] * runners >= wins * merged[-1][3]:
                _, low, _, previous_runners, previous_wins = merged.pop()
                runners = runners + previous_runners
                wins = wins + previous_wins
            merged.append((model_run, low, high, runners, wins))
        return pd.DataFrame(merged)

    pools = outcomes.selectExpr(
        "model_run",
        "pred_score AS from_score",
        "pred_score AS to_score",
        "runners",
        "wins",
    )
    for width in RANGE_WIDTHS:
        ranges = pools.groupBy("model_run", expr(f"floor(from_score / {width})"))
        pools = ranges.applyInPandas(pool_adjacent_violators, POOL_SCHEMA)
    steps = pools.groupBy("model_run").applyInPandas(
        pool_adjacent_violators, POOL_SCHEMA
    )
    return steps.selectExpr(
        "model_run", "from_score", "to_score", "wins / runners AS win_probability"
    )


def apply_calibration(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Add `win_probability` to distinct scores, using the nearest step at or below each score.

    Scores below the first step get the lowest probability.
    """
    thresholds = steps.selectExpr(
        "model_run", "from_score AS pred_score", "win_probability AS step"
    )
    measures = {"reached": PreviousValue("step"), "lowest": GroupTotal("min(step)")}
    forward_filled = scan_groups(
        scores.unionByName(thresholds, allowMissingColumns=True),
        ["model_run"],
        ["pred_score", asc_nulls_last("step")],
        measures,
    )
    return forward_filled.where("step IS NULL").selectExpr(
        *scores.columns,
        "if(pred_score IS NULL, NULL, nvl(reached, lowest)) AS win_probability",
    )
