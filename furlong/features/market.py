"""Betting market features for each runner."""

from pyspark.sql import DataFrame

from furlong.functions.keys import RACE_KEY, RUNNER_KEY
from furlong.operators.groups import PreviousValue, RunningSum, GroupTotal, scan_groups
from furlong.runtime import materialize


def market_features(runners: DataFrame) -> DataFrame:
    """Compute market probability, market rank and odds drift for starters with odds above 1.

    The overround is the sum of a race's implied probabilities. Equal odds share a rank.
    """
    priced_runners = runners.filter(
        "participant_statut = 'PARTANT' AND participant_cote_directe > 1"
    )
    priced_runners = priced_runners.selectExpr(
        RUNNER_KEY,
        RACE_KEY,
        "participant_cote_directe AS odds",
        """
        if(participant_cote_reference > 1, double(odds) / double(participant_cote_reference), NULL)
        AS drift
        """,
    )
    rank_if_odds_changed = "if(odds <=> shorter_odds, NULL, place)"
    return scan_groups(
        materialize(priced_runners),
        [RACE_KEY],
        ["odds", RUNNER_KEY],
        {
            "overround": GroupTotal("sum(1 / double(odds))"),
            "place": RunningSum("1"),
            "shorter_odds": PreviousValue("odds"),
        },
        {"shared_place": PreviousValue(rank_if_odds_changed)},
    ).selectExpr(
        RUNNER_KEY,
        RACE_KEY,
        "overround",
        "1 / double(odds) / overround AS market_probability",
        f"int(coalesce({rank_if_odds_changed}, shared_place)) AS market_rank",
        "drift",
    )
