"""Betting market reports: odds calibration, odds distribution and bet type coverage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, inline, lit, map_from_arrays

from furlong.functions import json_text
from furlong.functions.keys import RACE_KEY
from furlong.operators.groups import summarize

# Inclusive lower bound of each odds band.
ODDS_BANDS = (1, 2, 3, 5, 8, 13, 21, 50, 100)

PERCENTILES = (5, 25, 50, 75, 95, 99)

# The relative rank error of `approx_percentile` is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def odds_calibration(starts: DataFrame) -> DataFrame:
    """Compute actual and implied win rates and the payout per discipline and odds band."""
    cases = " ".join(
        f"WHEN participant_cote_directe >= {low} THEN {low}" for low in ODDS_BANDS[::-1]
    )
    return summarize(
        _filter_starts_with_odds(starts),
        ["course_discipline", expr(f"CASE {cases} END AS band_from")],
        starts="count(*)",
        wins="count_if(is_gagnant)",
        favourites="count_if(participant_est_favori)",
        win_rate="avg(int(is_gagnant))",
        implied_rate="avg(1 / odds)",
        payout_per_unit="avg(if(is_gagnant, odds, 0))",
    )


def odds_quantiles(starts: DataFrame) -> DataFrame:
    """Estimate odds percentiles for all starters and for winners, per discipline and year."""
    group_keys = ["course_discipline", "race_year", "population"]
    population_expr = (
        "explode(if(is_gagnant, array('all', 'winners'), array('all'))) AS population"
    )
    fractions = ", ".join(str(percent / 100) for percent in PERCENTILES)
    quantiles = summarize(
        _filter_starts_with_odds(starts).selectExpr(
            "course_discipline", "race_year", "odds", population_expr
        ),
        group_keys,
        starts="count(*)",
        quantiles=f"approx_percentile(odds, array({fractions}), {QUANTILE_ACCURACY})",
    )
    odds_by_percentile = explode(map_from_arrays(lit(list(PERCENTILES)), "quantiles"))
    return quantiles.select("*", odds_by_percentile.alias("percent", "odds")).select(
        *group_keys, "percent", "starts", "odds"
    )


def bet_offer_stats(races: DataFrame) -> DataFrame:
    """Compute the share of races offering each bet type and its base stake range, per year."""
    json_col = "course_paris_json"
    offer_schema = "array<struct<typePari: variant, miseBase: string, enVente: string>>"
    dated_races = races.filter("race_year IS NOT NULL")
    offers = (
        dated_races.withColumn("parsed", json_text.parse_with_envelope(json_col))
        .select(
            RACE_KEY,
            "race_year",
            inline(json_text.extract_json_value(json_col, "parsed", "", offer_schema)),
        )
        .filter("schema_of_variant(typePari) = 'STRING'")
    )
    totals = summarize(
        offers,
        ["race_year", expr("string(typePari) AS bet_type"), RACE_KEY],
        on_sale="bool_or(enVente = 'true')",
        lowest="min(try_cast(miseBase AS INT))",
        highest="max(try_cast(miseBase AS INT))",
    )
    totals = summarize(
        totals,
        ["race_year", "bet_type"],
        races="count(*)",
        races_on_sale="count_if(on_sale)",
        min_stake="min(lowest)",
        max_stake="max(highest)",
    )
    races_per_year = summarize(dated_races, ["race_year"], all_races="count(*)")
    return totals.join(races_per_year, "race_year").selectExpr(
        "race_year",
        "bet_type",
        "races",
        "races_on_sale",
        "races / all_races AS coverage",
        "min_stake",
        "max_stake",
    )


def _filter_starts_with_odds(starts: DataFrame) -> DataFrame:
    starts_with_odds = starts.filter("participant_cote_directe > 1")
    return starts_with_odds.withColumn("odds", expr("double(participant_cote_directe)"))
