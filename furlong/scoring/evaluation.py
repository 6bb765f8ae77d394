"""Model evaluation: prediction coverage, accuracy, model comparison and feature drift."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, expr, lit, posexplode

from furlong.operators.groups import RunningSum, GroupTotal, scan_groups, summarize
from furlong.runtime import materialize
from furlong.scoring.alignment import (
    RACE_HORSE_KEY,
    FeatureList,
    get_latest_outcomes,
    get_settled_races,
)
from furlong.scoring.models import Model
from furlong.scoring.ranking import rank_predictions, rank_scores

# NDCG gains for finishing first, second and third.
GAINS = (7, 3, 1)

# Drift is measured over the baseline's deciles, plus one bin for missing values.
VALUE_BINS = 10
MISSING_BIN = VALUE_BINS
PRIOR_ROWS_PER_BIN = 0.5


def summarize_predictions(predictions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count stored predictions and unscored candidates per race date."""
    prediction_counts = summarize(
        predictions.withColumnRenamed("prediction_date", "course_date"),
        ["course_date"],
        predictions="count(*)",
        races="count(DISTINCT race_id)",
        missing_scores="count_if(pred_score IS NULL)",
    )
    candidate_keys = (
        candidates.select("course_date", *RACE_HORSE_KEY).dropna().distinct()
    )
    candidate_counts = summarize(
        candidate_keys.join(
            predictions.selectExpr(*RACE_HORSE_KEY, "true AS is_stored"),
            RACE_HORSE_KEY,
            "left",
        ),
        ["course_date"],
        candidates="count(*)",
        unscored="count_if(is_stored IS NULL)",
    )
    return prediction_counts.join(candidate_counts, "course_date", "full").fillna(0)


def backtest_predictions(predictions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute top-1 and top-3 hits, MRR and NDCG@3 over settled races, per model and month."""
    ranked = rank_predictions(predictions).join(
        get_latest_outcomes(candidates), RACE_HORSE_KEY, "left"
    )
    places = range(1, len(GAINS) + 1)
    gain_cases = " ".join(
        f"WHEN {place} THEN {gain}" for place, gain in zip(places, GAINS)
    )
    races = summarize(
        ranked,
        ["race_id"],
        model_run="min_by(model_run, pred_rank)",
        month_start="trunc(min_by(prediction_date, pred_rank), 'month')",
        winner_rank="min(pred_rank) FILTER (WHERE ordre_arrivee = 1)",
        gain=f"""
            sum(CASE ordre_arrivee {gain_cases} ELSE 0 END / log2(pred_rank + 1))
            FILTER (WHERE pred_rank <= {len(GAINS)})
        """,
        **{
            f"in_top_{place}": f"count_if(ordre_arrivee BETWEEN 1 AND {place})"
            for place in places
        },
    )

    def build_ideal_dcg_term(rank: int) -> str:
        cases = (
            f"WHEN in_top_{place} >= {rank} THEN {gain}"
            for place, gain in zip(places, GAINS)
        )
        return f"CASE {' '.join(cases)} ELSE 0 END / log2({rank + 1})"

    return summarize(
        races.join(get_settled_races(candidates), "race_id", "left_semi"),
        ["model_run", "month_start"],
        races="count(*)",
        top_pick_wins="count_if(winner_rank = 1)",
        winner_in_top3="count_if(winner_rank <= 3)",
        mean_reciprocal_rank="avg(coalesce(1 / winner_rank, 0))",
        mean_ndcg3=f"avg(coalesce(try_divide(gain, {' + '.join(map(build_ideal_dcg_term, places))}), 0))",
    )


def compare_models(
    candidates: DataFrame, old_model: Model, new_model: Model
) -> DataFrame:
    """Return each model's top pick and winner rank per race, with the discordant pair count."""
    scores = {
        "old_score": old_model.score(candidates),
        "new_score": new_model.score(candidates),
    }
    ranked = candidates.withColumns(scores).select(
        "row_id", *RACE_HORSE_KEY, "ordre_arrivee", *scores
    )
    ranked = scan_groups(
        rank_scores(ranked, "new_score", "new_rank"),
        ["race_id"],
        [desc("old_score"), "horse_id", "row_id"],
        {"old_rank": RunningSum("1"), "runners": GroupTotal("count(*)")},
    )
    ranked = materialize(ranked.drop("row_id", *scores))
    races = summarize(
        ranked,
        ["race_id"],
        runners="count(*)",
        old_pick="min_by(horse_id, old_rank)",
        new_pick="min_by(horse_id, new_rank)",
        old_winner_rank="int(min(old_rank) FILTER (WHERE ordre_arrivee = 1))",
        new_winner_rank="min(new_rank) FILTER (WHERE ordre_arrivee = 1)",
    )
    return races.join(_count_discordant_pairs(ranked), "race_id").select(
        "race_id",
        "runners",
        "old_pick",
        "new_pick",
        "discordant_pairs",
        "old_winner_rank",
        "new_winner_rank",
    )


def _count_discordant_pairs(ranked: DataFrame) -> DataFrame:
    """Count discordant pairs without enumerating them, using merge sort inversion counting.

    Each level splits the old ranking into blocks with a top and a bottom half, and each pair falls
    in opposite halves of exactly one block. When a block is scanned in the new order, a top-half
    runner is discordant with every bottom-half runner that precedes it.
    """
    block_assignments = ranked.selectExpr(
        "*", "explode(sequence(0, length(bin(runners - 1)) - 1)) AS level"
    ).selectExpr(
        "race_id",
        "level",
        "shiftright(old_rank - 1, level + 1) AS block",
        "getbit(old_rank - 1, level) AS is_worse",
        "new_rank",
    )
    block_key = ["race_id", "level", "block"]
    running_counts = scan_groups(
        block_assignments,
        block_key,
        ["new_rank"],
        {"worse_seen": RunningSum("is_worse")},
    )
    return summarize(
        running_counts, ["race_id"], discordant_pairs="sum((1 - is_worse) * worse_seen)"
    )


def compute_feature_drift(
    candidates: DataFrame, features: FeatureList, cutoff_date: date
) -> DataFrame:
    """Compute the population stability index (PSI) of each numeric feature.

    Rows on or after `cutoff_date` are compared with the baseline of earlier rows. Each value is
    binned by the exact proportion of baseline values below it, so decile boundaries are never
    computed or approximated.
    """
    dated = candidates.filter("course_date IS NOT NULL")
    names = lit(features.numeric).cast("array<string>")
    values = array(*(features.value(dated, name) for name in features.numeric))
    unpivoted = dated.select(
        expr(f"course_date >= DATE '{cutoff_date}' AS is_recent"),
        posexplode(values.cast("array<double>")).alias("feature", "value"),
    )
    value_counts = summarize(
        unpivoted,
        ["feature", "value"],
        baseline="count_if(NOT is_recent)",
        recent="count_if(is_recent)",
    )
    non_null_count = "if(value IS NULL, 0, baseline)"
    measures = {
        "up_to": RunningSum(non_null_count),
        "known": GroupTotal(f"sum({non_null_count})"),
    }
    binned = scan_groups(
        materialize(value_counts), ["feature"], ["value"], measures
    ).selectExpr(
        "*",
        f"""
        CASE
            WHEN value IS NULL THEN {MISSING_BIN}
            WHEN known = 0 THEN 0
            ELSE least({VALUE_BINS} * (up_to - baseline) DIV known, {VALUE_BINS - 1})
        END AS bin
        """,
    )
    bins = range(MISSING_BIN + 1)
    periods = ("baseline", "recent")
    bin_counts = {
        f"{period}_{i}": f"sum(if(bin = {i}, {period}, 0))"
        for period in periods
        for i in bins
    }
    feature_lookup = candidates.sparkSession.range(1).select(
        posexplode(names).alias("feature", "feature_name")
    )

    def build_proportion(period: str, bin_index: int) -> str:
        prior = PRIOR_ROWS_PER_BIN
        return f"(({period}_{bin_index} + {prior}D) / ({period}_rows + {prior * len(bins)}D))"

    def build_psi_term(bin_index: int) -> str:
        recent = build_proportion("recent", bin_index)
        baseline = build_proportion("baseline", bin_index)
        return f"({recent} - {baseline}) * ln({recent} / {baseline})"

    return (
        feature_lookup.join(
            summarize(binned, ["feature"], **bin_counts), "feature", "left"
        )
        .fillna(0)
        .selectExpr(
            "feature_name",
            *(
                " + ".join(f"{period}_{i}" for i in bins) + f" AS {period}_rows"
                for period in periods
            ),
            *(f"{period}_{MISSING_BIN} AS {period}_missing" for period in periods),
            " + ".join(map(build_psi_term, bins)) + " AS psi",
        )
    )
