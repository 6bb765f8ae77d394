"""Head-to-head features: each horse's prior record against the other horses in a race.

Most pairs meet only once, so they have no prior record. Pair rows are generated only for
rematches, where the two horses also share another race.

Large fields are never expanded into all pairs. Matchups from one large-field race that count
towards another are derived from ranks instead, in `_count_large_field_matchups`.
"""

from pyspark.sql import DataFrame

from furlong.features.duels import get_max_field_size, race_finishes
from furlong.features.form import mornings_and_results, scan_history
from furlong.functions.keys import RACE_KEY
from furlong.operators.groups import (
    RunningSum,
    GroupTotal,
    join_lookup,
    scan_groups,
    summarize,
    top_n_per_group,
)
from furlong.runtime import materialize, assign_row_ids

# Maximum races collected per horse. A longer career is assumed to overlap with every other.
LISTED_RACES = 256

RACE_HORSE_KEYS = [RACE_KEY, "horse"]
MATCHUP_COLUMNS = [RACE_KEY, "race_date", "horse", "rival", "margin", "is_crowded"]
COUNT_COLUMNS = ["rivals_met", "duels", "ahead", "behind"]
OUTCOME_CONDITIONS = {"duels": "true", "ahead": "margin > 0", "behind": "margin < 0"}


def head_to_head_features(entries: DataFrame) -> DataFrame:
    """Compute each horse's record against the other entrants of each race, from earlier days only."""
    race_entries = _build_race_entries(
        materialize(race_finishes(entries.filter("race_date IS NOT NULL")))
    )
    is_large_field = f"field_size > {get_max_field_size(race_entries.sparkSession)}"
    large_field_entries = race_entries.filter(is_large_field).select(
        *RACE_HORSE_KEYS, "race_date", "finish"
    )
    matchups = materialize(
        _find_candidate_matchups(race_entries.filter(f"NOT {is_large_field}"))
    )
    if large_field_entries.isEmpty():
        counts = _count_prior_matchups(matchups)
    else:
        matchups = matchups.union(
            materialize(_find_large_field_matchups(matchups, large_field_entries))
        )
        counts = _count_prior_matchups(matchups).unionByName(
            _count_large_field_matchups(large_field_entries)
        )
    totals = summarize(
        counts, RACE_HORSE_KEYS, **{name: f"sum({name})" for name in COUNT_COLUMNS}
    )
    return (
        race_entries.select(*RACE_HORSE_KEYS, "horse_id")
        .join(totals, RACE_HORSE_KEYS, "left")
        .drop("horse")
        .fillna(0)
    )


def _count_prior_matchups(matchups: DataFrame) -> DataFrame:
    """Count prior matchups per entry and rival, except where both races have large fields."""
    measures, count_exprs = {}, []
    for name, condition in OUTCOME_CONDITIONS.items():
        measures[f"all_{name}"] = RunningSum(f"int(is_result AND {condition})")
        measures[f"crowd_{name}"] = RunningSum(
            f"int(is_result AND is_crowded AND {condition})"
        )
        count_exprs.append(f"all_{name} - if(is_crowded, crowd_{name}, 0) AS {name}")
    timeline = mornings_and_results(matchups, "margin IS NOT NULL")
    running_totals = scan_history(timeline, ["horse", "rival"], [RACE_KEY], measures)
    prior_counts = running_totals.filter("NOT is_result AND all_duels > 0").selectExpr(
        "*", *count_exprs
    )
    return prior_counts.selectExpr(
        RACE_KEY,
        "bigint(NOT is_crowded OR crowd_duels = 0) AS rivals_met",
        "duels",
        "stack(2, horse, ahead, behind, rival, behind, ahead) AS (horse, ahead, behind)",
    )


def _count_large_field_matchups(large_field_entries: DataFrame) -> DataFrame:
    """Count each large-field entry's matchups in earlier large-field races the horse finished.

    Among the horses common to two races, a horse beat all those ranked after it. `rivals_met`
    counts the rivals whose `past`, the set of such earlier races, overlaps the horse's own.
    """
    finishes = large_field_entries.filter("finish IS NOT NULL").selectExpr(
        "horse", "finish", f"{RACE_KEY} AS earlier", "race_date AS earlier_date"
    )
    prior_finishes = (
        large_field_entries.drop("finish")
        .join(finishes, "horse")
        .filter("earlier_date < race_date")
    )
    prior_finishes = materialize(prior_finishes)
    race_pair_keys = [RACE_KEY, "earlier"]

    finish_counts = summarize(
        prior_finishes, [*race_pair_keys, "finish"], tied="count(*)"
    )
    measures = {"through": RunningSum("tied"), "shared": GroupTotal("sum(tied)")}
    finish_counts = scan_groups(finish_counts, race_pair_keys, ["finish"], measures)
    entry_totals = summarize(
        join_lookup(prior_finishes, finish_counts, [*race_pair_keys, "finish"]),
        RACE_HORSE_KEYS,
        duels="sum(shared - 1)",
        ahead="sum(shared - through)",
        behind="sum(through - tied)",
        past="array_sort(collect_set(earlier))",
    )
    entry_totals = materialize(entry_totals)

    histories = summarize(entry_totals, [RACE_KEY, "past"], horses="count(*)")
    histories = histories.selectExpr("*", "explode(past) AS earlier")
    other_histories = histories.withColumnRenamed("past", "other_past")
    overlaps = histories.drop("horses").join(other_histories, race_pair_keys)
    distinct_overlaps = overlaps.filter(
        "earlier = array_min(array_intersect(past, other_past))"
    )
    rival_counts = summarize(
        distinct_overlaps, [RACE_KEY, "past"], rivals_met="sum(horses) - 1"
    )
    return join_lookup(entry_totals, rival_counts, [RACE_KEY, "past"]).drop("past")


def _build_race_entries(finishes: DataFrame) -> DataFrame:
    """Add `field_size`, a numeric `horse` ID and `career`, an array of the horse's race key hashes."""
    careers = summarize(
        top_n_per_group(
            finishes, ["horse_id"], [RACE_KEY], LISTED_RACES + 1, "race_num"
        ),
        ["horse_id"],
        career=f"if(count(*) <= {LISTED_RACES}, collect_list(hash({RACE_KEY})), NULL)",
    )
    with_field_size = join_lookup(
        finishes, summarize(finishes, [RACE_KEY], field_size="count(*)"), [RACE_KEY]
    )
    return materialize(
        with_field_size.join(assign_row_ids(careers, "horse"), "horse_id")
    )


def _find_large_field_matchups(
    matchups: DataFrame, large_field_entries: DataFrame
) -> DataFrame:
    """Find large-field matchups for the pairs already found in normal-sized fields."""
    rivals = large_field_entries.selectExpr(
        RACE_KEY, "horse AS rival", "finish AS rival_finish"
    )
    return (
        matchups.select("horse", "rival")
        .distinct()
        .join(large_field_entries, "horse")
        .join(rivals, [RACE_KEY, "rival"])
        .selectExpr("*", "rival_finish - finish AS margin", "true AS is_crowded")
        .select(MATCHUP_COLUMNS)
    )


def _find_candidate_matchups(race_entries: DataFrame) -> DataFrame:
    """Generate candidate pairs from each normal-sized field, keeping those that share another race.

    `margin` is the number of places `horse` finished ahead of `rival`, or null unless both finished.
    A hash collision or a null `career` can only cause harmless false positives.
    """
    field_expr = "collect_list(struct(horse, finish, career))"
    fields = summarize(race_entries, [RACE_KEY, "race_date"], field=field_expr)
    shared_race_count = "size(me.career) - size(array_except(me.career, it.career))"
    is_rematch = f"""
        me.horse < it.horse AND (me.career IS NULL OR it.career IS NULL OR {shared_race_count} > 1)
    """
    matchup_struct = (
        "struct(me.horse AS horse, it.horse AS rival, it.finish - me.finish AS margin)"
    )
    matchups_expr = f"transform(field, me -> transform(filter(field, it -> {is_rematch}), it -> {matchup_struct}))"
    return fields.selectExpr(
        RACE_KEY,
        "race_date",
        f"inline(flatten({matchups_expr}))",
        "false AS is_crowded",
    )
