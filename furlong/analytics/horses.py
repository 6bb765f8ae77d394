"""Horse career and pedigree reports. Inputs are entries or starts that have a `horse_id`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from furlong.functions.names import UNKNOWN, horse_name
from furlong.operators.groups import PreviousValue, RunningSum, scan_groups, summarize
from furlong.runtime import materialize
from furlong.sources.archive import CAREER_ORDER

EQUIPMENT = ("deferre", "oeilleres")


def trainer_spells(entries: DataFrame) -> DataFrame:
    """Build each horse's SCD Type 2 trainer history. A spell is valid until the next one starts."""
    trainer_entries = entries.selectExpr(
        "horse_id",
        *CAREER_ORDER,
        "race_date",
        "participant_entraineur AS entraineur",
        "is_gagnant",
    )
    with_spell_num = scan_groups(
        materialize(trainer_entries.dropna(subset=["start_time", "entraineur"])),
        ["horse_id"],
        CAREER_ORDER,
        {"last_trainer": PreviousValue("entraineur")},
        {"spell": RunningSum("int(entraineur IS DISTINCT FROM last_trainer)")},
    )
    # Duplicate each spell's first entry into the previous spell to supply its `valid_to`.
    trainer_changed = "entraineur <> last_trainer"
    spell_entries = with_spell_num.selectExpr(
        "*", f"explode(if({trainer_changed}, array(0, 1), array(0))) AS back"
    )
    return summarize(
        spell_entries,
        ["horse_id", expr("int(spell - back) AS spell_num")],
        entraineur="min(entraineur) FILTER (WHERE back = 0)",
        valid_from="min(race_date)",
        valid_to="min(race_date) FILTER (WHERE back = 1)",
        entries="count_if(back = 0)",
        wins="count_if(back = 0 AND is_gagnant)",
    )


def equipment_change_effect(starts: DataFrame) -> DataFrame:
    """Compare results of consecutive starts per shoe or blinker transition, including no change."""
    lag_cols = [
        *(f"participant_{item}" for item in EQUIPMENT),
        "is_gagnant",
        "is_top_3",
    ]
    with_previous = scan_groups(
        materialize(starts.select("horse_id", *CAREER_ORDER, *lag_cols)),
        ["horse_id"],
        CAREER_ORDER,
        {"before": PreviousValue(f"struct({', '.join(lag_cols)})")},
    )
    stack_args = ", ".join(
        f"'{item}', before.participant_{item}, participant_{item}" for item in EQUIPMENT
    )
    transitions = with_previous.filter("before IS NOT NULL").selectExpr(
        "*",
        f"stack({len(EQUIPMENT)}, {stack_args}) AS (equipment, old_value, new_value)",
    )
    return summarize(
        transitions,
        ["equipment", "old_value", "new_value"],
        pairs="count(*)",
        horses="count(DISTINCT horse_id)",
        wins_before="count_if(before.is_gagnant)",
        top3_before="count_if(before.is_top_3)",
        wins_after="count_if(is_gagnant)",
        top3_after="count_if(is_top_3)",
    )


def sire_progeny_stats(starts: DataFrame) -> DataFrame:
    """Summarize progeny results per sire and discipline, pre-aggregating by horse to limit skew."""
    is_win_with_distance = "is_gagnant AND course_distance > 0"
    horse_totals = summarize(
        starts.withColumn("sire", horse_name("participant_nom_pere")).filter(
            f"sire <> '{UNKNOWN}'"
        ),
        ["sire", "course_discipline", "horse_id"],
        ran="count(*)",
        won="count_if(is_gagnant)",
        placed="count_if(is_top_3)",
        measured_wins=f"count_if({is_win_with_distance})",
        metres_won=f"sum(course_distance) FILTER (WHERE {is_win_with_distance})",
    )
    return summarize(
        horse_totals,
        ["sire", "course_discipline"],
        starts="sum(ran)",
        wins="sum(won)",
        horses="count(*)",
        winners="count_if(won > 0)",
        mean_winning_distance="try_divide(sum(metres_won), sum(measured_wins))",
        best_horse="min_by(horse_id, struct(-won, -placed, horse_id))",
    )
