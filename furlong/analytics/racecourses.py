"""Racecourse volume, winning time and draw bias reports. Races come from `Archive.dated_races`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from furlong.functions.keys import RACE_KEY
from furlong.operators.cleaning import horse_id
from furlong.operators.groups import (
    RunningSum,
    GroupTotal,
    join_lookup,
    scan_groups,
    summarize,
)
from furlong.runtime import materialize

ROLLUP_COLUMNS = ["country", "racecourse", "race_year"]
TRACK_KEYS = ["course_discipline", "reunion_hippodrome_code"]
TRACK_DISTANCE_KEYS = [*TRACK_KEYS, "course_distance"]


def racecourse_rollup(races: DataFrame, runners: DataFrame) -> DataFrame:
    """Roll up races, race days, runners, horses and prize money by country, racecourse and year.

    Races and runners are aggregated separately to avoid double-counting prize money.
    """

    def build_rollup(df: DataFrame, **measures: str) -> DataFrame:
        level_expr = (
            "decode(grouping_id(), 0, 'year', 1, 'racecourse', 3, 'country', 'all')"
        )
        agg_exprs = {"level_name": level_expr, **measures}.items()
        return df.rollup(*ROLLUP_COLUMNS).agg(
            *(expr(f"{sql} AS {name}") for name, sql in agg_exprs)
        )

    renamed_races = races.withColumnsRenamed(
        {"reunion_pays_code": "country", "reunion_hippodrome_code": "racecourse"}
    )
    race_rollup = build_rollup(
        renamed_races,
        races="count(*)",
        race_days="count(DISTINCT race_date)",
        prize_total="try_cast(try_sum(course_montant_prix) AS DECIMAL(28, 2))",
        mean_declared="avg(course_nb_declares_partants)",
    )
    horses = runners.select(RACE_KEY, horse_id().alias("horse_id"))
    runner_rollup = build_rollup(
        join_lookup(
            horses, renamed_races.select(RACE_KEY, *ROLLUP_COLUMNS), [RACE_KEY], "inner"
        ),
        entries="count(*)",
        horses="count(DISTINCT nullif(horse_id, ''))",
    )
    # Spark's rollup omits the grand total row on empty input, but the report always includes it.
    grand_total = races.sparkSession.sql("SELECT 'all' AS level_name")
    with_grand_total = race_rollup.join(grand_total, "level_name", "full")
    return join_lookup(
        with_grand_total, runner_rollup, ["level_name", *ROLLUP_COLUMNS]
    ).selectExpr(
        "level_name",
        *ROLLUP_COLUMNS,
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("races", "race_days", "entries", "horses")
        ),
        "prize_total",
        "mean_declared",
    )


def speed_figures(races: DataFrame) -> DataFrame:
    """Compare each winning time to the exact median for its racecourse, discipline and distance.

    The median is derived from cumulative counts of distinct times, so no task collects a full group.
    """
    timed_races = materialize(_with_duration(races).filter("duration IS NOT NULL"))
    cumulative_counts = scan_groups(
        summarize(timed_races, [*TRACK_DISTANCE_KEYS, "duration"], races="count(*)"),
        TRACK_DISTANCE_KEYS,
        ["duration"],
        {"up_to": RunningSum("races"), "peers": GroupTotal("sum(races)")},
    )
    median_rows = cumulative_counts.filter(
        "2 * up_to >= peers AND 2 * (up_to - races) <= peers"
    )
    medians = summarize(
        median_rows,
        TRACK_DISTANCE_KEYS,
        peer_races="max(peers)",
        par_ms="avg(duration)",
    )
    return join_lookup(timed_races, medians, TRACK_DISTANCE_KEYS).selectExpr(
        RACE_KEY,
        "peer_races",
        "par_ms",
        "100 * par_ms / duration AS speed_figure",
        "duration / course_distance AS seconds_per_km",
    )


def race_time_model(races: DataFrame) -> DataFrame:
    """Fit time = slope * distance + racecourse intercept by least squares, per discipline.

    With racecourse fixed effects, the slope comes from times and distances demeaned within each
    racecourse. A single pass computing moments per racecourse therefore gives the exact fit.
    """
    valid_races = _with_duration(races)
    track_stats = summarize(
        valid_races.filter("duration IS NOT NULL"),
        TRACK_KEYS,
        mean_distance="avg(course_distance)",
        mean_ms="avg(duration)",
        spread="regr_sxx(duration, course_distance)",
        co_spread="regr_sxy(duration, course_distance)",
    )
    track_stats = materialize(track_stats)
    slope_expr = "coalesce(try_divide(sum(co_spread), sum(spread)), 0)"
    slopes = summarize(track_stats, ["course_discipline"], ms_per_metre=slope_expr)
    return join_lookup(
        join_lookup(valid_races, slopes, ["course_discipline"]), track_stats, TRACK_KEYS
    ).selectExpr(
        RACE_KEY,
        "duration IS NOT NULL AS is_timed",
        "ms_per_metre",
        "mean_ms + ms_per_metre * (course_distance - mean_distance) AS expected_ms",
    )


def draw_bias(starts: DataFrame) -> DataFrame:
    """Compare flat race wins to those expected by chance, per racecourse, distance and stall."""
    flat_starts = starts.filter(
        "course_discipline = 'PLAT' AND participant_place_corde >= 1"
    ).selectExpr(
        RACE_KEY,
        "reunion_hippodrome_code AS racecourse",
        "course_distance",
        "participant_place_corde AS stall",
        "is_gagnant",
    )
    flat_starts = materialize(flat_starts.dropna())
    base_win_rates = summarize(
        flat_starts, [RACE_KEY], chance="count_if(is_gagnant) / count(*)"
    )
    return summarize(
        join_lookup(flat_starts, base_win_rates, [RACE_KEY]),
        ["racecourse", "course_distance", "stall"],
        starts="count(*)",
        wins="count_if(is_gagnant)",
        expected_wins="sum(chance)",
        impact="try_divide(count_if(is_gagnant), sum(chance))",
    )


def _with_duration(races: DataFrame) -> DataFrame:
    """Select races with a distance, discipline and racecourse. `duration` is null if untimed."""
    valid_races = races.filter("course_distance > 0").dropna(subset=TRACK_KEYS)
    duration_expr = "if(course_duree_course > 0, course_duree_course, NULL) AS duration"
    return valid_races.selectExpr(RACE_KEY, *TRACK_DISTANCE_KEYS, duration_expr)
