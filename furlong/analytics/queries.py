"""Predefined analytics queries over an export's archive tables."""

from pyspark.sql import DataFrame, SparkSession

from furlong.analytics import betting, horses, people, racecourses, sketches
from furlong.sources.archive import Archive
from furlong.sources.catalog import HORSE_SKETCHES
from furlong.sources.dataset import scratch_warehouse
from furlong.sources.warehouse import Warehouse


def driver_trainer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver-trainer pair's win rate to their win rates with other partners."""
    return people.driver_trainer_pairs(Archive(spark, data_dir).starts())


def prize_money_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten drivers, trainers and owners by prize money."""
    return people.prize_money_leaders(Archive(spark, data_dir).starts())


def trainer_losing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trainer's longest and current streak of races without a winner."""
    return people.trainer_losing_runs(Archive(spark, data_dir).starts())


def driver_added_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each driver's effect on top-3 finishes, controlling for horse quality."""
    return people.driver_added_value(Archive(spark, data_dir).starts(identified=True))


def trainer_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per continuous period that a horse spent with the same trainer."""
    return horses.trainer_spells(Archive(spark, data_dir).entries(identified=True))


def equipment_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare results before and after each type of shoe or blinker change."""
    return horses.equipment_change_effect(
        Archive(spark, data_dir).starts(identified=True)
    )


def sire_progeny_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize progeny results per sire and discipline."""
    return horses.sire_progeny_stats(Archive(spark, data_dir).starts(identified=True))


def racecourse_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up races, runners, horses and prize money by country, racecourse and year."""
    archive = Archive(spark, data_dir)
    return racecourses.racecourse_rollup(archive.dated_races(), archive.runners())


def speed_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each winning time to the median for its racecourse, discipline and distance."""
    return racecourses.speed_figures(Archive(spark, data_dir).races())


def race_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each race's winning time from its discipline, distance and racecourse."""
    return racecourses.race_time_model(Archive(spark, data_dir).races())


def draw_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each starting stall's flat race wins to the number expected by chance."""
    return racecourses.draw_bias(Archive(spark, data_dir).starts())


def odds_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and implied win rates per discipline and odds band."""
    return betting.odds_calibration(Archive(spark, data_dir).starts())


def approx_odds_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate odds percentiles for all starters and for winners."""
    return betting.odds_quantiles(Archive(spark, data_dir).starts())


def bet_offer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bet type's coverage and base stake range per year."""
    return betting.bet_offer_stats(Archive(spark, data_dir).dated_races())


def approx_distinct_horses(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the HLL sketches and estimate yearly and cumulative distinct horses per trainer."""
    yearly_sketches = sketches.yearly_horse_sketches(
        Archive(spark, data_dir).identified_runners()
    )
    warehouse = warehouse or scratch_warehouse(spark)
    stored_sketches = warehouse[HORSE_SKETCHES].full_refresh(yearly_sketches)
    return sketches.estimate_distinct_horses(stored_sketches)
