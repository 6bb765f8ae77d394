"""Predefined scoring, evaluation and training queries over an exported dataset.

Models and their metrics are saved to `warehouse`, which defaults to a new warehouse in the shared
directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from furlong.runtime import materialize
from furlong.scoring import alignment, calibration, evaluation, returns
from furlong.scoring.alignment import RACE_HORSE_KEY, FeatureList
from furlong.sources.catalog import SCORE_CALIBRATION
from furlong.sources.dataset import (
    CURRENT_MODEL,
    EXPORTED_AT,
    PREVIOUS_MODEL,
    read_table,
    scratch_warehouse,
)
from furlong.sources.warehouse import Warehouse

# The export's last month is held out from training and is the recent period for drift detection.
LAST_MONTH = EXPORTED_AT.date().replace(day=1)
FIRST_FOLD = date(2026, 2, 1)


def scoring_candidates(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return runners eligible for scoring. If `day` is set, filter to it in race card order."""
    sort_cols = ["course_date", "course_heure_depart_ts", *RACE_HORSE_KEY, "row_id"]
    candidates = _read_candidates(spark, data_dir, day).select(
        *sort_cols, "participant_num"
    )
    return candidates.orderBy(sort_cols) if day else candidates


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scored runners and unscored candidates per race day."""
    return evaluation.summarize_predictions(
        *_read_predictions_and_candidates(spark, data_dir)
    )


def prediction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest stored predictions against race results, by model and month."""
    return evaluation.backtest_predictions(
        *_read_predictions_and_candidates(spark, data_dir)
    )


def top_pick_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily profit, cumulative profit and drawdown for one-unit bets on each top pick."""
    bets = returns.get_top_pick_bets(*_read_predictions_and_candidates(spark, data_dir))
    return returns.compute_daily_returns(bets)


def return_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a confidence interval for each model's mean profit per top pick."""
    bets = returns.get_top_pick_bets(*_read_predictions_and_candidates(spark, data_dir))
    return returns.bootstrap_profit_intervals(bets)


def calibrate_scores(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit and save a monotonic calibration per model and map stored scores to win probabilities."""
    outcomes = calibration.aggregate_outcomes_by_score(
        *_read_predictions_and_candidates(spark, data_dir)
    )
    warehouse = warehouse or scratch_warehouse(spark)
    calibration_table = warehouse[SCORE_CALIBRATION]
    return calibration.apply_calibration(
        outcomes, calibration_table.full_refresh(calibration.fit_calibration(outcomes))
    )


def _read_candidates(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    return alignment.get_scoring_candidates(
        read_table(spark, data_dir, "runner_features"), day
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_predictions")


def _read_predictions_and_candidates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_predictions(spark, data_dir), _read_candidates(spark, data_dir)
