"""Predefined feature queries over the archives of an export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from furlong.features import head_to_head, market, ratings
from furlong.functions.keys import RUNNER_KEY
from furlong.runtime import materialize
from furlong.scoring.alignment import get_scoring_candidates
from furlong.sources.archive import IS_FINAL, Archive
from furlong.sources.catalog import FEATURE_STORE, race_days
from furlong.sources.dataset import scratch_warehouse
from furlong.sources.warehouse import Warehouse

# Start of the holdout period: the end of the archives is excluded from training.
LAST_HALF_YEAR_START = date(2025, 7, 1)


def market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced runner's market probability, market rank and odds drift."""
    return market.market_features(Archive(spark, data_dir).runners())


def head_to_head_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each horse's prior head-to-head record against its opponents in each race."""
    return head_to_head.head_to_head_features(
        Archive(spark, data_dir).entries(identified=True)
    )


def horse_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all horses on a common scale, adjusted for opponent strength."""
    return ratings.strength_ratings(Archive(spark, data_dir).starts(identified=True))


def horse_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each horse's quarterly Elo rating history."""
    return ratings.rating_history(Archive(spark, data_dir).starts(identified=True))
