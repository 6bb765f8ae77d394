"""Predefined identity queries over the runner archive of an export."""

from pyspark.sql import DataFrame, SparkSession

from furlong.functions.keys import RUNNER_KEY
from furlong.identity import clusters, near_duplicates, pedigree, spellings
from furlong.operators import cleaning
from furlong.sources.archive import Archive


def resolve_horse_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each runner's normalized parents and horse id, rebuilding the id if it is missing."""
    resolved = cleaning.resolve_horse_id(Archive(spark, data_dir).runners())
    return resolved.select(
        RUNNER_KEY, cleaning.SIRE, cleaning.DAM, "rebuilt_key", "horse_id"
    )


def horse_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the native and rebuilt ids that refer to the same horse."""
    return clusters.horse_identity_clusters(Archive(spark, data_dir).runners())


def pedigree_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every horse's known ancestors, flagged as sire side, dam side or both."""
    return pedigree.pedigree_ancestors(
        pedigree.parent_links(Archive(spark, data_dir).runners())
    )


def near_duplicate_horses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of horse ids within a small edit distance, as candidates for merging."""
    return near_duplicates.find_near_duplicate_ids(
        Archive(spark, data_dir).identified_runners()
    )


def person_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drivers, trainers and owners whose records are split across name variants."""
    return spellings.person_name_variants(Archive(spark, data_dir).runners())
