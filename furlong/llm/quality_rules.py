"""Filter out documents whose text statistics are outliers for their language and source.

Two base rules apply first: a document needs at least 50 words, and at most half may be repeats.
Documents that pass are converted to feature vectors of rates. A robust center and scatter are
estimated per language and source, and a document is rejected if its Mahalanobis distance from this
baseline exceeds a chi-squared cutoff.

A source with too few documents falls back to its language's baseline, and a language with too few
to the corpus baseline. If the corpus is also too small, only the base rules apply. A null language
or source forms its own group, and a null text has zero words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from furlong.llm.covariance import chi_squared_quantile, fit_robust_covariance
from furlong.llm.ragged import Ragged
from furlong.llm.storage import stage
from furlong.llm.text_statistics import STATISTICS, text_statistics
from furlong.llm.workers import prepare_workers, unique_column_name, expand_struct
from furlong.operators.groups import join_lookup, summarize
from furlong.runtime import broadcast_if_small

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each feature is the square root of a ratio of two counts, which stabilizes the variance.
# The third value is a standard deviation floor: differences that small never flag an outlier.
RATES = (
    ("word_chars", "n_words", 0.05),
    ("n_symbols", "n_words", 0.05),
    ("n_repeat_words", "n_words", 0.15),
    ("n_dup_line_words", "n_words", 0.15),
    ("n_sentence_ends", "n_words", 0.05),
    ("n_capitals", "word_chars", 0.05),
    ("n_marks", "word_chars", 0.03),
)

_GROUP_KEYS = ["lang", "source"]
_SCOPE_KEYS = ["scope", *_GROUP_KEYS]
_BASELINE_ROW_BYTES = 8 * len(RATES) * (len(RATES) + 1) + 512


@dataclass(frozen=True)
class OutlierRule:
    """Outlier detection settings.

    `support` is the fraction of a group that must be inliers, and `false_alarm_rate` is the
    probability of rejecting a normal vector. A group needs `min_group` distinct vectors to get its
    own baseline. Groups larger than `shard_rows` are hash-partitioned into shards whose estimates
    are averaged, so every document contributes and no task has to hold a large group.
    """

    support: float = 0.6
    false_alarm_rate: float = 1e-6
    min_group: int = 40
    shard_rows: int = 1_500


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add a column for each count in `text_statistics.STATISTICS`."""
    return expand_struct(docs, text_statistics(docs.sparkSession))


def flag_outliers(stats_df: DataFrame, rule: OutlierRule = OutlierRule()) -> DataFrame:
    """Add `base_failed`, `kept` and Mahalanobis `distance` to the output of `add_text_statistics`.

    The input is materialized once and read for both fitting and scoring, so drop `text` first
    unless you need it. `distance` is null if no group is large enough. Every row is evaluated, but
    identical statistics are deduplicated for fitting so that duplicates can't skew the baseline.
    """
    stats_df = stage(stats_df)
    counts = struct(*STATISTICS)
    baseline_col = unique_column_name(stats_df, "norm")
    joined = _join_baselines(stats_df, fit_baselines(stats_df, rule), baseline_col)
    return expand_struct(joined, _evaluate_rules(counts, col(baseline_col), rule)).drop(
        baseline_col
    )


def drop_outliers(docs: DataFrame, rule: OutlierRule = OutlierRule()) -> DataFrame:
    """Filter `docs` to the rows that `flag_outliers` would keep, leaving all columns unchanged.

    Statistics are recomputed for filtering, which is cheaper than shuffling the texts.
    """
    baselines = fit_baselines(
        stage(add_text_statistics(docs.select("text", *_GROUP_KEYS)).drop("text")), rule
    )
    counts_col = unique_column_name(docs, "counts")
    baseline_col = unique_column_name(docs, "norm")
    joined = _join_baselines(
        docs.withColumn(counts_col, text_statistics(docs.sparkSession)),
        baselines,
        baseline_col,
    )
    return joined.filter(
        _evaluate_rules(col(counts_col), col(baseline_col), rule)["kept"]
    ).drop(counts_col, baseline_col)


def fit_baselines(stats_df: DataFrame, rule: OutlierRule = OutlierRule()) -> DataFrame:
    """Estimate the baseline `center` and `precision` matrix for each `lang` and `source`."""
    prepare_workers(stats_df.sparkSession)
    counts = struct(*STATISTICS)
    vectors = stats_df.filter(~_fails_base_rules(counts)).select(
        *_GROUP_KEYS, _build_feature_vector(counts).alias("vector")
    )
    vectors = stage(_explode_scopes(vectors).distinct())

    sizes = summarize(vectors, _SCOPE_KEYS, size="count(*)").filter(
        col("size") >= rule.min_group
    )
    shard = pmod(xxhash64("vector"), ceil(col("size") / rule.shard_rows))
    shards = join_lookup(vectors, sizes, _SCOPE_KEYS, "inner").withColumn(
        "shard", shard
    )

    def estimate_moments(table: pa.Table) -> pa.Table:
        return _estimate_shard_moments(table, rule.support)

    schema = (
        vectors.select(_SCOPE_KEYS).schema.toDDL()
        + ", weight long, moments array<double>"
    )
    estimates = _pool_shard_moments(
        shards.groupBy(*_SCOPE_KEYS, "shard").applyInArrow(estimate_moments, schema)
    )

    groups = (
        stats_df.select(_GROUP_KEYS)
        .distinct()
        .withColumn("group", struct(*_GROUP_KEYS))
    )
    candidates = join_lookup(_explode_scopes(groups), estimates, _SCOPE_KEYS, "inner")
    most_specific = summarize(
        candidates, ["group"], norm="min_by(struct(center, precision), scope)"
    )
    return stage(most_specific.select("group.*", "norm.*"))


def _explode_scopes(df: DataFrame) -> DataFrame:
    """Explode each row into three scopes: source (0), language (1) and corpus (2)."""
    scoped = df.withColumn("scope", explode(lit([0, 1, 2])))
    return scoped.withColumns(
        {
            "lang": when(col("scope") < 2, col("lang")),
            "source": when(col("scope") < 1, col("source")),
        }
    )


def _estimate_shard_moments(table: pa.Table, support: float) -> pa.Table:
    points = Ragged.from_lists(table["vector"].combine_chunks()).values.reshape(
        -1, len(RATES)
    )
    std_floor = np.array([min_std for *_, min_std in RATES])
    center, scatter = fit_robust_covariance(
        points[np.lexsort(points.T)], std_floor, support
    )
    scope = (
        table.select(_SCOPE_KEYS).slice(0, 1).append_column("weight", [[len(points)]])
    )
    return scope.append_column("moments", [[np.concatenate([center, scatter.ravel()])]])


def _pool_shard_moments(shards: DataFrame) -> DataFrame:
    """Compute each group's weighted mean center and scatter over shards, and invert the scatter."""
    dim, weight = len(RATES), col("weight")
    means = [
        F.sum(col("moments")[i] * weight) / F.sum(weight) for i in range(dim + dim**2)
    ]

    @arrow_udf("array<double>")
    def invert_matrices(matrices: pa.Array) -> pa.Array:
        flat = Ragged.from_lists(matrices)
        inverses = np.linalg.inv(flat.values.reshape(-1, dim, dim))
        return Ragged(inverses.ravel(), flat.offsets).to_lists()

    center = array(*means[:dim])
    scatter = array(*means[dim:])
    pooled = shards.groupBy(_SCOPE_KEYS).agg(
        center.alias("center"), scatter.alias("scatter")
    )
    return pooled.select(
        *_SCOPE_KEYS, "center", invert_matrices("scatter").alias("precision")
    )


def _join_baselines(
    df: DataFrame, baselines: DataFrame, baseline_col: str
) -> DataFrame:
    baselines = baselines.select(
        *_GROUP_KEYS, struct("center", "precision").alias(baseline_col)
    )
    return join_lookup(
        df, broadcast_if_small(baselines, _BASELINE_ROW_BYTES), _GROUP_KEYS
    )


def _fails_base_rules(counts: Column) -> Column:
    num_words = counts["n_words"]
    num_repeats = counts["n_repeat_words"]
    return (num_words < MIN_WORDS) | (
        100 * num_repeats > MAX_REPEAT_PERCENT * num_words
    )


def _build_feature_vector(counts: Column) -> Column:
    rates = (
        counts[numerator] / greatest(counts[denominator], lit(1))
        for numerator, denominator, _ in RATES
    )
    return array(*map(sqrt, rates))


def _evaluate_rules(counts: Column, baseline: Column, rule: OutlierRule) -> Column:
    def quadratic_form(deviations: Column) -> Column:
        products = transform(
            deviations, lambda a: transform(deviations, lambda b: a * b)
        )
        terms = zip_with(flatten(products), baseline["precision"], lambda a, b: a * b)
        return aggregate(terms, lit(0.0), lambda total, term: total + term)

    # Wrap the deviations in a one-element array so they are evaluated once instead of at each use.
    deviations = zip_with(
        _build_feature_vector(counts),
        baseline["center"],
        lambda value, center: value - center,
    )
    squared_distance = transform(array(deviations), quadratic_form)[0]
    cutoff = chi_squared_quantile(rule.false_alarm_rate, len(RATES))
    base_failed = _fails_base_rules(counts)
    return struct(
        base_failed.alias("base_failed"),
        (~base_failed & coalesce(squared_distance <= cutoff, lit(True))).alias("kept"),
        sqrt(squared_distance).alias("distance"),
    )
