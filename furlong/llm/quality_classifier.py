"""Weakly supervised document quality classifier, trained without labelled data.

Heuristic labelling functions vote on every document, and a label model converts their votes into
probabilities. These are the soft targets for a linear model over hashed words and word shapes,
which can also score documents on which the labelling functions abstain or disagree.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, xxhash64

from furlong.llm.ragged import Ragged, lengths_to_offsets
from furlong.llm.text_statistics import (
    make_byte_mask,
    in_repeated_window,
    repeats_previous_word,
    text_statistics,
)
from furlong.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    sigmoid,
)
from furlong.llm.words import WORD_PATTERN, tokenize, mix64
from furlong.llm.workers import map_texts, expand_struct

NUM_HASH_BUCKETS = 2**18
MIN_QUALITY_SCORE = 0.5
MAX_LABELLERS = 16

# Number of words per training example, sampled at even intervals across the text.
EXAMPLE_WORDS = 128
_FEATURES_PER_WORD = 3

# A byte's shape is "a", "A" or "0", or the byte itself if it is ASCII punctuation.
_SHAPE_BY_BYTE = np.select(
    [
        make_byte_mask(string.ascii_uppercase),
        make_byte_mask(string.digits),
        make_byte_mask(string.punctuation),
    ],
    [ord("A"), ord("0"), np.arange(256)],
    ord("a"),
).astype(np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """Linear model over hash buckets, with the estimated accuracy of each labelling function."""

    weights: np.ndarray
    bias: float
    accuracies: dict[str, float]

    def score(self, texts: Ragged) -> pa.Array:
        """Return the probability that each text is high quality, based on its mean word weight."""
        features = word_features(texts)
        totals = features.sums(self.weights[features.values].sum(axis=1), np.float64)
        scores = sigmoid(self.bias + totals / np.maximum(features.lengths, 1))
        return pa.array(scores * (features.lengths > 0))


def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_examples: int = 16_000,
) -> QualityModel:
    """Estimate labeller accuracies on all of `docs`, then fit the classifier to the soft labels.

    The first step collects only the document count per vote pattern. The second uses at most
    `max_examples` distinct texts, sampled by text hash. If no labeller ever votes, as on an empty
    table, the model scores 0.5 for every text with at least one word.
    """
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(f"At most {MAX_LABELLERS} labellers can be combined.")
    texts = docs.select("text").filter(col("text").rlike(WORD_PATTERN))
    vote_patterns = (
        _with_votes(texts, labellers)
        .groupBy("votes")
        .count()
        .toArrow()
        .sort_by("votes")
    )
    counts = vote_patterns["count"].to_numpy()
    label_model = LabelModel.fit(
        _decode_vote_matrix(vote_patterns["votes"], labellers), counts
    )

    sample_key = xxhash64("text") / 2.0**64 + 0.5
    sample = _with_votes(
        texts.filter(sample_key < max_examples / max(int(counts.sum()), 1)), labellers
    )
    features = map_texts(docs.sparkSession, _example_features, "binary")
    sample = sample.select(
        sample_key.alias("draw"), "votes", features.alias("features")
    ).distinct()
    examples = sample.filter("votes <> 0").orderBy("draw").limit(max_examples).toArrow()

    buckets = Ragged.from_bytes(examples["features"], np.int32).values
    targets = label_model.posterior(_decode_vote_matrix(examples["votes"], labellers))
    weights, bias = _fit_scorer(
        buckets.reshape(-1, EXAMPLE_WORDS * _FEATURES_PER_WORD), targets
    )
    names = [labeller.name for labeller in labellers]
    return QualityModel(
        weights, bias, dict(zip(names, label_model.accuracies.tolist()))
    )


def classify(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (the probability that a text is high quality) and `kept` (`score >= 0.5`).

    Texts that are null or have no words score 0. Identical texts get identical scores. No shuffle
    is needed. Existing `score` and `kept` columns are overwritten.
    """
    scored = expand_struct(
        docs, struct(_score_texts(docs.sparkSession, model).alias("score"))
    )
    return scored.withColumn("kept", col("score") >= MIN_QUALITY_SCORE)


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Filter `docs` to the rows that `classify` would keep, leaving all columns unchanged."""
    return docs.filter(_score_texts(docs.sparkSession, model) >= MIN_QUALITY_SCORE)


def word_features(texts: Ragged) -> Ragged:
    """Return three hash buckets per word: for the word, its shape and its repetition flags."""
    words = tokenize(texts)
    last, first = words.ends - 1, words.starts
    shape = np.minimum(last - first, 15).astype(np.uint64) // 4
    for position in (first, np.maximum(last - 1, first), last):
        shape = shape << 8 | _SHAPE_BY_BYTE[texts.values[position]]
    repetition = in_repeated_window(words.hashes) + np.uint64(
        2
    ) * repeats_previous_word(words.hashes)
    hashes = np.stack([words.hashes.values, mix64(shape), mix64(repetition)], axis=1)
    return Ragged(
        (hashes & (NUM_HASH_BUCKETS - 1)).view(np.int64), words.hashes.offsets
    )


def _score_texts(spark: SparkSession, model: QualityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return map_texts(spark, lambda texts: broadcast_model.value.score(texts), "double")


def _with_votes(texts: DataFrame, labellers: Sequence[LabellingFunction]) -> DataFrame:
    """Return `text` and a `votes` bitmask with a bit set for each labeller that doesn't abstain."""
    stats_df = expand_struct(texts, text_statistics(texts.sparkSession))
    bit_exprs = (
        f"if({labeller.condition}, {1 << bit}, 0)"
        for bit, labeller in enumerate(labellers)
    )
    return stats_df.select("text", expr(" + ".join(bit_exprs)).alias("votes"))


def _decode_vote_matrix(
    bitmasks: pa.ChunkedArray, labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    has_voted = bitmasks.to_numpy()[:, None] >> np.arange(len(labellers)) & 1
    return has_voted * [labeller.vote for labeller in labellers]


def _example_features(texts: Ragged) -> pa.Array:
    features = word_features(texts)
    sizes = EXAMPLE_WORDS * (features.lengths > 0)
    word_idx = features.lengths[:, None] * np.arange(EXAMPLE_WORDS) // EXAMPLE_WORDS
    sampled = features.values[
        (features.offsets[:-1, None] + word_idx)[sizes > 0]
    ].astype(np.int32)
    return Ragged(
        sampled.ravel(), lengths_to_offsets(sizes * _FEATURES_PER_WORD)
    ).to_binary()


def _fit_scorer(
    buckets: np.ndarray,
    targets: np.ndarray,
    steps: int = 500,
    batch_size: int = 128,
    learning_rate: float = 1.5,
) -> tuple[np.ndarray, float]:
    """Fit logistic regression to soft targets using Adagrad.

    The squared-gradient accumulators start above zero so that words seen once keep small weights.
    """
    weights = np.zeros(NUM_HASH_BUCKETS + 1)
    grad_sq_sums = np.full(NUM_HASH_BUCKETS + 1, 1e-5)
    batches = np.random.default_rng(0).integers(
        max(len(targets), 1), size=(steps, batch_size)
    )
    for batch_indices in batches if len(targets) else ():
        batch_buckets = buckets[batch_indices]
        predicted = sigmoid(
            weights[-1] + weights[batch_buckets].sum(axis=1) / EXAMPLE_WORDS
        )
        errors = (predicted - targets[batch_indices]) / batch_size
        feature_grads = np.repeat(errors / EXAMPLE_WORDS, batch_buckets.shape[1])
        gradient = np.bincount(
            batch_buckets.ravel(), feature_grads, NUM_HASH_BUCKETS + 1
        )
        gradient[-1] = errors.sum()
        nonzero = np.flatnonzero(gradient != 0)
        grad_sq_sums[nonzero] += gradient[nonzero] ** 2
        weights[nonzero] -= (
            learning_rate * gradient[nonzero] / np.sqrt(grad_sq_sums[nonzero])
        )
    return weights[:-1].astype(np.float32), float(weights[-1])
