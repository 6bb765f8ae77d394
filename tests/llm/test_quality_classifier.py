"""Test the label model's accuracy estimates and the weakly supervised classifier on unseen text."""

import numpy as np
import pytest

from furlong.llm.quality_classifier import (
    classify,
    drop_low_quality,
    train_quality_model,
)
from furlong.llm.weak_labels import (
    BAD,
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
)
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    batch,
    documents,
    junk,
    generate_text,
    add_conflicting_columns,
    split_words,
)

CLEAN_TEXTS = [
    generate_text(n, 20 + n, lang) for n in range(120) for lang in ("en", "fr")
]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [*CLEAN_TEXTS, *map(junk, range(60)), *EDGE_CASE_TEXTS])
    noisy_labeller = LabellingFunction("careless", BAD, "n_words % 3 = 1")
    return train_quality_model(
        add_conflicting_columns(docs, "votes", "draw"),
        [*LABELLING_FUNCTIONS, noisy_labeller],
        250,
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.8, 0.65, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], (200_000, 1))
    votes = np.where(rng.random((200_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    model_accuracy = np.mean(
        (label_model.posterior(votes) > 0.5) == (true_labels[:, 0] > 0)
    )
    assert (
        model_accuracy
        > np.mean((votes.sum(axis=1) > 0) == (true_labels[:, 0] > 0)) + 0.05
    )


def test_noisy_labelling_function_gets_chance_level_accuracy(model):
    assert (
        model.accuracies["careless"] == 0.5 and model.accuracies["symbol_heavy"] > 0.8
    )


def test_drops_only_low_quality_unseen_texts(spark, model):
    clean_texts = [
        generate_text(f"unseen {n}", 30 + 9 * n, lang)
        for n in range(20)
        for lang in ("en", "de")
    ]
    docs = add_conflicting_columns(
        documents(spark, [*clean_texts, *map(junk, range(100, 140))]), "score"
    )
    filtered_df = drop_low_quality(docs, model)
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (i, "mine") for i in range(len(clean_texts))
    ]


def test_score_uses_full_text_not_just_prefix(model):
    prefix = generate_text(1, 2000)
    full_text = " ".join([prefix, *map(junk, range(200, 400))])
    prefix_score, full_score = model.score(batch([prefix, full_text])).to_pylist()
    assert prefix_score > 0.5 > full_score


def test_edge_case_and_duplicate_texts_get_valid_scores(spark, model):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "score", "kept", "fields"
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(classify(docs, model), "doc_id", "score", "kept")
    ]
    assert actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :]
    for text, (score, is_kept) in zip(EDGE_CASE_TEXTS, actual):
        assert 0 <= score <= bool(split_words(text)) and is_kept == (score >= 0.5)


def test_clean_corpus_retains_all_documents(spark):
    docs = documents(spark, CLEAN_TEXTS)
    assert drop_low_quality(docs, train_quality_model(docs)).count() == len(CLEAN_TEXTS)


def test_empty_corpus_produces_neutral_model(spark):
    empty_model = train_quality_model(documents(spark, []))
    assert empty_model.score(batch(["some words", None])).to_pylist() == [0.5, 0]
    assert classify(documents(spark, []), empty_model).isEmpty()
