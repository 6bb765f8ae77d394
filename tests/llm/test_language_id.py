"""Test supervised training and full-text prediction for the byte-level language classifier."""

import numpy as np
import pytest

from furlong.llm.byte_network import WINDOW_BYTES, ByteNetwork
from furlong.llm.language_id import identify_languages, train_language_model
from furlong.llm.ragged import Ragged
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
)

LABELLED_ROWS = [
    (n, generate_text(n, 80, lang), lang)
    for n, lang in enumerate([*SYLLABLES] * 8 + ["en"] * 50)
]
INVALID_ROWS = [(1, None, "xx"), (2, "123", "yy"), (None, generate_text(0), None)]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, LABELLED_ROWS + INVALID_ROWS), steps=150
    )


def predictions(spark, model, texts: list) -> list[tuple]:
    docs = add_conflicting_columns(
        documents(spark, texts), "score", "lang_pred", "fields"
    )
    rows = collect_sorted_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    return [row[1:] for row in rows]


def test_gradients_match_finite_differences():
    network = ByteNetwork(3, widths=(2, 3), filters=2)
    length = WINDOW_BYTES - 2
    content = np.random.default_rng(0).integers(256, size=length, dtype=np.uint8)
    window = np.append(content, [32, 32])[:, None]

    def compute_loss() -> float:
        return -np.log(network.predict(Ragged(content, np.array([0, length])))[0, 1])

    parameters = [*network.kernels, network.weights, network.bias]
    for parameter, gradient in zip(
        parameters, network.gradients(window, np.array([1]))
    ):
        max_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        parameter.flat[max_index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient.flat[max_index], rel=0.05
        )


def test_classifies_held_out_texts_including_rare_languages(spark, model):
    assert model.languages == sorted(SYLLABLES)
    languages = list(SYLLABLES) * 25
    texts = [
        generate_text(f"held out {n}", 6 + n, lang) for n, lang in enumerate(languages)
    ]
    assert [lang for lang, _ in predictions(spark, model, texts)] == languages


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    [(lang, score)] = predictions(
        spark, model, [generate_text(1, 15_000) + " " + generate_text(2, 45_000, "de")]
    )
    assert lang == "de" and 0.7 < score < 0.85


def test_text_without_letters_is_undetermined_and_duplicates_get_same_prediction(
    spark, model
):
    actual = predictions(spark, model, EDGE_CASE_TEXTS * 2)
    for text, (lang, score), duplicate_prediction in zip(
        EDGE_CASE_TEXTS, actual, actual[len(EDGE_CASE_TEXTS) :]
    ):
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0.25 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)
        assert duplicate_prediction == (lang, pytest.approx(score, abs=1e-6))


def test_training_is_independent_of_row_order_and_ids(spark, model):
    reversed_rows = [(None, text, lang) for _, text, lang in reversed(LABELLED_ROWS)]
    retrained_model = train_language_model(
        add_conflicting_columns(documents(spark, reversed_rows), "place"), steps=150
    )
    assert (retrained_model.network.weights == model.network.weights).all()


def test_handles_single_language_and_empty_input(spark):
    monolingual_model = train_language_model(documents(spark, LABELLED_ROWS[:1]))
    assert predictions(spark, monolingual_model, ["abc", "1"]) == [
        ("en", 1),
        ("und", 0),
    ]
    empty_model = train_language_model(documents(spark, []))
    assert predictions(spark, empty_model, ["abc"]) == [("und", 0)]
    assert predictions(spark, monolingual_model, []) == []
