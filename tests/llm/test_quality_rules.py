"""Test text statistics against a Python reference, and outlier detection on injected outliers."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from furlong.llm.covariance import (
    chi_squared_quantile,
    fit_robust_covariance,
    find_min_determinant_subset,
)
from furlong.llm.quality_rules import (
    OutlierRule,
    drop_outliers,
    flag_outliers,
    add_text_statistics,
)
from furlong.llm.text_statistics import measure_texts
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


def compute_reference_counts(text: str) -> dict:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_dup_line_words": len(words)
        - sum(len(split_words(line)) for line in set(lines)),
        "n_sentence_ends": sum(word[-1] in ".!?" for word in words),
    }


@settings(deadline=None)
@example(EDGE_CASE_TEXTS * 2)
@given(st.lists(st.none() | st.text("aaé#.   \n\n\r", max_size=50), max_size=5))
def test_counts_match_python_reference(texts):
    for text, actual in zip(
        texts, measure_texts(batch(texts)).to_pylist(), strict=True
    ):
        assert actual.items() >= compute_reference_counts(text or "").items()


@pytest.mark.parametrize("seed", range(5))
def test_min_determinant_subset_matches_brute_force(seed):
    points = np.random.default_rng(seed).normal(size=(12, 2))
    floor = np.full(2, 1e-6)
    points[:3] += 6
    expected = min(
        combinations(range(12), 9),
        key=lambda s: np.linalg.det(np.cov(points[list(s)].T)),
    )
    assert sorted(find_min_determinant_subset(points, floor, support=0.75)) == list(
        expected
    )


def test_robust_covariance_tolerates_one_third_outliers():
    true_covariance = np.array([[1, 0.8], [0.8, 1]])
    points = np.random.default_rng(0).multivariate_normal([0, 0], true_covariance, 6000)
    points[:2000] = [3, -3] + 0.3 * points[:2000]
    center, covariance = fit_robust_covariance(points, np.full(2, 0.01), support=0.6)
    assert center == pytest.approx([0, 0], abs=0.06) and covariance == pytest.approx(
        true_covariance, abs=0.1
    )
    assert chi_squared_quantile(0.025, 7) == pytest.approx(16.01, abs=0.03)


def make_symbol_heavy_text(seed) -> str:
    return " ".join(
        f"${word}" if i % 3 else word
        for i, word in enumerate(split_words(generate_text(seed)))
    )


@pytest.mark.usefixtures("broadcast_limit")
def test_flags_outliers_per_language_and_source(spark):
    inliers = [(generate_text(n, 60 + n), "en", "news") for n in range(200)]
    inliers += [(make_symbol_heavy_text(n), "en", "shop") for n in range(50)]
    inliers += [(generate_text(1, 20_000), "en", "news")]
    inliers += [(generate_text(2), "en", None), (generate_text(3, 99, "de"), None, "x")]
    outliers = [(junk(n), "en", "news") for n in range(20)] + [
        (junk(0), "en", "news")
    ] * 400
    outliers += [
        (make_symbol_heavy_text(1), "en", "news"),
        (generate_text(1), "en", "shop"),
        (junk(1), None, None),
    ]
    docs = documents(spark, [(i, *row) for i, row in enumerate(inliers + outliers)])
    docs = add_conflicting_columns(
        docs, "kept", "norm", "n_words", "vector", "scope", "center"
    )
    flagged_df = flag_outliers(
        add_text_statistics(docs).drop("text"), OutlierRule(shard_rows=100)
    )
    actual = [
        row[1:] for row in collect_sorted_rows(flagged_df, "doc_id", "kept", "norm")
    ]
    assert actual == [(True, "mine")] * len(inliers) + [(False, "mine")] * len(outliers)


def test_small_corpus_uses_only_base_rules(spark):
    unique_words = [f"w{i}" for i in range(100)]
    half_repeated_text = " ".join(unique_words[:75] + unique_words[:25])
    texts = [
        None,
        "",
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
        half_repeated_text,
    ]
    flagged_df = flag_outliers(
        add_text_statistics(documents(spark, [*texts, half_repeated_text + " w25"]))
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            flagged_df, "doc_id", "base_failed", "kept", "distance"
        )
    ]
    expected_failures = [True, True, True, False, False, True]
    assert actual == [(failed, not failed, None) for failed in expected_failures]


def test_drop_outliers_preserves_columns_and_handles_empty_input(spark):
    rows = [(None, generate_text(0))] * 2 + [(n, generate_text(n)) for n in range(60)]
    docs = add_conflicting_columns(
        documents(spark, [*rows, (99, junk(0)), (98, None)]), "counts", "n_words"
    )
    filtered_df = drop_outliers(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "n_words") == [
        (*row, "mine") for row in rows
    ]
    assert drop_outliers(documents(spark, [])).isEmpty()
