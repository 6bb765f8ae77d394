"""Test that fingerprints are compact, content-defined and distinguish edits from unrelated text."""

from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from furlong.llm.fingerprints import (
    MAX_PIECES,
    TARGET_PIECES,
    compare_fingerprints,
    edit_distance,
    fingerprint,
    fingerprint_texts,
    fingerprint_similarity,
)
from tests.builders import make_dataframe, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    batch,
    documents,
    generate_text,
    add_conflicting_columns,
)

# Synthetic degenerate inputs.
REPETITIVE_TEXTS = {
    "word": "Retionly " * 900,
    "word that ends a piece": "anndthon " * 1_200,
    "line": f"{generate_text(3, 12)}\n" * 100,
    "separator": "".join(f"{i} | ------- | " for i in range(500)),
    "letter": "x" * 8_000,
}


def fingerprints(*texts) -> list[str]:
    return fingerprint_texts(batch(texts)).to_pylist()


@cache
def plain_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    if a[0] == b[0]:
        return plain_distance(a[1:], b[1:])
    return 1 + min(plain_distance(a[1:], b), plain_distance(a, b[1:]))


@given(st.text("abc", max_size=20), st.text("abc", max_size=20))
def test_edit_distance_matches_recursive_reference(first, second):
    assert edit_distance(first, second) == plain_distance(first, second)


def test_fingerprint_is_compact_and_batch_independent():
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 3**n) for n in range(11))]
    batched = fingerprints(*texts)
    assert batched == [fingerprints(text)[0] for text in texts]
    assert batched[:2] == ["3::", "3::"] and max(map(len, batched)) < 210


@pytest.mark.parametrize("words", [100, 1_000, 30_000])
def test_similarity_decreases_with_edited_fraction(words):
    text = generate_text(1, words)
    other_text = generate_text(2, words)
    half = len(text) // 2
    edited_texts = (
        "A new opening. " + text,
        text[:half] + other_text[:half],
        other_text,
    )
    original, *edited = fingerprints(text, *edited_texts)
    shifted, half_replaced, unrelated = (
        compare_fingerprints(original, fp) for fp in edited
    )
    assert 1 > shifted > 0.85 and 0.8 > half_replaced > 0.3 and unrelated == 0
    assert [compare_fingerprints(fp, original) for fp in edited] == [
        shifted,
        half_replaced,
        unrelated,
    ]


@pytest.mark.parametrize("opening", REPETITIVE_TEXTS.values(), ids=REPETITIVE_TEXTS)
def test_shared_repetitive_first_half_gives_partial_similarity(opening):
    texts = [opening[:4_000] + generate_text(seed, 1_000)[:4_000] for seed in (1, 2)]
    original, half_replaced = fingerprints(*texts)
    assert 0.8 > compare_fingerprints(original, half_replaced) > 0.3
    assert max(len(original), len(half_replaced)) < 210


@pytest.mark.parametrize("text", REPETITIVE_TEXTS.values(), ids=REPETITIVE_TEXTS)
def test_repetitive_text_keeps_signature_length_and_tolerates_shift(text):
    original, shifted = fingerprints(text, "A new opening. " + text)
    assert TARGET_PIECES // 2 <= len(original.split(":")[1]) <= MAX_PIECES
    assert 1 > compare_fingerprints(original, shifted) > 0.85


def test_block_size_doubles_when_max_pieces_is_exceeded(monkeypatch):
    block_size, fine, coarse = fingerprints(generate_text(1, 1_000))[0].split(":")
    monkeypatch.setattr("furlong.llm.fingerprints.MAX_PIECES", len(fine) - 1)
    assert fingerprints(generate_text(1, 1_000))[0].startswith(
        f"{2 * int(block_size)}:{coarse}:"
    )


def test_only_compatible_block_sizes_are_compared():
    signature = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJ"
    assert compare_fingerprints(f"6:0:{signature}", f"12:{signature}:1") == 1
    assert (
        compare_fingerprints(
            f"6:{signature}:{signature}", f"24:{signature}:{signature}"
        )
        == 0
    )


def test_column_functions_handle_null_empty_and_duplicate_texts(spark):
    texts = [None, "", generate_text(1), generate_text(1)]
    docs = add_conflicting_columns(documents(spark, texts), "own")
    docs = docs.withColumn("own", fingerprint(spark, "text"))
    assert [fp for _, fp in collect_sorted_rows(docs, "doc_id", "own")] == fingerprints(
        *texts
    )
    assert documents(spark, []).select(fingerprint(spark, "text")).collect() == []

    empty_fp, text_fp = fingerprints("", generate_text(1))
    pairs_df = make_dataframe(
        spark,
        "a STRING, b STRING",
        [(empty_fp, empty_fp), (empty_fp, text_fp), (None, text_fp)],
    )
    assert [
        row[0]
        for row in pairs_df.select(fingerprint_similarity(spark, "a", "b")).collect()
    ] == [1, 0, None]
