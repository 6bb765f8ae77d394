"""Tests for the shared array helpers against plain Python reference implementations."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from furlong.llm.words import tokenize, hash_spans, lower_ascii, hash_shingles
from tests.llm.texts import batch, split_words

TEXTS = st.lists(st.none() | st.text("aAb é\0\n\t\x0e ", max_size=40), max_size=6)


@given(TEXTS)
def test_tokenize_matches_word_regex(texts):
    text_batch = batch(texts)
    words = tokenize(text_batch)
    actual = [
        text_batch.values[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in split_words(text)]
    assert words.hashes.lengths.tolist() == [len(split_words(text)) for text in texts]


@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_match_iff_shingles_are_equal(texts, width):
    expected = [
        tuple(words[i : i + width])
        for words in (split_words((text or "").replace("A", "a")) for text in texts)
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = hash_shingles(
        tokenize(lower_ascii(batch(texts))).hashes, width
    ).values.tolist()
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


def test_span_hash_depends_on_every_byte_and_its_position():
    base = "01234567abcdefgh01234567x"
    mutations = [base[:i] + "#" + base[i + 1 :] for i in range(len(base))]
    texts = batch(
        [base, base + "\0", "0123456701234567abcdefghx", "", "\0", *mutations]
    )
    assert len(set(hash_spans(texts.values, texts.offsets[:-1], texts.lengths))) == len(
        texts
    )


@given(TEXTS, st.integers(1, 50), st.integers(1, 4))
def test_parts_cover_all_rows_within_size_limits(texts, max_values, max_rows):
    text_batch = batch(texts)
    parts = [part for _, part in text_batch.parts(max_values, max_rows)]
    rows = [part[row].tobytes() for part in parts for row in range(len(part))]
    assert rows == [(text or "").encode() for text in texts]
    assert all(
        len(p) == 1 or (len(p) <= max_rows and len(p.values) <= max_values)
        for p in parts
    )
    assert text_batch.sums(np.ones(len(text_batch.values))).tolist() == list(
        map(len, rows)
    )
