"""Tests that cached per-word tokenization matches the reference tokenizer."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from furlong.llm import slice_cache
from furlong.llm.queries import END_ID, PACKING_VOCABULARY, TOKEN_FILE_VOCABULARY
from furlong.llm.slice_cache import SliceCache
from furlong.llm.tokenizing import DocumentTokenizer, vocabulary_path
from tests.llm.texts import EDGE_CASE_TEXTS, batch, generate_text

CHARACTERS = st.sampled_from("  \n\t'.,<=sAéß̸́ \u0085 \x1c1") | st.characters(
    codec="utf-8"
)


@pytest.fixture(scope="module", params=[PACKING_VOCABULARY, TOKEN_FILE_VOCABULARY])
def assert_same_ids(request, library_ids):
    tokenizer = DocumentTokenizer(vocabulary_path(request.param), END_ID)

    def assert_matches_reference(texts: list) -> None:
        actual = tokenizer.encode(batch(texts)).to_lists().to_pylist()
        assert actual == [library_ids(request.param, text) for text in texts]

    return assert_matches_reference


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(CHARACTERS)))
def test_token_ids_match_reference_for_arbitrary_text(assert_same_ids, texts):
    assert_same_ids(texts)


def test_token_ids_match_reference_for_edge_cases_and_unicode(assert_same_ids):
    assert_same_ids(
        [*EDGE_CASE_TEXTS, generate_text(1, lang="fr"), generate_text(2, lang="ru")]
    )
    assert_same_ids(
        [f" {char}b a{char}, {char} {char}  {char}." for char in map(chr, range(0x600))]
    )


def test_cache_eviction_preserves_token_ids():
    cache = SliceCache(max_bytes=1000)
    miss_counts = []

    def encode_lengths(slices: list[bytes]) -> list[bytes]:
        miss_counts.append(len(slices))
        return [len(text_slice).to_bytes(4, "little") for text_slice in slices]

    texts = batch(["x" * size for size in range(1, 40)])
    for _ in range(2):
        assert cache.encode(
            texts, texts.offsets, encode_lengths
        ).values.tolist() == list(range(1, 40))
    assert 30 < miss_counts[1] < miss_counts[0]


def encode_as_bytes(cache: SliceCache, words: list[str]) -> set[str]:
    """Assert that each word encodes to one token ID per byte, and return the cache misses."""
    cache_misses = set()

    def encode_slices(slices: list[bytes]) -> list[bytes]:
        cache_misses.update(text_slice.decode() for text_slice in slices)
        return [text_slice.decode().encode("utf-32-le") for text_slice in slices]

    texts = batch(words)
    actual = cache.encode(texts, texts.offsets, encode_slices).to_lists().to_pylist()
    assert actual == [list(word.encode()) for word in words]
    return cache_misses


@settings(deadline=None)
@given(
    st.integers(0, 2000), st.lists(st.lists(st.text("abc", min_size=1, max_size=12)))
)
def test_token_ids_are_independent_of_cache_size(max_bytes, batches):
    cache = SliceCache(max_bytes)
    for words in batches:
        encode_as_bytes(cache, words)


def test_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        slice_cache, "hash_spans", lambda _, __, lengths: lengths.astype("uint64")
    )
    cache = SliceCache()
    for words in (["ab", "cd"], ["cd", "ef", "abc"], ["ab", "ef", "cd", "abd"]):
        encode_as_bytes(cache, words)


def test_full_cache_evicts_least_recently_used_words():
    cache = SliceCache(max_bytes=4000)
    for step in range(20):
        encode_as_bytes(cache, [f"old{step}{n}" for n in range(5)])
    assert encode_as_bytes(cache, ["der", "die"]) == {"der", "die"}
    for step in range(20):
        rare_words = {f"new{step}{n}" for n in range(5)}
        assert encode_as_bytes(cache, ["der", "die", *rare_words]) == rare_words
    assert encode_as_bytes(cache, ["der", "old00"]) == {"old00"}


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(PACKING_VOCABULARY)))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    tokenizer.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="independently"):
        DocumentTokenizer(tmp_path / "other.json", END_ID)
