"""Test that byte-level BPE matches tiktoken's token IDs and decodes to the original text."""

import sys
from itertools import accumulate, pairwise, product

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from furlong.llm import bpe
from furlong.llm.pretokenizer import Pretokenizer
from furlong.llm.queries import RANKS_FILE
from furlong.llm.tokenizing import vocabulary_path
from tests.builders import make_dataframe, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    batch,
    documents,
    generate_text,
    add_conflicting_columns,
)

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHARACTERS = st.sampled_from("' \n\tstrevmld") | st.characters(codec="utf-8")


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(vocabulary_path(RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.Encoder(ranks)


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'slx1. \n", repeat=length)
    ]
    text_batch = batch(texts)
    offsets = Pretokenizer().slice_offsets(text_batch).tolist()
    joined = "".join(texts)
    find_matches = regex.compile(PRETOKENIZE_PATTERN).findall
    assert [joined[start:end] for start, end in pairwise(offsets)] == [
        m for text in texts for m in find_matches(text)
    ]


@settings(deadline=None)
@given(st.lists(st.text(CHARACTERS), min_size=1))
def test_token_ids_match_tiktoken(encoder, library, texts):
    actual = encoder.encode(batch(texts)).field("ids").to_pylist()
    assert actual == [library.encode_ordinary(text) for text in texts]


def test_character_classes_match_tiktoken_across_unicode_blocks(encoder, library):
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode, 5)]
    text = "".join(
        f"{chr(code_point)}'s " for code_point in code_points if code_point < 0x33000
    )
    assert encoder.encode(batch([text])).field("ids").to_pylist() == [
        library.encode_ordinary(text)
    ]


def test_edge_case_and_duplicate_texts_round_trip(spark, ranks, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 60_000), "again", "again"]
    docs = add_conflicting_columns(
        documents(spark, texts), "ids", "OFFSETS", "decoded", "fields"
    )
    decoded_df = bpe.decode(bpe.encode(docs, ranks), ranks)
    actual = collect_sorted_rows(
        decoded_df, "doc_id", "ids", "offsets", "decoded", "fields"
    )
    for text, (_, ids, offsets, decoded, passthrough) in zip(
        texts, actual, strict=True
    ):
        assert ids == library.encode_ordinary(text or "")
        assert (
            offsets
            == [*accumulate(map(len, library.decode_tokens_bytes(ids)), initial=0)][:-1]
        )
        assert (decoded, passthrough) == ((text or "").encode(), "mine")


def test_invalid_utf8_becomes_replacement_character(spark, ranks):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert collect_sorted_rows(
        bpe.decode(bpe.encode(invalid_df, ranks), ranks), "decoded"
    ) == [("a�b".encode(),)]


def test_decode_handles_empty_and_null_input_and_rejects_unknown_ids(spark, ranks):
    assert bpe.decode(bpe.encode(documents(spark, []), ranks), ranks).collect() == []
    null_ids_df = make_dataframe(spark, "ids ARRAY<INT>", [(None,)])
    assert collect_sorted_rows(bpe.decode(null_ids_df, ranks), "decoded") == [(b"",)]
    with pytest.raises(PythonException, match="Index"):
        bpe.decode(
            make_dataframe(spark, "ids ARRAY<INT>", [([10**6],)]), ranks
        ).collect()
