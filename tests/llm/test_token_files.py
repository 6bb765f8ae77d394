"""Tests for token file round trips, compression efficiency and corruption detection."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from furlong.llm.queries import END_ID, TOKEN_FILE_VOCABULARY
from furlong.llm.ragged import Ragged
from furlong.llm.rans import CorruptData, FrequencyTable
from furlong.llm.slice_cache import TOKEN
from furlong.llm.token_blocks import decode_block, encode_block
from furlong.llm.token_files import read_token_files, write_token_files
from furlong.llm.tokenizing import DocumentTokenizer, vocabulary_path
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer(vocabulary_path(TOKEN_FILE_VOCABULARY), END_ID)


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(1, 10**15), min_size=1, max_size=9), st.integers(0, 1500))
def test_symbols_round_trip_with_any_frequency_table(counts, size):
    table = FrequencyTable.from_counts(np.array(counts))
    symbols = np.random.default_rng(size).integers(len(counts), size=size)
    assert table.decode(*table.encode(symbols), size).tolist() == symbols.tolist()


def test_encoded_size_is_within_three_percent_of_entropy():
    symbols = np.random.default_rng(0).zipf(1.2, 500_000) % 70_000
    counts = np.bincount(symbols)
    table = FrequencyTable.from_counts(counts)
    states, words = table.encode(symbols)
    entropy_bytes = -np.log2(counts[symbols] / len(symbols)).sum() / 8
    assert states.nbytes + words.nbytes < 1.03 * entropy_bytes
    assert (table.decode(states, words, len(symbols)) == symbols).all()


def test_encode_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError, match="no frequency"):
        FrequencyTable.from_counts(np.array([3, 0])).encode(np.array([0, 1]))


def test_decode_detects_corrupt_block_or_wrong_frequency_table():
    table, wrong_table = (
        FrequencyTable.from_counts(np.array([5, 3, last_count]))
        for last_count in (1, 2)
    )
    ids = Ragged(np.arange(60) % 3, np.array([0, 9, 60]))
    block = encode_block(pa.array([4, None]), ids, table)
    assert decode_block(block, table)[0].to_pylist() == [4, None]
    bit_flipped = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for payload, decode_table in [
        (block, wrong_table),
        (block[:-1], table),
        *((b, table) for b in bit_flipped),
    ]:
        with pytest.raises(CorruptData):
            decode_block(payload, decode_table)


def test_documents_round_trip_in_doc_id_order(spark, tmp_path, tokenizer, library_ids):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n) for n in range(60))]
    rows = [((i * 37) % 101 - 50, text) for i, text in enumerate(texts)]
    rows += [(None, "no id"), (2**62, "far"), *[(500, "repeated")] * 40]
    docs_df = add_conflicting_columns(documents(spark, rows), "ids", "row")
    output_dir = tmp_path / "a corpus é"
    write_token_files(
        docs_df, tokenizer, str(output_dir), shard_tokens=3000, block_tokens=500
    )

    actual = collect_sorted_rows(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "n_tokens", "ids"
    )
    starts, doc_ids, token_counts, token_buffers = zip(*actual)
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected = [library_ids(TOKEN_FILE_VOCABULARY, text) for _, text in rows]
    assert list(doc_ids) == [doc_id for doc_id, _ in rows]
    assert [
        np.frombuffer(buffer, TOKEN).tolist() for buffer in token_buffers
    ] == expected
    assert (token_counts, starts) == (
        tuple(map(len, expected)),
        (0, *accumulate(token_counts[:-1])),
    )
    shards = sorted(output_dir.glob("*.tok"))
    assert 1 < len(shards) < spark.read.parquet(str(output_dir / "index")).count()

    shards[0].write_bytes(shards[0].read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptData"):
        read_token_files(spark, str(output_dir)).collect()
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, tokenizer, str(output_dir))


def test_empty_input_produces_empty_corpus(spark, tmp_path, tokenizer):
    write_token_files(documents(spark, []), tokenizer, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
