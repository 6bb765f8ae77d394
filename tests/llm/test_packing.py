"""Test that sequence packing places every token exactly once and keeps the sequence count low."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from furlong.llm.bin_search import best_fit, improve_packing, pack_bins
from furlong.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from furlong.llm.queries import END_ID, PACKING_VOCABULARY
from furlong.llm.slice_cache import TOKEN
from furlong.llm.tokenizing import DocumentTokenizer, vocabulary_path
from furlong.runtime import materialize
from tests.builders import make_dataframe, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

CAPACITY = 64


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer(vocabulary_path(PACKING_VOCABULARY), END_ID)


def pack_best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    return best_fit(lengths, capacity, np.argsort(-lengths))


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert pack_best_fit_decreasing(np.array([6, 2, 8, 3]), 10).tolist() == [1, 0, 0, 1]


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = np.array([4, 4, 3, 3, 3, 3])
    bins = pack_best_fit_decreasing(lengths, 10)
    assert (bins.max(), improve_packing(lengths, bins, 10).max()) == (2, 1)


def test_local_search_reduces_optimality_gap_of_best_fit():
    rng, optimal_bins = np.random.default_rng(1), 1000
    long_lengths = rng.integers(380, 490, optimal_bins)
    short_lengths = rng.integers(250, (1024 - long_lengths) // 2)
    lengths = np.concatenate(
        [long_lengths, short_lengths, 1024 - long_lengths - short_lengths]
    )
    best_fit_gap = pack_best_fit_decreasing(lengths, 1024).max() + 1 - optimal_bins
    assert pack_bins(lengths, 1024).max() + 1 - optimal_bins < 0.6 * best_fit_gap


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_local_search_respects_capacity_and_never_lowers_sum_of_squared_loads(lengths):
    lengths = np.array(lengths)
    for initial_bins in (
        pack_best_fit_decreasing(lengths, 20),
        np.arange(len(lengths)),
    ):
        before, after = (
            np.bincount(bins, lengths)
            for bins in (initial_bins, improve_packing(lengths, initial_bins, 20))
        )
        assert 0 < after.min() <= after.max() <= 20
        assert len(after) <= len(before) and after @ after >= before @ before


def test_documents_can_be_reconstructed_from_sequences(spark, tokenizer, library_ids):
    exact_fit_text = " a" * (CAPACITY - 1)
    texts = [
        *EDGE_CASE_TEXTS,
        exact_fit_text,
        exact_fit_text + " a",
        *(generate_text(n, n % 40 + 1) for n in range(150)),
    ]
    pieces_df = split_into_pieces(
        add_conflicting_columns(documents(spark, texts), "ids", "start"),
        tokenizer,
        CAPACITY,
    )
    packed_df = materialize(pack_pieces(pieces_df, CAPACITY, pool_pieces=60))
    rows = collect_sorted_rows(
        assemble_sequences(packed_df), "sequence_id", "ids", "length"
    )
    sequences = {
        sequence_id: np.frombuffer(ids, TOKEN).tolist() for sequence_id, ids, _ in rows
    }
    assert all(
        len(sequences[sequence_id]) == length <= CAPACITY
        for sequence_id, _, length in rows
    )

    actual = [[] for _ in texts]
    columns = ("doc_id", "piece", "start", "length", "sequence_id", "offset")
    for doc_id, piece, start, length, sequence_id, offset in collect_sorted_rows(
        packed_df, *columns
    ):
        assert start == len(actual[doc_id]) and (piece == 0 or length == CAPACITY)
        actual[doc_id] += sequences[sequence_id][offset : offset + length]
    assert actual == [library_ids(PACKING_VOCABULARY, text) for text in texts]
    n_tokens = sum(map(len, actual))
    assert (
        sum(map(len, sequences.values())) == n_tokens
        and len(rows) < n_tokens / CAPACITY + 12
    )


def test_packs_rows_with_null_and_duplicate_ids(spark, tokenizer):
    docs = documents(spark, [(None, "a"), (None, None), (7, "a"), (7, "a")])
    pieces_df = add_conflicting_columns(
        split_into_pieces(docs, tokenizer, CAPACITY), "pool", "Offset", "sequence_id"
    )
    packed_df = materialize(pack_pieces(pieces_df, CAPACITY))
    assert collect_sorted_rows(packed_df, "doc_id", "length") == [
        (None, 1),
        (None, 2),
        (7, 2),
        (7, 2),
    ]
    assert collect_sorted_rows(
        packed_df, "count(DISTINCT sequence_id)", "max(offset + length)", "min(pool)"
    ) == [(1, 7, "mine")]


def test_packing_handles_empty_input(spark, tokenizer):
    assert pack_pieces(
        split_into_pieces(documents(spark, []), tokenizer, CAPACITY), CAPACITY
    ).isEmpty()


@pytest.mark.parametrize("length", [None, CAPACITY + 1])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(PythonException, match="needs a length"):
        pack_pieces(
            make_dataframe(spark, "length BIGINT", [(length,)]), CAPACITY
        ).collect()
