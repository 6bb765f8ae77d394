"""Test built-in text queries on an export against reference SQL, libraries and held-out labels."""

import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest

from furlong.crosscheck import expected_sql
from furlong.llm import queries
from furlong.llm.slice_cache import TOKEN
from furlong.runtime import materialize
from furlong.sources.dataset import read_table
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows, run_duckdb_query


@pytest.fixture(scope="module")
def texts(spark, export) -> dict[int, str]:
    return dict(
        collect_sorted_rows(
            read_table(spark, export, "documents"), "doc_id", "nvl(text, '')"
        )
    )


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, TOKEN))


def get_retention_rate(labelled_df, quality: int) -> float:
    return (
        labelled_df.filter(f"quality = {quality}")
        .selectExpr("avg(int(kept))")
        .first()[0]
    )


@pytest.mark.parametrize(
    "name", ["similar_documents", "texts_without_boilerplate", "archived_pages"]
)
def test_query_matches_reference_sql(spark, export, name):
    actual = getattr(queries, name)(spark, export).toArrow()
    assert_same_rows(actual, run_duckdb_query(export, expected_sql(name)))


def test_bpe_round_trip_preserves_texts(spark, export, texts):
    actual = collect_sorted_rows(
        queries.bpe_round_trip(spark, export), "doc_id", "decoded_sha256"
    )
    assert actual == [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in texts.items()
    ]


def test_predicts_language_of_held_out_documents(spark, export):
    docs = read_table(spark, export, "documents").dropna(subset=["text", "lang"])
    predictions_df = queries.predicted_languages(spark, export).join(docs, "doc_id")
    actual = collect_sorted_rows(
        predictions_df, "doc_id", "held_out", "lang_pred = lang"
    )
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, is_held_out, _ in actual
    )
    assert (
        np.mean([is_correct for _, is_held_out, is_correct in actual if is_held_out])
        > 0.97
    )


def test_quality_rules_match_reference_sql_and_labels(spark, export):
    flagged_df = materialize(queries.quality_verdicts(spark, export))
    expected_counts = run_duckdb_query(export, expected_sql("base_quality_counts"))
    assert_same_rows(flagged_df.drop("kept", "distance").toArrow(), expected_counts)
    labelled_df = flagged_df.filter("NOT base_failed").join(
        read_table(spark, export, "labels"), "doc_id"
    )
    assert (
        get_retention_rate(labelled_df, quality=1) > 0.99
        and get_retention_rate(labelled_df, quality=0) < 0.05
    )


def test_quality_classifier_matches_held_out_labels(spark, export):
    scored_df = queries.quality_scores(spark, export).filter("score > 0")
    labelled_df = scored_df.join(read_table(spark, export, "labels"), "doc_id")
    assert (
        get_retention_rate(labelled_df, quality=1) > 0.99
        and get_retention_rate(labelled_df, quality=0) < 0.05
    )


def test_packing_preserves_all_tokens_with_high_fill_rate(
    spark, export, texts, library_ids
):
    ids = {
        doc_id: library_ids(queries.PACKING_VOCABULARY, text)
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, export).collect()
    assert all(
        p.ids_crc32 == checksum(ids[p.doc_id][p.start :][: p.length]) for p in pieces
    )
    n_tokens = sum(p.length for p in pieces)
    n_sequences = len({p.sequence_id for p in pieces})
    assert (
        n_tokens
        == sum(map(len, ids.values()))
        > 0.99 * n_sequences * queries.SEQUENCE_TOKENS
    )


def test_token_files_match_reference_tokenizer(spark, export, texts, library_ids):
    ids = [library_ids(queries.TOKEN_FILE_VOCABULARY, text) for text in texts.values()]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert collect_sorted_rows(queries.stored_tokens(spark, export)) == list(expected)
