"""Test that each corpus pipeline stage removes only the content it targets."""

from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from furlong.llm.queries import PACKING_VOCABULARY
from furlong.llm.slice_cache import TOKEN
from furlong.runtime import scratch_path
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    generate_text,
    add_conflicting_columns,
)

BOILERPLATE_LINE = "Share this page with your friends."


def run(spark, tmp_path, rows: list):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    return corpus_pipeline.run(spark, str(tmp_path))


def test_packs_only_clean_deduplicated_texts(spark, tmp_path, library_ids):
    clean_texts = [generate_text(n, 100 + 10 * n) for n in range(60)]
    texts = [
        f"{text}\n{BOILERPLATE_LINE}" if i % 2 else text
        for i, text in enumerate(clean_texts)
    ]
    texts += [
        clean_texts[1],
        clean_texts[2] + " One more sentence.",
        *map(junk, range(4)),
        *EDGE_CASE_TEXTS,
    ]
    texts += [clean_texts[4]] * 15
    rows = [(i, text, "en", f"site{i % 23}") for i, text in enumerate(texts)]
    actual = {}
    for doc_id, _, ids in collect_sorted_rows(
        run(spark, tmp_path, rows + rows[:3]), "doc_id", "piece", "ids"
    ):
        actual.setdefault(doc_id, []).extend(np.frombuffer(ids, TOKEN).tolist())
    assert actual == {
        i: library_ids(PACKING_VOCABULARY, text) for i, text in enumerate(clean_texts)
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert run(spark, tmp_path, []).isEmpty()


def test_scratch_dir_retains_only_stage_outputs(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": 2})
    scratch_dir = Path(scratch_path(spark, "any").removeprefix("file:")).parent
    existing_paths = set(scratch_dir.glob("*"))
    assert collect_sorted_rows(
        run(spark, tmp_path, [generate_text(1), generate_text(1)]), "doc_id"
    ) == [(0,)]
    new_prefixes = {
        path.name.partition("-")[0]
        for path in set(scratch_dir.glob("*")) - existing_paths
    }
    assert new_prefixes - {"code"} == {name for name, _ in corpus_pipeline.STAGES}


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_and_extra_columns(spark, name, apply_stage):
    rows = [(None, None), (1, ""), (2, generate_text(1)), (2, generate_text(1))]
    docs = add_conflicting_columns(
        documents(spark, rows), "kept", "score", "n_removed", "ids", "length"
    )
    result_df = apply_stage(spark, docs, "")
    assert name == "packing" or result_df.dtypes == documents(spark, []).dtypes
    expected_ids = {
        "quality_rules": [2, 2],
        "quality_classifier": [2, 2],
        "near_duplicates": [None, 1, 2],
    }
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
    ] == expected_ids.get(name, [None, 1, 2, 2])
