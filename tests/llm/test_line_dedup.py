"""Test that lines are removed by distinct site count, regardless of their frequency per site."""

import pytest

from furlong.llm.line_dedup import find_boilerplate, remove_lines
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


@pytest.mark.usefixtures("broadcast_limit")
def test_removes_only_lines_meeting_site_threshold(spark):
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    cases = [
        ((None, "Share\nno id", None, None), ("no id", 2, 1)),
        ((1, "Share\nown\n\nShare\nOn two\n", None, "a"), ("own\n\nOn two\n", 6, 2)),
        (
            (2, "On two\n\nShare\r\nshare\nShare", None, "b"),
            ("On two\n\nShare\r\nshare", 5, 1),
        ),
        ((3, "Share", None, "c"), ("", 1, 1)),
        ((3, "Share", None, "c"), ("", 1, 1)),
        ((4, "On two", None, None), ("On two", 1, 0)),
        ((5, None, None, "c"), (None, 0, 0)),
        ((6, "", None, "c"), ("", 1, 0)),
        ((7, f"{long_text}\nShare", None, "a"), (long_text, 20_001, 1)),
        *(((doc_id, "Menu", None, "a"), ("Menu", 1, 0)) for doc_id in range(8, 40)),
    ]
    docs = documents(spark, [row for row, _ in cases])
    docs = add_conflicting_columns(
        docs, "flags", "digest", "line", "lines", "site", "line_hash", "n_lines"
    )
    cleaned_df = remove_lines(docs, find_boilerplate(docs, min_sites=3))
    actual = collect_sorted_rows(
        cleaned_df, "doc_id", "text", "n_lines", "n_removed", "flags", "digest"
    )
    assert actual == [(row[0], *expected, "mine", "mine") for row, expected in cases]


@pytest.mark.usefixtures("broadcast_limit")
def test_keeps_original_of_syndicated_article_and_removes_all_boilerplate(spark):
    article = generate_text("article", 300)
    unique_text = generate_text("own")
    cases = [
        ((None, article, None, "a"), ""),
        ((-1, article, None, None), ""),
        ((0, f"{unique_text}\nShare", None, "a"), unique_text),
        ((1, f"{article}\nShare", None, "b"), article),
        ((1, f"{article}\nShare", None, "b"), article),
        ((2, f"{article}\nShare", None, "c"), ""),
        ((3, f"Our comment\n{article}", None, "d"), "Our comment"),
        ((4, "half\nown", None, "a"), "own"),
        ((5, "half", None, "b"), ""),
        ((6, "half", None, "c"), ""),
    ]
    docs = add_conflicting_columns(
        documents(spark, [row for row, _ in cases]), "original", "holder"
    )
    cleaned_df = remove_lines(docs, find_boilerplate(docs, min_sites=3))
    actual = collect_sorted_rows(cleaned_df, "doc_id", "text", "original")
    assert actual == [(row[0], text, "mine") for row, text in cases]


def test_site_counts_are_exact_near_threshold(spark):
    site_counts = [100, *range(590, 610), 1500]
    rows = [
        (
            site,
            "\n".join(f"on {n_sites}" for n_sites in site_counts if site < n_sites),
            None,
            f"s{site}",
        )
        for site in range(max(site_counts))
    ]
    actual = collect_sorted_rows(
        find_boilerplate(documents(spark, rows), min_sites=600), "n_sites", "exact"
    )
    exact_counts = [(n_sites, True) for n_sites in range(600, 610)]
    assert actual == [*exact_counts, (pytest.approx(1500, rel=0.1), False)]


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "none"])
def test_texts_without_boilerplate_are_unchanged(spark, texts):
    docs = documents(spark, texts)
    cleaned_df = remove_lines(docs, find_boilerplate(docs))
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == list(enumerate(texts))
