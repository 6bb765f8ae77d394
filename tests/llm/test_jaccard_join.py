"""Test the Jaccard similarity join against a brute-force, all-pairs reference."""

import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furlong.llm import jaccard_join
from furlong.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from furlong.llm.prefixes import (
    MAX_MATCHES,
    JaccardThreshold,
    PrefixSearch,
    choose_required_matches,
)
from furlong.llm.ragged import Ragged, lengths_to_offsets
from furlong.llm.shingle_ranks import frequency_class, make_tokens
from tests.builders import collect_sorted_rows
from tests.faults import losing_shuffle_output
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_shingles(text: str | None, width: int) -> set:
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_by_brute_force(sets: list[set], threshold_percent: int) -> list[int]:
    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (
            labels[i] != labels[j]
            and left
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def assert_matches_brute_force(
    spark, texts: list, similarity: SimilarityConfig
) -> None:
    sets = [make_shingles(text, similarity.width) for text in texts]
    expected = zip(
        range(len(sets)),
        map(len, sets),
        cluster_by_brute_force(sets, similarity.percent),
    )
    assert collect_sorted_rows(
        cluster_near_duplicates(documents(spark, texts), similarity)
    ) == list(expected)


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = split_words(text)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"w{rng.randrange(9)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_near_duplicate_texts(seed: int) -> list:
    """Generate edit chains, dense clusters, and texts with a shared passage or tiny vocabulary."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for chain_id in range(10):
        texts.append(generate_text(chain_id, rng.choice([4, 12, 40, 300])))
        for _ in range(6):
            texts.append(apply_random_edits(texts[-1] + " end", rng, rng.randint(0, 2)))
    texts += [
        apply_random_edits(generate_text("crowd", 70), rng, rng.randint(1, 4))
        for _ in range(120)
    ]
    texts += [
        generate_text("passage", 60) + " " + generate_text(n, rng.randint(1, 14))
        for n in range(30)
    ]
    texts += [" ".join(rng.choices("aAb", k=rng.randint(1, 12))) for _ in range(40)]
    return rng.sample(texts, len(texts))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 13), min_size=1), min_size=1, max_size=12),
    st.sampled_from([30, 50, 80, 90, 100]),
    st.randoms(),
)
def test_prefix_search_is_exact_for_any_required_match_count(
    sets, threshold_percent, rng
):
    threshold = JaccardThreshold(threshold_percent)
    frequency = Counter(item for items in sets for item in items)
    shared_tokens = [
        sorted(100 * frequency[x] + x for x in items if frequency[x] > 1)
        for items in sets
    ]
    tokens = Ragged(
        np.array(sum(shared_tokens, []), np.int64),
        lengths_to_offsets(list(map(len, shared_tokens))),
    )
    sizes = np.array(list(map(len, sets)))
    required_matches = [
        rng.randint(1, min(MAX_MATCHES, int(overlap)))
        for overlap in threshold.least_overlap(sizes)
    ]
    actual = PrefixSearch(
        tokens, sizes, np.array(required_matches), threshold
    ).merge_labels(np.arange(len(sets)))
    assert actual.tolist() == cluster_by_brute_force(sets, threshold_percent)


def test_prefix_extends_only_over_rare_tokens():
    frequencies = [
        [2] * n_rare + [5000] * (100 - n_rare) for n_rare in (11, 12, 13, 100)
    ]
    tokens = make_tokens(
        frequency_class(np.concatenate(frequencies)), 0, np.arange(400)
    )
    required_matches = choose_required_matches(
        Ragged(tokens, np.arange(0, 401, 100)), np.full(4, 100), JaccardThreshold(90)
    )
    assert required_matches.tolist() == [1, 2, 3, MAX_MATCHES]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 90),
        SimilarityConfig(5, 80, chunk_weight=2500),
        SimilarityConfig(1, 60, chunk_weight=900),
    ],
    ids=str,
)
def test_clusters_match_brute_force(spark, similarity):
    assert_matches_brute_force(
        spark, make_near_duplicate_texts(similarity.width), similarity
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 90), SimilarityConfig(2, 70, chunk_weight=4000)],
    ids=str,
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, similarity):
    texts = make_near_duplicate_texts(similarity.width)
    representatives = {}
    sets = [frozenset(make_shingles(text, similarity.width)) for text in texts]
    expected_members = [
        (i, representatives.setdefault(shingles, i) if shingles else i)
        for i, shingles in enumerate(sets)
    ]
    expected_pairs = [
        (left_id, right_id, len(left & right) / len(left | right))
        for (left, left_id), (right, right_id) in combinations(
            representatives.items(), 2
        )
        if 100 * len(left & right) >= similarity.percent * len(left | right)
    ]
    actual = find_similar_pairs(documents(spark, texts), similarity)
    assert collect_sorted_rows(actual.members) == expected_members
    assert collect_sorted_rows(actual.pairs) == expected_pairs != []


def test_similar_pairs_handle_null_ids_duplicate_ids_and_empty_input(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c d"),
        (2, "a b c d e"),
        (2, "A b c d e"),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*rows, (3, None)]), "low", "node", "representative"
    )
    actual = find_similar_pairs(docs, SimilarityConfig(1, 60))
    assert collect_sorted_rows(actual.members) == [
        (None, None),
        (1, 1),
        (1, 1),
        (2, 2),
        (2, 2),
        (3, 3),
    ]
    assert collect_sorted_rows(actual.pairs) == [(1, 2, 0.8)]
    empty_result = find_similar_pairs(documents(spark, []))
    assert empty_result.members.isEmpty() and empty_result.pairs.isEmpty()


def test_clustering_recovers_from_lost_shuffle_output(spark):
    with losing_shuffle_output(spark) as fault_job_ids:
        assert_matches_brute_force(
            spark, make_near_duplicate_texts(7), SimilarityConfig(3, 90)
        )
    assert len(fault_job_ids) > 1


def test_dense_cluster_takes_linear_work_with_bounded_tile_sizes(spark, monkeypatch):
    original_search = jaccard_join._search
    tile_sizes = []

    def search_spy(tiles, *args):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy("group", "tile").count().collect()
        )
        return original_search(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    docs = documents(
        spark, [f"{generate_text('crowd', 100)} number {n}" for n in range(1500)]
    )
    clusters_df = cluster_near_duplicates(docs, SimilarityConfig(chunk_weight=15_000))
    assert collect_sorted_rows(clusters_df.select("component_id").distinct()) == [(0,)]
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 3 * 1500


def test_clustering_uses_inclusive_threshold_and_handles_edge_case_ids(spark):
    nine_words = "a b c d e f g h i"
    rows = [
        (-5, nine_words),
        (2**62, nine_words + " j"),
        (3, nine_words + " k l"),
        (None, nine_words),
    ]
    rows += [(7, "x y"), (7, "x y"), (7, "z"), (8, "Z")]
    docs = add_conflicting_columns(
        documents(spark, rows), "size", "digest", "component_id", "high"
    )
    assert collect_sorted_rows(
        cluster_near_duplicates(docs, SimilarityConfig(1, 90))
    ) == [
        *((None, 9, None), (-5, 9, -5), (3, 11, 3)),
        *((7, 1, 7), (7, 2, 7), (7, 2, 7), (8, 1, 7), (2**62, 10, -5)),
    ]


@pytest.mark.usefixtures("broadcast_limit")
def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1)
    other_text = generate_text(2)
    expected = [
        (None, text),
        (1, text + " more"),
        (4, other_text),
        (5, None),
        (6, None),
    ]
    docs = documents(
        spark,
        [(2, text), (3, text.upper()), (4, other_text), (4, other_text), *expected],
    )
    docs = add_conflicting_columns(docs, "stays", "rank", "n")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "rank") == [
        (*row, "mine") for row in expected
    ]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
