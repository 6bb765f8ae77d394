"""Test clustering, pedigree and near-duplicate edge cases against brute-force results."""

import random
from itertools import combinations, pairwise

from furlong.identity.clusters import connected_components
from furlong.identity.near_duplicates import (
    find_candidate_pairs,
    find_near_duplicate_ids,
)
from furlong.identity.pedigree import pedigree_ancestors
from tests.builders import make_dataframe, collect_sorted_rows


def test_connected_components_handles_chain_ring_and_star_graphs(spark):
    nodes = [f"{number:03}" for number in range(160)]
    random.Random(2).shuffle(nodes)
    chain = nodes[:100]
    ring = nodes[100:110]
    star = nodes[110:]
    edges = [
        *pairwise(chain),
        *pairwise(ring + ring[:1]),
        *((star[0], node) for node in star[1:]),
    ]
    edges_df = make_dataframe(
        spark, "high STRING, low STRING", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [
        (node, min(component))
        for component in (chain, ring, star)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == sorted(expected)


def test_ancestors_match_breadth_first_search_on_deep_and_cyclic_pedigrees(spark):
    rng = random.Random(4)
    edges = {(f"N{n}", f"N{n + 1}", True) for n in range(21)} | {("N5", "N5", False)}
    edges |= {(f"N{rng.randrange(20, 40)}", f"N{n}", n % 2 == 0) for n in range(18, 40)}

    def get_ancestor_depths(horse: str, is_sire_side: bool) -> dict:
        depths, depth = {}, 1
        frontier = {
            parent
            for child, parent, side in edges
            if (child, side) == (horse, is_sire_side)
        }
        while frontier:
            depths |= dict.fromkeys(frontier, depth)
            frontier = {
                parent for child, parent, _ in edges if child in frontier
            } - depths.keys()
            depth += 1
        return depths

    expected = []
    for horse in {child for child, _, _ in edges}:
        sire_depths, dam_depths = get_ancestor_depths(horse, True), get_ancestor_depths(
            horse, False
        )
        for ancestor in (sire_depths | dam_depths).keys() - {horse}:
            min_depth = min(
                side[ancestor] for side in (sire_depths, dam_depths) if ancestor in side
            )
            expected.append(
                (
                    horse,
                    ancestor,
                    min_depth,
                    ancestor in sire_depths,
                    ancestor in dam_depths,
                )
            )
    edges_df = make_dataframe(
        spark, "horse_name STRING, ancestor_name STRING, is_sire_side BOOLEAN", [*edges]
    )
    assert collect_sorted_rows(pedigree_ancestors(edges_df)) == sorted(expected)


def bounded_edit_distance(a: str, b: str, max_distance: int = 3) -> int:
    """Return the Levenshtein distance between `a` and `b`, capped at `max_distance`."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b or not max_distance:
        return min(max_distance, len(a) + len(b))
    return 1 + min(
        bounded_edit_distance(*suffixes, max_distance - 1)
        for suffixes in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def test_near_duplicates_match_brute_force_pairs_within_two_edits(spark):
    rng = random.Random(6)
    alphabet = "ABCDEFGH -é🐎"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(0, 2)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randint(0, 1) :]
            )
        return text

    variant_counts_by_length = {1: 10, 3: 25, 12: 3, 40: 40, 41: 3, 129: 50, 400: 3}
    ids = {"Case", "CASE", "cAsE"} | {
        f"H{number}-UNKNOWN-UNKNOWN" for number in range(95, 125)
    }
    for length, num_variants in variant_counts_by_length.items():
        base_id = "".join(rng.choices(alphabet, k=length))
        ids |= {apply_random_edits(base_id) for _ in range(num_variants)} - {""}

    distances = [
        (a, b, bounded_edit_distance(a.upper(), b.upper()))
        for a, b in combinations(sorted(ids), 2)
    ]
    result_df = find_near_duplicate_ids(
        make_dataframe(spark, "horse_id STRING", [(horse_id,) for horse_id in ids] * 2)
    )
    assert collect_sorted_rows(result_df) == [
        pair for pair in distances if pair[2] <= 2
    ]


def test_ids_with_long_common_substring_produce_few_candidate_pairs(spark):
    rng = random.Random(8)
    common_substring = "-DAM OF A LONG NAME" * 10

    def make_random_name() -> str:
        return "".join(rng.choices("AHOVBIPW", k=6))

    texts = [
        make_random_name() + common_substring + make_random_name() for _ in range(2000)
    ]
    texts += [texts[0].replace("LONG", "LUNG", 1), texts[1][1:-1]]
    pairs = collect_sorted_rows(
        find_candidate_pairs(
            make_dataframe(spark, "num BIGINT, text STRING", [*enumerate(texts)])
        )
    )
    assert {(0, 2000), (1, 2001)} <= set(pairs) and len(pairs) < len(texts)
