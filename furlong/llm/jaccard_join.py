"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Shingles are ranked by corpus frequency (`shingle_ranks`). A document whose prefix contains only
   shingles unique to it cannot match and is pruned. Documents with identical shingle sets are
   collapsed into one node.
2. Documents that share a prefix token are assigned to a candidate *group*, keyed by the highest
   `typicality` among them. Similar documents mostly get the same key, so each is shuffled to a few
   groups instead of one per token.
3. A task searches each group with adaptive prefix filtering (the `prefixes` module) and returns
   only enough edges to span the clusters it found. Pairs are never materialized as rows.
4. A group too large for one task is hash-partitioned into chunks in two different ways, which
   connects most of a large near-duplicate cluster in linear work. Any set still outside the group's
   largest cluster is then compared with every chunk, so no match is missed.

These steps are sufficient for clustering. `find_similar_pairs` instead searches every pair of
chunks and returns every verified match.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, posexplode

from furlong.identity.clusters import connected_components
from furlong.llm.prefixes import (
    JaccardThreshold,
    PrefixSearch,
    base_prefix_lengths,
    choose_required_matches,
    take_prefixes,
)
from furlong.llm.ragged import Ragged
from furlong.llm.shingle_ranks import estimated_frequencies, rank_shingles
from furlong.llm.storage import stage
from furlong.llm.words import mix64
from furlong.llm.workers import unique_column_name
from furlong.operators.groups import join_lookup, summarize, top_n_per_group
from furlong.runtime import broadcast_if_small

_PROFILE_SCHEMA = (
    "doc_id long, size long, digest binary, matches long, typicality long,"
    " prefix array<long>, tokens binary"
)
# Fixed per-set overhead added to its token count, so that chunks of tiny sets stay bounded too.
_SET_WEIGHT = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if `100 * intersection >= percent * union` for shingles of `width` words.

    `chunk_weight` is the approximate number of shingles per chunk and only affects partitioning.
    """

    width: int = 5
    percent: int = 80
    chunk_weight: int = 150_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage must be from 1 to 100."
            )


@dataclass(frozen=True)
class SimilarPairs:
    """All matching pairs in a corpus, excluding pairs with identical shingle sets.

    `members` maps each row's `doc_id` to its `representative`, the lowest id with the same shingles.
    `pairs` has one row per matching pair of representatives: `low`, `high` and `similarity`.
    """

    members: DataFrame
    pairs: DataFrame


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the lowest id in its cluster).

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle
    width forms a single shingle. A text that is null or has no words has no shingles and never
    matches. Rows that share an id count as one document with the matches of all its texts. A row
    with a null id never matches and gets a null `component_id`. Other columns are ignored.
    """
    rule = JaccardThreshold(similarity.percent)
    profiles, sets = _build_profiles_and_sets(docs, similarity.width, rule)
    duplicates = profiles.join(sets.select("digest", "node"), "digest").filter(
        "doc_id <> node"
    )
    duplicates = stage(duplicates.selectExpr("doc_id AS high", "node AS low"))

    assignments = stage(_assign_candidate_groups(sets, similarity))
    edges = _search(_build_initial_tiles(assignments), sets, rule).union(duplicates)
    roots = connected_components(stage(edges.distinct()))
    oversized_groups = assignments.filter("chunks > 1")
    if not oversized_groups.isEmpty():
        # These tiles usually contain few sets, so broadcasting them avoids shuffling all the others.
        tiles = stage(_build_remaining_tiles(oversized_groups, roots, similarity))
        extra_edges = stage(
            _search(broadcast_if_small(tiles, row_bytes=64), sets, rule).distinct()
        )
        if not extra_edges.isEmpty():
            roots = _update_roots(roots, connected_components(extra_edges))

    clustered = profiles.join(roots, col("doc_id") == col("high"), "left")
    return clustered.selectExpr(
        "doc_id", "size AS n_shingles", "nvl(low, doc_id) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Return all matches with their Jaccard similarity, for cluster review or threshold tuning.

    The number of pairs is quadratic in the size of a cluster of distinct near-duplicates. All are
    returned, computed in bounded tiles; `cluster_near_duplicates` is cheaper for deduplication.

    Texts are shingled as in `cluster_near_duplicates`. A row without shingles is its own
    representative, and a row with a null id has a null representative; neither appears in a pair.
    If texts share an id, each id pair gets its highest similarity. Empty input yields no members
    and no pairs. Other columns are ignored.
    """
    rule = JaccardThreshold(similarity.percent)
    profiles, sets = _build_profiles_and_sets(docs, similarity.width, rule)
    candidates = profiles.join(sets.select("digest", "node"), "digest")
    singletons = profiles.filter("digest IS NULL").select("doc_id", "doc_id")
    members = candidates.selectExpr("doc_id", "node AS representative").union(
        singletons
    )

    tiles = _build_all_tiles(stage(_assign_candidate_groups(sets, similarity)))
    pairs = _search_tiles(
        tiles, sets, rule, _list_similar_pairs, "low long, high long, similarity double"
    )
    return SimilarPairs(
        members, summarize(pairs, ["low", "high"], similarity="max(similarity)")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each cluster, with all its columns unchanged.

    Ties on the id are broken by longest text, then by text in ascending order. All rows with a null
    id are kept. Texts aren't shuffled if the ids to drop are small enough to broadcast.
    """
    clusters = cluster_near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    keep_col = unique_column_name(docs, "stays")
    rank_col = unique_column_name(docs, "rank")
    id_stats = summarize(
        clusters, ["doc_id"], n="count(*)", **{keep_col: "min(component_id) = doc_id"}
    )
    duplicate_ids = stage(id_stats.filter(f"n > 1 OR NOT {keep_col}").drop("n"))
    duplicate_ids = broadcast_if_small(duplicate_ids, row_bytes=24)
    unique_docs = docs.join(duplicate_ids, "doc_id", "anti")
    tied_docs = docs.join(duplicate_ids.filter(keep_col), "doc_id", "semi")
    order = [length("text").desc(), "text"]
    deduplicated = unique_docs.union(
        top_n_per_group(tied_docs, ["doc_id"], order, 1, rank_col).drop(rank_col)
    )
    return deduplicated.to(docs.schema)


def _build_profiles_and_sets(
    docs: DataFrame, width: int, rule: JaccardThreshold
) -> tuple[DataFrame, DataFrame]:
    """Return per-row profiles and the distinct candidate sets, each with its lowest id as `node`."""
    profiles = stage(
        rank_shingles(docs, width, partial(_profile_block, rule), _PROFILE_SCHEMA)
    )
    first_aggs = {
        name: f"first({name})" for name in ("size", "matches", "prefix", "tokens")
    }
    sets = profiles.filter("digest IS NOT NULL")
    sets = summarize(
        sets, ["digest"], node="min(doc_id)", typicality="max(typicality)", **first_aggs
    )
    return profiles, stage(sets)


def _profile_block(
    rule: JaccardThreshold, doc_ids: pa.Array, sizes: np.ndarray, tokens: Ragged
) -> pa.Table:
    """Build join profiles for a block of documents. Those that can't match get a null digest."""
    prefix_lengths = base_prefix_lengths(tokens, sizes, rule)
    ids = doc_ids.fill_null(0).to_numpy().view(np.uint64)
    is_candidate = (prefix_lengths > 0) & doc_ids.is_valid().to_numpy(
        zero_copy_only=False
    )
    tokens = take_prefixes(tokens, tokens.lengths * is_candidate)

    # Salt sets with unique shingles: they differ from all others even if their shared tokens match.
    digests = [None] * len(sizes)
    for row in np.flatnonzero(is_candidate):
        salt = (
            b""
            if tokens.lengths[row] == sizes[row]
            else b"%d:%d" % (ids[row], sizes[row])
        )
        digests[row] = xxhash.xxh3_128_digest(tokens[row].tobytes() + salt)

    log_frequency = tokens.sums(
        np.log2(estimated_frequencies(tokens.values)), np.float64
    )
    typicality = (2**10 * log_frequency / np.maximum(sizes, 1)).astype(np.int64)
    columns = {
        "doc_id": doc_ids,
        "size": sizes,
        "digest": pa.array(digests, pa.binary()),
        "matches": choose_required_matches(tokens, sizes, rule),
        "typicality": typicality << 46 | (mix64(ids) >> 18).view(np.int64),
        "prefix": take_prefixes(tokens, prefix_lengths).to_lists(),
        "tokens": tokens.to_binary(),
    }
    return pa.table(columns)


def _assign_candidate_groups(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each set to every `group` where it may match, with that group's number of `chunks`.

    Two matching sets both have their rarest shared token in their prefixes, at a position that
    leaves enough tokens to meet the threshold. Both therefore pass the positional filter below for
    that token and are assigned to its group.
    """
    percent = similarity.percent
    member_cols = ["digest", "node", "size", "typicality"]
    remaining_sql = f"size(prefix) - position + ({percent} * size - 1) DIV 100"
    postings = sets.select(
        *member_cols, "prefix", posexplode("prefix").alias("position", "token")
    )
    postings = postings.selectExpr(
        *member_cols,
        "token",
        f"({remaining_sql}) * {100 + percent} DIV {percent} - size AS largest_partner",
    )
    token_stats = summarize(
        postings,
        ["token"],
        holders="count(*)",
        group="max(typicality)",
        smallest_holder="min(size)",
        largest_wanted="max(largest_partner)",
    )
    assignments = join_lookup(
        postings, token_stats.filter("holders > 1"), ["token"], "inner"
    )
    assignments = assignments.filter(
        "smallest_holder <= largest_partner AND size <= largest_wanted"
    )
    assignments = stage(assignments.select("group", *member_cols).distinct())
    groups = summarize(
        assignments, ["group"], chunks=_chunk_count_sql(similarity), n="count(*)"
    )
    return join_lookup(
        assignments, groups.filter("n > 1").drop("n"), ["group"], "inner"
    )


def _chunk_count_sql(similarity: SimilarityConfig, predicate: str = "true") -> str:
    """Build SQL for the chunk count of sets matching `predicate`, capping each set at one chunk."""
    weight = f"least(size + {_SET_WEIGHT}, {similarity.chunk_weight})"
    return f"ceil(sum(if({predicate}, {weight}, 0)) / {similarity.chunk_weight})"


def _build_initial_tiles(assignments: DataFrame) -> DataFrame:
    """Build one tile per small group, and hash-partition oversized groups in two different ways.

    The set whose `typicality` is the group key is replicated to every tile of the group.
    """
    tiles_sql = """
        CASE WHEN chunks = 1 THEN array(0L)
             WHEN typicality = group THEN sequence(0, 2 * chunks - 1)
             ELSE array(pmod(xxhash64(digest, group), chunks),
                        pmod(xxhash64(group, digest), chunks) + chunks)
        END"""
    return assignments.selectExpr(
        "group", f"explode({tiles_sql}) AS tile", "digest", "node AS label"
    )


def _build_remaining_tiles(
    assignments: DataFrame, roots: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles that compare each set outside its group's largest cluster with the whole group.

    These sets (`is_stray`) fill the first chunks, and the largest cluster fills the rest. Each tile
    is a pair of chunks, the first of which holds `is_stray` sets.
    """
    labelled = assignments.join(roots, col("node") == col("high"), "left")
    labelled = stage(
        labelled.selectExpr("group", "digest", "size", "nvl(low, node) AS label")
    )
    cluster_sizes = summarize(labelled, ["group", "label"], n="count(*)")
    group_stats = summarize(
        cluster_sizes,
        ["group"],
        largest="max(struct(n, label)).label",
        classes="count(*)",
    )
    members = join_lookup(
        labelled, group_stats.filter("classes > 1"), ["group"], "inner"
    )
    members = members.withColumn("is_stray", expr("label <> largest"))
    remaining_chunks_sql = _chunk_count_sql(similarity, "is_stray")
    largest_chunks_sql = _chunk_count_sql(similarity, "NOT is_stray")
    chunk_counts = summarize(
        members, ["group"], strays=remaining_chunks_sql, others=largest_chunks_sql
    )
    chunk_sql = "if(is_stray, pmod(xxhash64(digest), strays), strays + pmod(xxhash64(digest), others))"
    partners_sql = "explode(sequence(0, strays - 1 + if(is_stray, others, 0)))"
    chunked = join_lookup(members, chunk_counts, ["group"])
    chunked = chunked.selectExpr(
        "*", f"{chunk_sql} AS chunk", f"{partners_sql} AS partner"
    )
    tile_sql = (
        "least(chunk, partner) * (strays + others) + greatest(chunk, partner) AS tile"
    )
    return chunked.selectExpr("group", tile_sql, "digest", "label")


def _build_all_tiles(assignments: DataFrame) -> DataFrame:
    """Build one tile per chunk of a group, plus one per chunk pair for cross-chunk matches."""
    partners_sql = "explode(sequence(0, chunks - 1)) AS partner"
    chunked = assignments.selectExpr(
        "*", "pmod(xxhash64(digest), chunks) AS chunk", partners_sql
    )
    tile_sql = "least(chunk, partner) * chunks + greatest(chunk, partner) AS tile"
    return chunked.selectExpr(
        "group", tile_sql, "digest", "if(chunk = partner, node, chunk) AS label"
    )


def _search(tiles: DataFrame, sets: DataFrame, rule: JaccardThreshold) -> DataFrame:
    """Return edges (`high`, `low`) between labels that span the clusters within each tile."""
    return _search_tiles(tiles, sets, rule, _find_spanning_edges, "high long, low long")


def _search_tiles(
    tiles: DataFrame,
    sets: DataFrame,
    rule: JaccardThreshold,
    find_matches: Callable[[pa.Table, PrefixSearch], pa.Table],
    schema: str,
) -> DataFrame:
    """Group the sets by tile, build a prefix index for each tile, and apply `find_matches`."""

    def search(tile: pa.Table) -> pa.Table:
        tokens = Ragged.from_bytes(tile["tokens"], np.int64)
        sizes = tile["size"].to_numpy()
        required_matches = tile["matches"].to_numpy()
        return find_matches(tile, PrefixSearch(tokens, sizes, required_matches, rule))

    tile_sets = tiles.join(
        sets.select("digest", "node", "size", "matches", "tokens"), "digest"
    )
    return tile_sets.groupBy("group", "tile").applyInArrow(search, schema)


def _find_spanning_edges(tile: pa.Table, search: PrefixSearch) -> pa.Table:
    labels = tile["label"].to_numpy()
    merged = search.merge_labels(labels)
    return pa.table({"high": labels[merged < labels], "low": merged[merged < labels]})


def _list_similar_pairs(tile: pa.Table, search: PrefixSearch) -> pa.Table:
    left, right, overlaps = search.links(tile["label"].to_numpy())
    nodes = tile["node"].to_numpy()
    sizes = tile["size"].to_numpy()
    low, high = np.sort([nodes[left], nodes[right]], axis=0)
    similarity = overlaps / (sizes[left] + sizes[right] - overlaps)
    return pa.table({"low": low, "high": high, "similarity": similarity}).filter(
        low < high
    )


def _update_roots(roots: DataFrame, merges: DataFrame) -> DataFrame:
    """Return each node's root after applying the component merges in `merges`."""
    root_mapping = merges.selectExpr("high AS low", "low AS root")
    remapped = roots.join(root_mapping, "low", "left").selectExpr(
        "high", "nvl(root, low) AS low"
    )
    return remapped.union(merges)
