"""Clustering of the native and rebuilt ids that refer to the same horse."""

from pyspark.sql import DataFrame

from furlong.operators.cleaning import resolve_horse_id
from furlong.operators.groups import join_lookup, summarize
from furlong.runtime import materialize


def horse_identity_clusters(runners: DataFrame) -> DataFrame:
    """Assign each identifier to a cluster. Each runner links its native id to its rebuilt key."""
    identifiers = resolve_horse_id(runners).selectExpr(
        "least(nullif(participant_id_cheval, ''), rebuilt_key) AS low",
        "greatest(nullif(participant_id_cheval, ''), rebuilt_key) AS high",
    )
    edges = materialize(
        summarize(identifiers, ["high", "low"], runners="count(*)")
    ).dropna()
    roots = connected_components(edges.filter("high <> low").select("high", "low"))

    # A runner's two identifiers share a cluster, so count the runner on only one of them.
    endpoints = edges.selectExpr("stack(2, low, runners, high, 0L) AS (high, runners)")
    keys = summarize(endpoints, ["high"], runners="sum(runners)").join(
        roots, "high", "left"
    )
    keys = keys.selectExpr(
        "high AS horse_key", "coalesce(low, high) AS cluster_id", "runners"
    )
    sizes = summarize(
        keys, ["cluster_id"], cluster_size="count(*)", cluster_runners="sum(runners)"
    )
    return join_lookup(keys.drop("runners"), sizes, ["cluster_id"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite distinct (`high`, `low`) edges until every `low` is its component's minimum node.

    This alternates the large-star and small-star steps of Kiveris et al. (2014). The number of
    steps is logarithmic in the longest path length, and no step collects a node's adjacency list.
    """
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has no other neighbour."""
    nodes = summarize(
        _symmetrize_edges(edges),
        ["node"],
        degree="count(*)",
        has_smaller="bool_or(neighbour < node)",
    )
    return nodes.filter("has_smaller AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = summarize(edges, ["high"], least="min(low)").withColumnRenamed(
        "high", "low"
    )
    return join_lookup(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = join_lookup(
        edges, summarize(edges, ["high"], least="min(low)"), ["high"]
    )
    return edges_with_min.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()
