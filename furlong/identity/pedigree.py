"""Every horse's known ancestors, traced through sires and dams that also raced."""

from pyspark.sql import DataFrame

from furlong.functions.names import UNKNOWN, horse_name
from furlong.operators.groups import summarize
from furlong.runtime import materialize

LINEAGE_COLUMNS = ["horse_name", "ancestor_name", "is_sire_side"]


def parent_links(runners: DataFrame) -> DataFrame:
    """Return distinct horse-to-parent links. Horses with the same normalized name are merged."""
    raw_names = runners.select(
        "participant_nom", "participant_nom_pere", "participant_nom_mere"
    )
    normalized_names = raw_names.distinct().select(
        horse_name("participant_nom").alias("horse_name"),
        horse_name("participant_nom_pere").alias("sire"),
        horse_name("participant_nom_mere").alias("dam"),
    )
    links = normalized_names.selectExpr(
        f"stack(2, horse_name, sire, true, horse_name, dam, false) AS ({', '.join(LINEAGE_COLUMNS)})"
    )
    return links.filter(f"'{UNKNOWN}' NOT IN (horse_name, ancestor_name)").distinct()


def pedigree_ancestors(links: DataFrame) -> DataFrame:
    """Return each horse's ancestors with their nearest generation and the sides they appear on.

    Computes the transitive closure by path doubling. Once all paths up to some depth are known,
    every longer path up to twice that depth is a path of exactly that depth followed by a known
    one. Only new paths are kept, so the loop terminates even if duplicate names form a cycle.
    """
    depth = 1
    paths = new_paths = materialize(
        links.selectExpr(*LINEAGE_COLUMNS, "1 AS generation")
    )
    while not (frontier := new_paths.filter(f"generation = {depth}")).isEmpty():
        suffixes = paths.selectExpr("horse_name AS via", "ancestor_name", "generation")
        prefixes = frontier.selectExpr(
            "horse_name", "is_sire_side", "ancestor_name AS via"
        )
        extended = summarize(
            prefixes.join(suffixes, "via"),
            LINEAGE_COLUMNS,
            generation=f"{depth} + min(generation)",
        )
        new_paths = materialize(extended.join(paths, LINEAGE_COLUMNS, "left_anti"))
        paths = paths.unionByName(new_paths)
        depth = 2 * depth
    return summarize(
        paths.filter("horse_name <> ancestor_name"),
        ["horse_name", "ancestor_name"],
        generation="min(generation)",
        via_sire="bool_or(is_sire_side)",
        via_dam="bool_or(NOT is_sire_side)",
    )
