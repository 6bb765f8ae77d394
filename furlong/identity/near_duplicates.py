"""Exact search for horse ids within edit distance 2, without comparing all pairs.

Candidates are matched on two kinds of key. Any two such ids share at least one key of each kind:

* A *blocking key* is an id filtered to a subset of character classes. For any two edits, some
  subset excludes all the edited characters. The key spans the whole id, so sharing a sire is not
  enough to match, and each id has only a few dozen keys.
* A *deletion key* is an id with up to two characters deleted, so only similar ids share one. These
  keys are used for ids in oversized blocks. The two edits are located where the ids first differ
  from the front and from the back, so deletions are only needed at *branch positions*, where an id
  diverges from another id. A long common prefix or suffix contains none.
"""

from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode, upper
from pyspark.sql.types import ArrayType, BinaryType

from furlong.operators.groups import join_lookup, summarize
from furlong.runtime import materialize, assign_row_ids, ensure_min_partitions

MAX_EDIT_DISTANCE = 2

# Characters are bucketed into this many classes by code point. An edit affects at most two classes.
CHARACTER_CLASSES = 7

# Maximum block size for direct pairwise comparison. Larger blocks use deletion keys.
MAX_IDS_PER_BLOCKING_KEY = 16


def find_near_duplicate_ids(horses: DataFrame) -> DataFrame:
    """Return all pairs of `horse_id` values at most two edits apart, ignoring case."""
    ids = assign_row_ids(
        horses.select("horse_id").distinct().withColumn("text", upper("horse_id")),
        "num",
    )
    other_ids = ids.selectExpr(
        "num AS other_num", "horse_id AS other_id", "text AS other_text"
    )
    return (
        find_candidate_pairs(ids)
        .join(ids, "num")
        .join(other_ids, "other_num")
        .selectExpr(
            "least(horse_id, other_id) AS horse_a",
            "greatest(horse_id, other_id) AS horse_b",
            f"levenshtein(text, other_text, {MAX_EDIT_DISTANCE}) AS edit_distance",
        )
        .filter("edit_distance >= 0")
    )


def find_candidate_pairs(ids: DataFrame) -> DataFrame:
    """Return the pairs, with `num` < `other_num`, whose `text` values share a key."""
    blocking_keys = materialize(_build_blocking_keys(ids))
    blocks = summarize(blocking_keys, ["key"], sharers="count(*)").filter("sharers > 1")
    blocks = materialize(join_lookup(blocking_keys, blocks, ["key"], "inner"))

    small_blocks = blocks.filter(f"sharers <= {MAX_IDS_PER_BLOCKING_KEY}")
    large_blocks = blocks.filter(f"sharers > {MAX_IDS_PER_BLOCKING_KEY}")
    deletion_keys = _build_deletion_keys(
        ensure_min_partitions(materialize(ids.join(large_blocks, "num", "left_semi")))
    )

    keys = materialize(small_blocks.select("num", "key").union(deletion_keys))
    matches = keys.join(keys.withColumnRenamed("num", "other_num"), "key")
    return matches.filter("num < other_num").select("num", "other_num").distinct()


def _build_blocking_keys(ids: DataFrame) -> DataFrame:
    """Build a `key` per id and subset of classes. Byte filters are far cheaper here than regexes."""
    subsets = combinations(range(CHARACTER_CLASSES), 2 * MAX_EDIT_DISTANCE)
    byte_filters = [
        bytes(code for code in range(256) if code % CHARACTER_CLASSES in excluded)
        for excluded in subsets
    ]

    @arrow_udf(ArrayType(BinaryType()))
    def filter_chars_udf(texts: pa.Array) -> pa.Array:
        low_bytes = (text.encode("utf-32-le")[::4] for text in texts.to_pylist())
        filtered = [
            [text.translate(None, excluded) for excluded in byte_filters]
            for text in low_bytes
        ]
        return pa.array(filtered, pa.list_(pa.binary()))

    subsets = ids.select(
        "num", "text", posexplode(filter_chars_udf("text")).alias("choice", "skeleton")
    )
    return subsets.selectExpr("num", "xxhash64(choice, skeleton) AS key")


def _build_deletion_keys(ids: DataFrame) -> DataFrame:
    """Build a `key` per id and deletion at a front branch position, a back one, or both.

    Position 0 and positions past the end delete nothing. Two consecutive insertions may appear as
    a single branch, so the character after a front branch position can be deleted along with it.
    """
    branches = ids.join(_find_branch_positions(ids, "text", "front"), "num", "left")
    branches = branches.join(
        _find_branch_positions(ids, "reverse(text)", "back"), "num", "left"
    )
    back_positions = (
        "transform(concat(array(0), nvl(back, array())), at -> length(text) + 1 - at)"
    )
    substrings = (
        "left(text, i - 1), substr(text, i + 1, j - i - 1), substr(text, j + 1)"
    )
    return (
        branches.selectExpr("*", "explode(concat(array(0), nvl(front, array()))) AS i")
        .selectExpr("*", f"explode(array_union({back_positions}, array(i + 1))) AS j")
        .filter("i < j")
        .selectExpr("num", f"xxhash64(concat({substrings})) AS key")
        .distinct()
    )


def _find_branch_positions(
    ids: DataFrame, text_expr: str, output_col: str
) -> DataFrame:
    """Find the 1-based positions where each id's text diverges from one with the same prefix."""
    positions = ids.selectExpr(
        "num", f"{text_expr} AS text", "explode(sequence(1, length(text) + 1)) AS at"
    )
    prefix_hash = "xxhash64(left(text, at - 1))"
    next_char_hash = "xxhash64(substr(text, at, 1))"
    positions = positions.selectExpr(
        "num", "at", f"{prefix_hash} AS start", f"{next_char_hash} AS next"
    )
    branching_prefixes = summarize(
        positions, ["start"], forks="min(next) < max(next)"
    ).filter("forks")
    branches = join_lookup(positions, branching_prefixes, ["start"], "semi")
    return summarize(branches, ["num"], **{output_col: "collect_set(at)"})
