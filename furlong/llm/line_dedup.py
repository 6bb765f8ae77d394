"""Detect and remove boilerplate: lines that appear on many distinct sites.

A line repeated within a single site is kept, regardless of frequency. A line found on many sites is
typically a licence, cookie notice or share button. Each task builds mergeable HyperLogLog sketches
of the sites per line, so even the most frequent line shuffles only one small row per task. Exact
distinct counts are computed only for lines whose estimate is too close to the threshold to trust.

A syndicated article also appears on many sites and would be removed from the corpus entirely. To
prevent this, a document is treated as the *original* of the boilerplate lines that first occur in
it, and keeps them, if they make up most of its text. The lines are still removed from the copies,
and a footer notice is removed everywhere.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    md5,
    octet_length,
    posexplode_outer,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from furlong.llm.ragged import Ragged, lengths_to_offsets
from furlong.llm.storage import stage
from furlong.llm.words import WORD_PATTERN
from furlong.llm.workers import prepare_workers, unique_column_name
from furlong.operators.groups import join_lookup, summarize
from furlong.runtime import broadcast_if_small, fits_broadcast

MIN_SITES = 10

# A sketch has 2**10 registers. Estimates within six standard errors of the threshold are recounted.
SKETCH_BITS = 10
_SKETCH_ERROR_MARGIN = 6 * 1.04 / math.sqrt(2**SKETCH_BITS)


def find_boilerplate(
    docs: DataFrame, min_sites: int = MIN_SITES, site_col: str = "source"
) -> DataFrame:
    """Return `line_hash`, `n_sites`, `exact` and `original` for lines on at least `min_sites` sites.

    `exact` is true if `n_sites` is an exact count rather than an estimate. `original` is the lowest
    `doc_id` containing the line, provided that boilerplate lines first occurring in that document
    make up over half of its bytes; otherwise it is null.

    Lines are split on line feeds and compared by 64-bit hash. A line without words is never
    boilerplate. Rows with a null site or text are ignored, and duplicate rows count once. A row
    with a null id is never an original. Among texts that share an id, the shortest comes first.
    """
    doc_struct = struct(_doc_id().alias("doc_id"), octet_length("text").alias("bytes"))
    occurrences = _explode_lines(
        docs.filter(col(site_col).isNotNull()),
        site=xxhash64(site_col),
        holder=when(_doc_id().isNotNull(), doc_struct),
    )
    margin = math.ceil(_SKETCH_ERROR_MARGIN * min_sites)
    estimate_sql = f"hll_sketch_estimate(hll_sketch_agg(site, {SKETCH_BITS}))"
    candidates = summarize(occurrences, ["line_hash"], estimate=estimate_sql)
    candidates = stage(candidates.filter(col("estimate") >= min_sites - margin))

    candidate_occurrences = occurrences.join(
        broadcast_if_small(candidates, row_bytes=24), "line_hash"
    )
    line_stats = summarize(
        candidate_occurrences.withColumn(
            "exact", col("estimate") <= min_sites + margin
        ),
        ["line_hash", "exact"],
        n_sites="if(exact, count(DISTINCT if(exact, site, NULL)), max(estimate))",
        holder="min(holder)",
        line_bytes="max(line_bytes)",
    )
    return stage(
        _with_original_doc_id(stage(line_stats.filter(col("n_sites") >= min_sites)))
    )


def remove_lines(docs: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Remove the lines found by `find_boilerplate` from `text`, adding `n_lines` and `n_removed`.

    Every occurrence is removed, except in rows whose `doc_id` is the line's `original`. Remaining
    lines keep their order. All rows are returned, even if their text ends up empty. Null text stays
    null and has no lines; empty text has one line. Texts aren't shuffled if the hashes are small
    enough to broadcast.
    """
    prepare_workers(docs.sparkSession)
    flags = unique_column_name(docs, "flags")
    flag_lines = (
        _flag_by_broadcast
        if fits_broadcast(boilerplate, row_bytes=17)
        else _flag_by_join
    )
    flagged = flag_lines(docs, boilerplate.select("line_hash", "original"), flags)
    retained_lines = F.filter(_split_lines(), lambda _, i: ~col(flags)[i])
    removed_flags = F.filter(flags, lambda is_boilerplate: is_boilerplate)
    output_cols = {
        "text": array_join(retained_lines, "\n"),
        "n_lines": coalesce(array_size(flags), lit(0)).cast("long"),
        "n_removed": coalesce(array_size(removed_flags), lit(0)).cast("long"),
    }
    return flagged.withColumns(output_cols).drop(flags)


def _doc_id() -> Column:
    return col("doc_id").cast("long")


def _split_lines() -> Column:
    return split("text", "\n")


def _explode_lines(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Explode `text` into one row per line that contains a word.

    The output columns are `extra_cols`, `line_number`, `line_hash` and `line_bytes`.
    """
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    split_docs = docs.select(*aliased_cols, _split_lines().alias("lines"))
    lines = split_docs.select(
        *extra_cols, posexplode_outer("lines").alias("line_number", "line")
    )
    line_cols = {"line_hash": xxhash64("line"), "line_bytes": octet_length("line")}
    return (
        lines.filter(col("line").rlike(WORD_PATTERN))
        .withColumns(line_cols)
        .drop("line")
    )


def _with_original_doc_id(lines: DataFrame) -> DataFrame:
    """Set `original` to the id of a line's first document if such lines are over half its bytes."""
    original_sql = "if(2 * sum(line_bytes) > holder.bytes, holder.doc_id, NULL)"
    originals = summarize(lines, ["holder"], original=original_sql)
    return join_lookup(lines, originals, ["holder"]).select(
        "line_hash", "n_sites", "exact", "original"
    )


def _flag_by_broadcast(
    docs: DataFrame, boilerplate: DataFrame, flags: str
) -> DataFrame:
    lookup = boilerplate.toArrow().sort_by("line_hash").combine_chunks()
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)

    @arrow_udf("array<boolean>")
    def to_flags(doc_ids: pa.Array, hash_lists: pa.Array) -> pa.Array:
        lines = Ragged.from_lists(hash_lists)
        hashes = broadcast_lookup.value["line_hash"].to_numpy()
        start, end = (
            hashes.searchsorted(lines.values, side) for side in ("left", "right")
        )
        is_flagged = start < end
        originals = broadcast_lookup.value["original"].take(start[is_flagged])
        is_duplicate = pc.not_equal(
            originals, doc_ids.take(lines.row_numbers()[is_flagged])
        )
        is_flagged[start < end] = is_duplicate.fill_null(True).to_numpy()
        return Ragged(is_flagged, lines.offsets).to_lists()

    line_hashes = transform(_split_lines(), lambda line: xxhash64(line))
    return docs.withColumn(flags, to_flags.asNondeterministic()(_doc_id(), line_hashes))


def _flag_by_join(docs: DataFrame, boilerplate: DataFrame, flags: str) -> DataFrame:
    """Flag boilerplate by joining on a digest of id and text, as ids may be null or duplicated."""
    join_key = unique_column_name(docs, "digest")
    digest = unhex(md5(concat_ws(":", _doc_id(), md5("text"))))
    matches = _explode_lines(docs, doc_id=_doc_id(), **{join_key: digest}).join(
        boilerplate, "line_hash"
    )
    matches = matches.filter("nvl(original <> doc_id, true)")
    line_numbers = matches.groupBy(join_key).agg(
        collect_set("line_number").alias(flags)
    )
    joined = join_lookup(
        docs.withColumn(join_key, digest), line_numbers, [join_key]
    ).drop(join_key)

    @arrow_udf("array<boolean>")
    def to_flags(line_counts: pa.Array, line_number_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(line_counts.fill_null(0).to_numpy())
        flagged = Ragged.from_lists(line_number_lists)
        is_flagged = np.zeros(offsets[-1], bool)
        is_flagged[offsets[flagged.row_numbers()] + flagged.values] = True
        return Ragged(is_flagged, offsets).to_lists()

    line_count = array_size(_split_lines())
    return joined.withColumn(flags, to_flags.asNondeterministic()(line_count, flags))
