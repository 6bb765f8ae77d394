"""Pack documents into fixed-length training sequences, minimizing padding and document splits.

`split_into_pieces` tokenizes and splits documents, `pack_pieces` assigns the pieces to sequences,
and `assemble_sequences` concatenates their token ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from furlong.llm.bin_search import pack_bins
from furlong.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from furlong.llm.storage import stage
from furlong.llm.tokenizing import ENCODING_STEP_BYTES, DocumentTokenizer
from furlong.llm.workers import prepare_workers

# Target number of short pieces packed together by one task. Each pool wastes about half a sequence.
POOL_PIECES = 20_000


def split_into_pieces(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian 32-bit
    integers). Other columns are dropped.

    Only documents longer than `capacity` are split, and only the first piece may be shorter than
    `capacity`. A null or empty text yields just the end token id. Every row is treated as a
    document, even if its id is null or duplicated.
    """
    prepare_workers(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in Ragged.from_bytes(batch["text"]).parts(
                ENCODING_STEP_BYTES
            ):
                yield _build_piece_batch(
                    batch["doc_id"][rows],
                    broadcast_tokenizer.value.encode(texts),
                    capacity,
                )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        split_batches, schema
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: Ragged, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_ids.lengths // capacity)
    doc_idx = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    ends = (
        token_ids.lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "ids": Ragged(token_ids.values, lengths_to_offsets(ends - starts)).to_binary(),
    }
    return pa.record_batch(columns)


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Bin-pack pieces into sequences by `length`, adding `sequence_id` and `offset` columns.

    A sequence holds at most `capacity` tokens, contiguous from offset 0. Full-length pieces each
    get their own sequence and are not shuffled. The rest are distributed evenly, regardless of
    their ids, into pools of about `pool_pieces`. Each pool is packed by best fit and refined by
    local search to reduce the number of sequences.

    Duplicate rows are packed separately, and empty input gives empty output. A length that is null,
    below 1 or above `capacity` raises an error. Existing `sequence_id` and `offset` columns are
    overwritten; all others are preserved.
    """
    prepare_workers(pieces.sparkSession)
    # Each piece starts in its own sequence. Each pool then reuses a subset of its sequence ids.
    placement_cols = {
        "sequence_id": monotonically_increasing_id(),
        "offset": lit(0).cast("long"),
    }
    staged = stage(pieces.withColumns(placement_cols))
    is_full = col("length").eqNullSafe(capacity)
    short_pieces = staged.filter(~is_full)
    num_pools = max(1, -(-short_pieces.count() // pool_pieces))
    # applyInArrow doesn't support all column names, so rename pass-through columns by position.
    required_cols = {*placement_cols, "length"}
    safe_names = [
        name if name in required_cols else f"_{i}"
        for i, name in enumerate(staged.columns)
    ]
    pooled = short_pieces.toDF(*safe_names).withColumn(
        "pool", pmod(xxhash64("sequence_id"), lit(num_pools))
    )

    def pack_group(table: pa.Table) -> pa.Table:
        return _pack_pool(table, capacity)

    packed = (
        pooled.repartition(2 * num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_group, pooled.schema)
    )
    return staged.filter(is_full).union(packed.drop("pool"))


def _pack_pool(table: pa.Table, capacity: int) -> pa.Table:
    # Row order is not guaranteed. Sort by sequence id to keep task retries deterministic.
    sequence_ids, rank = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)
    lengths = np.empty(len(table), np.int64)
    lengths[rank] = table["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    bins = pack_bins(lengths, capacity)

    order = np.argsort(bins, kind="stable")
    offsets = np.empty(len(table), np.int64)
    offsets[order] = lengths_to_offsets(lengths[order])[:-1]
    offsets -= lengths_to_offsets(np.bincount(bins, lengths).astype(np.int64))[bins]
    for name, values in {"sequence_id": sequence_ids[bins], "offset": offsets}.items():
        table = table.set_column(
            table.column_names.index(name), name, pa.array(values[rank])
        )
    return table


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with `length`, `ids`, and its pieces' `doc_ids` and `offsets`."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        "length",
        token_ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
