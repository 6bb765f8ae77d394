"""Rank the shingles of every document in one global order, by ascending document frequency.

Each shingle is counted over the whole corpus. One row per shingle would make that shuffle many
times larger than the text, so shingles are shuffled as packed arrays:

1. Each task splits its documents into *blocks* and hash-partitions each block's distinct shingles
   into *buckets*. A shingle is tagged with its document index or, if several documents in the block
   contain it, with their count. Even the most frequent shingle emits only one entry per block.
2. Each bucket counts document frequencies. Shingles found in two or more documents are returned to
   their blocks as *tokens*: integers that sort by frequency. The rest cannot match and are dropped.
3. Each block groups its tokens by document.

Shingles are compared by 51 bits of a hash. For two documents of a thousand words each, a hash
collision occurs about once in a billion comparisons.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from furlong.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from furlong.llm.words import tokenize, lower_ascii, hash_shingles
from furlong.llm.workers import CHUNK_BYTES, prepare_workers

BLOCK_BYTES = 6 * 2**20
BLOCK_DOCS = 2**12
# The bucket count scales with the input, so a bucket stays about as large as a block.
TEXT_BYTES_PER_BUCKET = 8 * 2**20

# Entry layout: a 51-bit hash, then a tag (block-local doc index, or BLOCK_DOCS + doc count - 1).
_TAG_BITS = 13
_TAG_MASK = 2**_TAG_BITS - 1
# Token layout: 8-bit frequency class, 28-bit bucket, 24-bit sequence number within the bucket.
_NUMBER_BITS = 24
_CLASS_SHIFT = 52
_CLASSES_PER_DOUBLING = 4

_MESSAGE_SCHEMA = "block long, bucket long, body binary"
_RESPONSE_DTYPE = np.dtype([("code", "<u4"), ("tag", "<i2")])
_BLOCK_METADATA_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
        "joint_holders": pa.list_(pa.int16()),
    }
)

BlockProfiler = Callable[[pa.Array, np.ndarray, Ragged], pa.Table]


def frequency_class(frequencies: np.ndarray) -> np.ndarray:
    """Quantize document frequencies into log-scale classes that fit in one byte."""
    return (_CLASSES_PER_DOUBLING * np.log2(frequencies)).astype(np.int64)


def make_tokens(
    classes: np.ndarray, buckets: np.ndarray | int, numbers: np.ndarray
) -> np.ndarray:
    """Pack frequency classes, buckets and per-bucket sequence numbers into tokens."""
    return classes << _CLASS_SHIFT | buckets << _NUMBER_BITS | numbers


def estimated_frequencies(tokens: np.ndarray) -> np.ndarray:
    """Estimate the document frequency of each token, to within 20%."""
    return 2.0 ** ((tokens >> _CLASS_SHIFT) / _CLASSES_PER_DOUBLING)


def rank_shingles(
    docs: DataFrame, width: int, profiler: BlockProfiler, schema: str
) -> DataFrame:
    """Call `profiler(doc_ids, sizes, tokens)` on each block and return the combined results.

    `sizes` is each document's number of distinct `width`-word shingles after ASCII lowercasing.
    `tokens` lists, in ascending order, the shingles that also occur in another document.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(col("doc_id").cast("long"), "text")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        spark.sparkContext.defaultParallelism, text_bytes // TEXT_BYTES_PER_BUCKET
    )
    n_partitions = max(spark.sparkContext.defaultParallelism, buckets // 4)

    def profile_block(messages: pa.Table) -> pa.Table:
        return profiler(*_tokens_by_document(messages))

    # Sort the input so that a retried task builds the same blocks as the failed attempt.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    block_messages = sorted_texts.mapInArrow(
        partial(_emit_block_messages, width, buckets), _MESSAGE_SCHEMA
    )
    responses = (
        block_messages.repartition(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_count_shared_shingles, _MESSAGE_SCHEMA)
    )
    return (
        responses.repartition(n_partitions, "block")
        .groupBy("block")
        .applyInArrow(profile_block, schema)
    )


def _byte_plane_indices(offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield the indices of each byte plane: a row stores all first bytes, then all second, etc.

    Sorted hashes share their leading bytes, so this layout lets Spark compress them by a quarter.
    """
    lengths = np.diff(offsets)
    indices = concat_ranges(offsets[:-1] * width, lengths)
    strides = np.repeat(lengths, lengths)
    for _ in range(width):
        yield indices
        indices += strides


def _pack_byte_planes(rows: Ragged) -> pa.Array:
    width = rows.values.itemsize
    source = rows.values.view(np.uint8)
    packed = np.empty(rows.values.nbytes, np.uint8)
    for plane, indices in enumerate(_byte_plane_indices(rows.offsets, width)):
        packed[indices] = source[plane::width]
    return Ragged(packed, rows.offsets * width).to_binary()


def _unpack_byte_planes(bodies: pa.ChunkedArray, dtype: np.dtype) -> Ragged:
    packed = Ragged.from_bytes(bodies)
    width = dtype.itemsize
    offsets = packed.offsets // width
    values = np.empty_like(packed.values)
    for plane, indices in enumerate(_byte_plane_indices(offsets, width)):
        values[plane::width] = packed.values[indices]
    return Ragged(values.view(dtype), offsets)


def _emit_block_messages(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        for rows, texts in Ragged.from_bytes(batch["text"]).parts(
            BLOCK_BYTES, BLOCK_DOCS
        ):
            tagged, metadata = _tag_shingles(
                batch["doc_id"][rows], _entries(texts, width)
            )
            bucket_ids = ((tagged >> 32) * np.uint64(buckets) >> 32).view(np.int64)
            bucket_offsets = run_offsets(bucket_ids)
            # Block metadata is not counted, so it passes through a dedicated negative bucket.
            target_buckets = np.append(bucket_ids[bucket_offsets[:-1]], ~block_id)
            bodies = pa.concat_arrays(
                [
                    _pack_byte_planes(Ragged(tagged, bucket_offsets)),
                    pa.array([metadata]),
                ]
            )
            block_ids = np.full(len(target_buckets), block_id)
            yield pa.record_batch(
                {"block": block_ids, "bucket": target_buckets, "body": bodies}
            )
            block_id += 1


def _entries(texts: Ragged, width: int) -> np.ndarray:
    """Return the sorted, distinct (shingle hash, document index) pairs as packed integers."""
    entries = []
    for rows, chunk in texts.parts(CHUNK_BYTES):
        shingles = hash_shingles(tokenize(lower_ascii(chunk)).hashes, width)
        doc_indices = (shingles.row_numbers() + rows.start).view(np.uint64)
        entries.append(shingles.values >> _TAG_BITS << _TAG_BITS | doc_indices)
    entries = np.sort(np.concatenate(entries))
    return entries[run_offsets(entries)[:-1]]


def _tag_shingles(doc_ids: pa.Array, entries: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Return a block's distinct tagged shingles and the metadata needed to decode responses."""
    runs = run_offsets(entries >> _TAG_BITS)
    doc_indices = (entries & _TAG_MASK).astype(np.int16)
    tagged = entries[runs[:-1]]
    doc_counts = np.diff(runs)
    is_shared = doc_counts > 1
    tags = (BLOCK_DOCS + doc_counts[is_shared] - 1).view(np.uint64)
    tagged[is_shared] = tagged[is_shared] >> _TAG_BITS << _TAG_BITS | tags
    metadata = {
        "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
        "sizes": [np.bincount(doc_indices, minlength=len(doc_ids))],
        "joint_holders": [doc_indices[np.repeat(is_shared, doc_counts)]],
    }
    return (
        tagged,
        pa.record_batch(metadata, _BLOCK_METADATA_SCHEMA).serialize().to_pybytes(),
    )


def _count_shared_shingles(messages: pa.Table) -> pa.Table:
    """Return, per block, the sequence number, frequency class and tag of each shared shingle."""
    if messages["bucket"][0].as_py() < 0:
        return messages
    entries_by_block = _unpack_byte_planes(messages["body"], np.dtype(np.uint64))
    entries = entries_by_block.values
    tags = (entries & _TAG_MASK).astype(np.int16)
    order = np.argsort(entries)
    runs = run_offsets(entries[order] >> _TAG_BITS)
    doc_counts = np.maximum(tags[order] - (BLOCK_DOCS - 1), 1)
    frequencies = np.add.reduceat(doc_counts, runs[:-1], dtype=np.int64)

    shared = np.flatnonzero(frequencies > 1)
    codes = np.zeros(len(frequencies), np.uint32)
    codes[shared] = frequency_class(frequencies[shared]) << _NUMBER_BITS | np.arange(
        len(shared)
    )
    entry_codes = np.empty(len(entries), np.uint32)
    entry_codes[order] = np.repeat(codes, np.diff(runs))

    matched = np.flatnonzero(entry_codes > 0)
    responses = np.rec.fromarrays(
        [entry_codes[matched], tags[matched]], _RESPONSE_DTYPE
    ).view(np.ndarray)
    responses_by_block = Ragged(
        responses, np.searchsorted(matched, entries_by_block.offsets)
    )
    return messages.set_column(2, "body", _pack_byte_planes(responses_by_block))


def _tokens_by_document(messages: pa.Table) -> tuple[pa.Array, np.ndarray, Ragged]:
    messages = messages.sort_by("bucket")
    metadata = pa.ipc.read_record_batch(
        pa.py_buffer(messages["body"][0].as_py()), _BLOCK_METADATA_SCHEMA
    )
    doc_ids, sizes, shared_doc_indices = (column.values for column in metadata.columns)

    responses = _unpack_byte_planes(messages["body"][1:], _RESPONSE_DTYPE)
    codes = responses.values["code"].astype(np.int64)
    tags = responses.values["tag"]
    buckets = np.repeat(messages["bucket"].to_numpy()[1:], responses.lengths)
    classes, numbers = np.divmod(codes, 2**_NUMBER_BITS)
    tokens = make_tokens(classes, buckets, numbers)

    # Responses, block metadata and the tokens within a frequency class are all in hash order.
    doc_counts = np.maximum(tags - (BLOCK_DOCS - 1), 1)
    doc_indices = np.repeat(tags, doc_counts)
    doc_indices[doc_indices >= BLOCK_DOCS] = shared_doc_indices.to_numpy()
    order = np.lexsort([np.repeat(classes.astype(np.uint8), doc_counts), doc_indices])
    offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(doc_ids)))
    return (
        doc_ids,
        sizes.to_numpy(),
        Ragged(np.repeat(tokens, doc_counts)[order], offsets),
    )
