"""Store a tokenized corpus as entropy-coded files that any number of tasks can read in parallel.

Corpus folder layout:

    shard-NNNNNN.tok   blocks (see `token_blocks`), in ascending order of `doc_id`
    index/             Parquet, one row per block: its shard, byte range and global token offset
    corpus.json        the frequency table shared by all blocks, and the totals

`corpus.json` is written last as a commit marker, so a folder without it is an incomplete corpus.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from furlong.llm.ragged import Ragged
from furlong.llm.rans import FrequencyTable
from furlong.llm.storage import open_file, publishing, stage
from furlong.llm.token_blocks import decode_block, encode_block
from furlong.llm.tokenizing import ENCODING_STEP_BYTES, DocumentTokenizer
from furlong.llm.workers import map_texts, prepare_workers, iter_rows
from furlong.runtime import temporary_rows
from furlong.sources.files import Folder

SHARD_TOKENS = 2**25
BLOCK_TOKENS = 2**21

_INDEX_SCHEMA = "shard long, offset long, bytes long, n_tokens long, start long"


def write_token_files(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    location: str,
    shard_tokens: int = SHARD_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize `docs` once and write the token ids to a new folder, in ascending `doc_id` order.

    The frequency table is computed over all tokens. A null or empty text encodes to just the end
    id, and a document longer than a block gets its own block. Every row is written: null ids sort
    first, and duplicate ids are ordered by a hash of their tokens. Empty input produces a corpus
    with no shards. Other columns are ignored. Fails if the folder is not empty.
    """
    spark = docs.sparkSession
    folder = Folder(spark, location)
    uri = folder.create()
    id_dtype = np.min_scalar_type(tokenizer.vocabulary_size - 1)
    with temporary_rows(spark):
        tokens = stage(_tokenize(docs, tokenizer, id_dtype))
        counts = _count_tokens(tokens, tokenizer.vocabulary_size, id_dtype)
        table = FrequencyTable.from_counts(counts)
        n_tokens = int(counts.sum())

        # The row id is a tiebreaker that lets range partitioning split a long run of equal rows.
        sort_keys = ["doc_id", "hash", "row"]
        partitioned = tokens.repartitionByRange(
            _num_partitions(spark, n_tokens, shard_tokens), *sort_keys
        )
        broadcast_table = spark.sparkContext.broadcast(table)
        write = partial(_write_shard, uri, broadcast_table, id_dtype, block_tokens)
        blocks = stage(
            partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
                write, _INDEX_SCHEMA
            )
        )
        _to_global_offsets(blocks).write.parquet(f"{uri}/index")
    manifest = {"n_tokens": n_tokens, "frequencies": table.frequencies.tolist()}
    folder.publish_text("corpus.json", json.dumps(manifest))


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian 32-bit integers. A checksum mismatch in any block fails the job.
    """
    prepare_workers(spark)
    folder = Folder(spark, location)
    manifest = json.loads(folder.read_text("corpus.json"))
    broadcast_table = spark.sparkContext.broadcast(
        FrequencyTable(manifest["frequencies"])
    )
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder.location}/index")
    blocks = index.repartition(
        _num_partitions(spark, manifest["n_tokens"], SHARD_TOKENS)
    )
    read = partial(_read_blocks, folder.uri(), broadcast_table)
    return blocks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _num_partitions(spark: SparkSession, n_tokens: int, tokens_per_task: int) -> int:
    return max(spark.sparkContext.defaultParallelism, -(-n_tokens // tokens_per_task))


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.tok"


def _tokenize(
    docs: DataFrame, tokenizer: DocumentTokenizer, narrow: np.dtype
) -> DataFrame:
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_downcast(texts: Ragged) -> pa.Array:
        ids = broadcast_tokenizer.value.encode(texts)
        return Ragged(ids.values.astype(narrow), ids.offsets).to_binary()

    ids = map_texts(
        docs.sparkSession, encode_and_downcast, "binary", step_bytes=ENCODING_STEP_BYTES
    )
    tokens = docs.select(col("doc_id").cast("long"), ids.alias("ids"))
    return tokens.selectExpr(
        "*", "xxhash64(ids) AS hash", "monotonically_increasing_id() AS row"
    )


def _count_tokens(
    tokens: DataFrame, vocabulary_size: int, narrow: np.dtype
) -> np.ndarray:
    """Count each token id. Each task emits, and the driver collects, at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            for _, ids in Ragged.from_bytes(batch["ids"], narrow).parts(BLOCK_TOKENS):
                counts += np.bincount(ids.values, minlength=vocabulary_size)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})

    partial_counts = tokens.select("ids").mapInArrow(count_partition, "id long, n long")
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _write_shard(
    folder: str,
    table: Broadcast,
    narrow: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition as one shard and yield index rows with shard-relative token offsets."""
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    index = []
    byte_offset = 0
    token_offset = 0
    with publishing(_shard_path(folder, shard)) as file:
        for batch in chain([first_batch], batches):
            for rows, ids in Ragged.from_bytes(batch["ids"], narrow).parts(
                block_tokens
            ):
                size = file.write(encode_block(batch["doc_id"][rows], ids, table.value))
                byte_range = {"shard": shard, "offset": byte_offset, "bytes": size}
                index.append(
                    byte_range | {"n_tokens": len(ids.values), "start": token_offset}
                )
                byte_offset, token_offset = byte_offset + size, token_offset + len(
                    ids.values
                )
    yield pa.RecordBatch.from_pylist(index)


def _to_global_offsets(blocks: DataFrame) -> DataFrame:
    """Add the token count of preceding shards to each `start`. The window has one row per shard."""
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - col("size")
    joined = blocks.join(shards.select("shard", shard_offset.alias("earlier")), "shard")
    return joined.withColumn("start", col("start") + col("earlier")).drop("earlier")


def _read_blocks(
    folder: str, table: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        with open_file(_shard_path(folder, block["shard"])) as file:
            doc_ids, ids = decode_block(
                file.read_at(block["bytes"], block["offset"]), table.value
            )
        columns = [
            doc_ids,
            block["start"] + ids.offsets[:-1],
            ids.lengths,
            ids.to_binary(),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
