"""Byte-level byte-pair encoding (BPE) and decoding using a token rank file."""

import base64
import heapq
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from furlong.llm.pretokenizer import Pretokenizer
from furlong.llm.ragged import Ragged, lengths_to_offsets
from furlong.llm.slice_cache import SliceCache
from furlong.llm.tokenizing import ENCODING_STEP_BYTES
from furlong.llm.workers import CHUNK_BYTES, map_texts, prepare_workers, expand_struct

Ranks = dict[bytes, int]


def read_ranks(path: str | Path) -> Ranks:
    """Read a `.tiktoken` file, where each line holds a base64 token and its rank (token id)."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a rank for some single byte.")
    return ranks


def encode(docs: DataFrame, ranks: Ranks, round_trip: bool = False) -> DataFrame:
    """Tokenize `text`, adding the token `ids` and their starting byte `offsets`.

    The ids match tiktoken's `encode_ordinary`. The offsets map any token span back to its bytes.
    Null or empty text yields no tokens, and invalid UTF-8 is treated as U+FFFD. Rows are encoded
    independently, without a shuffle. Existing columns with the output names are overwritten.

    `round_trip` also adds the output of `decode`, without needing a second worker per task.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(Encoder(ranks))
    tokens = map_texts(
        spark,
        lambda texts: encoder.value.encode(texts, round_trip),
        f"struct<ids: array<int>, offsets: array<int>{', decoded: binary' * round_trip}>",
        make_valid_utf8("text"),
        ENCODING_STEP_BYTES,
    )
    return expand_struct(docs, tokens)


def decode(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `ids` into a `decoded` column. Null yields empty bytes; an unknown id is an error.

    The result is binary because a token span may start or end inside a multi-byte character.
    """
    prepare_workers(df.sparkSession)
    vocab = df.sparkSession.sparkContext.broadcast(_tokens_by_id(ranks))

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_batch(Ragged.from_lists(id_lists), vocab.value)

    return df.withColumn("decoded", decode_udf("ids"))


def _decode_batch(ids: Ragged, vocab: pa.Array) -> pa.Array:
    tokens = vocab.take(ids.values)
    if tokens.null_count:
        raise IndexError("Some id is not in the vocabulary.")
    pieces = Ragged.from_bytes(tokens)
    return Ragged(pieces.values, pieces.offsets[ids.offsets]).to_binary()


def _tokens_by_id(ranks: Ranks) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())


class Encoder:
    """Worker-side BPE encoder that caches the token ids of slices it has already merged."""

    def __init__(self, ranks: Ranks):
        self._ranks = ranks
        self._tokens = _tokens_by_id(ranks)
        self._token_bytes = Ragged.from_bytes(self._tokens).lengths
        self._pretokenizer = Pretokenizer()
        self._cache = SliceCache()

    def encode(self, texts: Ragged, round_trip: bool = False) -> pa.StructArray:
        """Return each text's token ids and byte offsets, plus the decoded bytes if `round_trip`."""
        slice_starts = [
            self._pretokenizer.slice_offsets(chunk)[:-1] + texts.offsets[rows.start]
            for rows, chunk in texts.parts(CHUNK_BYTES)
        ]
        ids = self._cache.encode(
            texts, np.concatenate([*slice_starts, texts.offsets[-1:]]), self._merge
        )
        offsets = lengths_to_offsets(self._token_bytes.take(ids.values))[:-1]
        offsets -= np.repeat(texts.offsets[:-1], ids.lengths)
        columns = {
            name: Ragged(values.astype(np.int32), ids.offsets).to_lists()
            for name, values in {"ids": ids.values, "offsets": offsets}.items()
        }
        if round_trip:
            columns["decoded"] = _decode_batch(ids, self._tokens)
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _merge(self, slices: list[bytes]) -> list[bytes]:
        merged = (merge_pairs(piece, self._ranks) for piece in slices)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in merged]


def merge_pairs(piece: bytes, ranks: Ranks) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

    Uses a linked list of parts and a heap of candidate pairs, so even a very large slice takes
    O(n log n) steps.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    part_ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if part_ends[start] != middle or part_ends[middle] != end:
            continue
        part_ends[start], part_ends[middle], prev_starts[end] = end, 0, start
        prev_start = prev_starts[start]
        next_end = part_ends[end]
        if start and (rank := get_rank(piece[prev_start:end])) is not None:
            heapq.heappush(heap, (rank, prev_start, start, end))
        if end < size and (rank := get_rank(piece[start:next_end])) is not None:
            heapq.heappush(heap, (rank, start, end, next_end))
    return [
        ranks[piece[start:end]] for start, end in enumerate(part_ends[:size]) if end
    ]
