"""Block format for token files. Each block holds whole documents and decodes independently.

All numbers are little-endian. Block layout:

    header       "FTK1"; document, lane and word counts; CRC-32s of the frequency table and the ids
    checkpoint   the 64-bit state of each lane
    documents    per document: 64-bit id, 32-bit token count, and a flag byte (1 for a null id)
    words        the entropy-coded token ids, as 32-bit words
    trailer      CRC-32 of all the above
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

from furlong.llm.ragged import Ragged, lengths_to_offsets
from furlong.llm.rans import CorruptData, FrequencyTable

MAGIC = b"FTK1"
_HEADER = struct.Struct("<4s5I")
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("tokens", "<u4"), ("null_id", "?")])


def encode_block(doc_ids: pa.Array, token_ids: Ragged, table: FrequencyTable) -> bytes:
    """Encode document ids and their token ids as one block."""
    documents = np.empty(len(token_ids), _DOCUMENT_DTYPE)
    documents["id"] = doc_ids.fill_null(0).to_numpy()
    documents["tokens"] = token_ids.lengths
    documents["null_id"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    states, words = table.encode(token_ids.values)
    ids_checksum = zlib.crc32(token_ids.values.astype("<u4"))
    header = _HEADER.pack(
        MAGIC, len(token_ids), len(states), len(words), table.checksum, ids_checksum
    )
    body = b"".join([header, states.tobytes(), documents.tobytes(), words.tobytes()])
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes, table: FrequencyTable) -> tuple[pa.Array, Ragged]:
    """Decode a block into document ids and token ids. Raise `CorruptData` if any checksum fails."""
    body, trailer = memoryview(block)[:-4], block[-4:]
    if not block.startswith(MAGIC) or zlib.crc32(body) != int.from_bytes(
        trailer, "little"
    ):
        raise CorruptData("The block is damaged or cut short.")
    _, n_docs, n_lanes, n_words, table_checksum, ids_checksum = _HEADER.unpack_from(
        body
    )
    if table_checksum != table.checksum:
        raise CorruptData("The block was written with another frequency table.")
    states = np.frombuffer(body, "<u8", n_lanes, _HEADER.size)
    documents = np.frombuffer(
        body, _DOCUMENT_DTYPE, n_docs, _HEADER.size + states.nbytes
    )
    words = np.frombuffer(
        body, "<u4", n_words, _HEADER.size + states.nbytes + documents.nbytes
    )
    offsets = lengths_to_offsets(documents["tokens"].astype(np.int64))
    token_ids = table.decode(states, words, int(offsets[-1]))
    if zlib.crc32(token_ids) != ids_checksum:
        raise CorruptData("The decoded ids differ from those that were written.")
    doc_ids = pa.array(documents["id"].copy(), mask=documents["null_id"].copy())
    return doc_ids, Ragged(token_ids, offsets)
