"""Cache the token ids of words so that a worker encodes each frequent word only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from furlong.llm.ragged import Ragged
from furlong.llm.words import hash_spans

# Token ids are serialized between steps as little-endian unsigned 32-bit integers.
TOKEN = np.dtype("<u4")

CACHE_BYTES = 96 * 2**20
# Overhead per entry, excluding text and ids: two offsets, a hash, an index and the last-used step.
_ENTRY_BYTES = 24

EncodeSlices = Callable[[list[bytes]], list[bytes]]


class SliceCache:
    """A memory-bounded, per-worker LRU cache that maps text slices to token ids.

    Slices and ids are stored contiguously in Arrow arrays, using a third of the memory of Python
    objects. Lookups search a sorted hash index, then compare bytes to rule out collisions. LRU
    eviction lets the cache adapt as the corpus shifts from one language to another.
    """

    def __init__(self, max_bytes: int = CACHE_BYTES):
        # Insertion and eviction copy the arrays, so entries may use only half the budget.
        self._capacity = max_bytes // 2
        self._slices = self._ids = pa.array([], pa.binary())
        self._step = 0
        self._last_used = np.empty(0, np.int32)
        self._hashes = np.empty(0, np.uint64)
        self._entries = np.empty(0, np.int32)

    def encode(
        self, texts: Ragged, slice_offsets: np.ndarray, encoder: EncodeSlices
    ) -> Ragged:
        """Return each text's ids, splitting at `slice_offsets` and calling `encoder` on misses."""
        slices = Ragged(texts.values, slice_offsets).to_binary().dictionary_encode()
        ids = self._ids_of(slices.dictionary, encoder).cast(pa.large_binary())
        self._make_room()
        # Arrow's allocator would otherwise retain the old arrays, which are as large as the cache.
        pa.default_memory_pool().release_unused()
        by_slice = Ragged.from_bytes(ids.take(slices.indices), TOKEN)
        return Ragged(
            by_slice.values,
            by_slice.offsets[np.searchsorted(slice_offsets, texts.offsets)],
        )

    def _ids_of(self, distinct_slices: pa.Array, encoder: EncodeSlices) -> pa.Array:
        spans = Ragged.from_bytes(distinct_slices)
        hashes = hash_spans(spans.values, spans.offsets[:-1], spans.lengths)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])

        in_bounds = positions < len(self._hashes)
        queries = order[in_bounds]
        candidates = self._entries[positions[in_bounds]]
        is_hit = pc.equal(distinct_slices.take(queries), self._slices.take(candidates))
        entries = np.full(len(distinct_slices), -1, np.int32)
        entries[queries] = np.where(
            is_hit.to_numpy(zero_copy_only=False), candidates, -1
        )

        is_miss = entries[order] < 0
        if len(misses := order[is_miss]):
            entries[misses] = self._append(distinct_slices.take(misses), encoder)
            self._hashes = np.insert(self._hashes, positions[is_miss], hashes[misses])
            self._entries = np.insert(
                self._entries, positions[is_miss], entries[misses]
            )
        self._step += 1
        self._last_used[entries] = self._step
        return self._ids.take(entries)

    def _append(self, slices: pa.Array, encoder: EncodeSlices) -> np.ndarray:
        """Encode and cache the slices, and return their entry indices."""
        ids = pa.array(
            encoder(slices.to_numpy(zero_copy_only=False).tolist()), pa.binary()
        )
        self._slices = pa.concat_arrays([self._slices, slices])
        self._ids = pa.concat_arrays([self._ids, ids])
        self._last_used = np.pad(self._last_used, (0, len(ids)))
        return np.arange(len(self._ids) - len(ids), len(self._ids))

    def _make_room(self) -> None:
        """If over capacity, evict the least recently used entries down to 75% of capacity."""
        lengths = pc.add(pc.binary_length(self._slices), pc.binary_length(self._ids))
        sizes = lengths.to_numpy() + _ENTRY_BYTES
        if sizes.sum() <= self._capacity:
            return
        by_recency = np.argsort(-self._last_used, kind="stable")
        keep_mask = np.empty(len(sizes), bool)
        keep_mask[by_recency] = sizes[by_recency].cumsum() <= 0.75 * self._capacity
        self._slices = self._slices.filter(keep_mask)
        self._ids = self._ids.filter(keep_mask)
        self._last_used = self._last_used[keep_mask]
        index_mask = keep_mask[self._entries]
        new_indices = keep_mask.cumsum(dtype=np.int32) - 1
        self._hashes, self._entries = (
            self._hashes[index_mask],
            new_indices[self._entries[index_mask]],
        )
