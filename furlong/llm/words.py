"""Vectorized word tokenization and hashing for batches of UTF-8 texts."""

from dataclasses import dataclass

import numpy as np

from furlong.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Words are delimited by ASCII whitespace: space, and tab through carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including `len(data)`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span's full contents, independent of its offset."""
    limbs_at = sliding_uint64(data)
    hashes = mix64(limbs_at[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    limb_counts = (lengths[long_spans] - 1) // 8
    limb_offsets = 8 * concat_ranges(1, limb_counts)
    limbs = limbs_at[np.repeat(starts[long_spans], limb_counts) + limb_offsets]
    limbs &= _BYTE_MASKS[
        np.minimum(np.repeat(lengths[long_spans], limb_counts) - limb_offsets, 8)
    ]
    limbs = mix64(limbs + limb_offsets.view(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_spans] += np.add.reduceat(limbs, lengths_to_offsets(limb_counts)[:-1])
    return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase the ASCII letters in each text."""
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return Ragged(texts.values + is_upper * np.uint8(32), texts.offsets)


@dataclass(frozen=True)
class TokenizedBatch:
    """Start and end byte offsets of each word in a batch, with word hashes grouped by text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: Ragged


def tokenize(texts: Ragged) -> TokenizedBatch:
    """Find and hash all matches of `WORD_PATTERN` in each text."""
    in_word = ~is_space(texts.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = hash_spans(texts.values, starts, ends - starts)
    return TokenizedBatch(
        starts, ends, Ragged(hashes, np.searchsorted(starts, texts.offsets))
    )


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each shingle of `width` words, in order. Shorter non-empty rows yield one shingle."""
    padded_starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    n_positions = len(words.values) + (width - 1) * len(words)
    padded = np.zeros(n_positions + width, np.uint64)
    padded[concat_ranges(padded_starts, words.lengths)] = words.values
    hashes = padded[:n_positions].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[offset : offset + n_positions]
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return Ragged(
        hashes[concat_ranges(padded_starts, counts)], lengths_to_offsets(counts)
    )
