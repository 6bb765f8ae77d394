"""Context-triggered piecewise hashing (Kornblum, 2006) for short, edit-tolerant fingerprints.

A rolling hash of the last seven bytes sets the piece boundaries, so an edit affects only nearby
pieces. The pieces cover the whole text, and each is hashed to one character. The fingerprint format
is `size:fine:coarse`, with signatures for pieces of about `size` and `2 * size` bytes.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from furlong.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from furlong.llm.words import GOLDEN_RATIO_64, sliding_uint64, hash_spans
from furlong.llm.workers import map_texts, prepare_workers

ROLLING_WINDOW_BYTES = 7
MIN_BLOCK_SIZE = 3
# The block size is chosen to yield about this many pieces, and at least half as many.
TARGET_PIECES = 64
# The block size is doubled until the whole text has at most this many pieces.
MAX_PIECES = 96
# Pieces of at least this many blocks are split so no signature character covers too much text.
LONG_PIECE_BLOCKS = 4
# Signatures with no common substring of this length score 0. Short ones use a lower minimum.
MIN_COMMON_SUBSTRING_LENGTH = 7

_LEVELS = 30
_ALPHABET = np.frombuffer(f"{string.ascii_letters}{string.digits}+/".encode(), np.uint8)


def fingerprint(spark: SparkSession, text: Column | str) -> Column:
    """Compute a fingerprint of the whole text, up to about 200 characters long.

    Identical texts have identical fingerprints. Null is treated as empty text, which yields `3::`.
    """
    return map_texts(spark, fingerprint_texts, "string", text)


def fingerprint_similarity(
    spark: SparkSession, left: Column | str, right: Column | str
) -> Column:
    """Score the similarity of two fingerprints from 0 to 1, or return null if either is null."""
    prepare_workers(spark)

    @arrow_udf("double")
    def similarity_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            [None if None in pair else compare_fingerprints(*pair) for pair in pairs],
            pa.float64(),
        )

    return similarity_udf(left, right)


def fingerprint_texts(texts: Ragged) -> pa.Array:
    """Compute the fingerprint of each text in a batch."""
    window = sliding_uint64(texts.values) << 8 * (8 - ROLLING_WINDOW_BYTES) | 1
    rolling_hashes = (window ^ window >> 29) * GOLDEN_RATIO_64
    ends, rows, max_levels = _find_trigger_points(texts, rolling_hashes)

    def find_cuts(levels: np.ndarray) -> np.ndarray:
        cuts = np.union1d(ends[max_levels >= levels[rows]], texts.offsets)
        block_sizes = np.repeat(MIN_BLOCK_SIZE << levels, _count_pieces(texts, cuts))
        return np.union1d(cuts, _find_fallback_cuts(rolling_hashes, cuts, block_sizes))

    levels = _choose_levels(texts, find_cuts)
    signatures = [
        _build_signatures(texts, find_cuts(sig_levels))
        for sig_levels in (levels, levels + 1)
    ]
    parts = zip((MIN_BLOCK_SIZE << levels).tolist(), *signatures)
    return pa.array(
        [f"{size}:{fine}:{coarse}" for size, fine, coarse in parts], pa.string()
    )


def _find_trigger_points(
    texts: Ragged, rolling_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offset, row index and maximum level of each candidate piece boundary.

    Level `k` has block size `3 * 2**k` and triggers on the lowest `1 / block size` of the hash
    range. A trigger is suppressed if the same bytes occurred less than one block earlier, because
    repetitive content would otherwise dominate the signature.
    """
    starts = np.flatnonzero(rolling_hashes < 2**64 // MIN_BLOCK_SIZE)
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, texts.offsets))
    )
    in_bounds = starts + ROLLING_WINDOW_BYTES < texts.offsets[1:][rows]
    starts, rows = starts[in_bounds], rows[in_bounds]
    hashes = rolling_hashes[starts]
    _, exponents = np.frexp(hashes * (MIN_BLOCK_SIZE / 2**64))
    max_levels = np.clip(-exponents, 0, _LEVELS - 1)

    order = np.argsort(hashes, kind="stable")
    is_repeat = (np.diff(hashes[order]) == 0) & (np.diff(rows[order]) == 0)
    earlier = order[:-1][is_repeat]
    later = order[1:][is_repeat]
    _, exponents = np.frexp((starts[later] - starts[earlier]) // MIN_BLOCK_SIZE)
    max_levels[later] = np.minimum(max_levels[later], exponents - 1)
    return starts + ROLLING_WINDOW_BYTES, rows, max_levels


def _find_fallback_cuts(
    rolling_hashes: np.ndarray, cuts: np.ndarray, block_sizes: np.ndarray
) -> np.ndarray:
    """Return a content-defined cut point at the minimum hash in each block of a long piece."""
    lengths = np.diff(cuts)
    n_blocks = np.where(
        lengths >= LONG_PIECE_BLOCKS * block_sizes,
        (lengths - ROLLING_WINDOW_BYTES) // block_sizes,
        0,
    )
    starts = concat_ranges(cuts[:-1], n_blocks * block_sizes)
    widths = np.repeat(block_sizes, n_blocks)
    hashes = rolling_hashes[starts]
    block_starts = lengths_to_offsets(widths)[:-1]
    min_idx = np.flatnonzero(
        hashes == np.repeat(np.minimum.reduceat(hashes, block_starts), widths)
    )
    return (
        starts[min_idx[np.searchsorted(min_idx, block_starts)]] + ROLLING_WINDOW_BYTES
    )


def _count_pieces(texts: Ragged, cuts: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(cuts, texts.offsets))


def _choose_levels(
    texts: Ragged, find_cuts: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Choose each text's level by length, then lower it for too few pieces or raise for too many."""
    max_lengths = MIN_BLOCK_SIZE * TARGET_PIECES << np.arange(_LEVELS)
    levels = np.searchsorted(max_lengths, texts.lengths)
    n_pieces = _count_pieces(texts, find_cuts(levels))
    while (too_few := (n_pieces < TARGET_PIECES // 2) & (levels > 0)).any():
        levels -= too_few
        n_pieces = _count_pieces(texts, find_cuts(levels))
    while (too_many := n_pieces > MAX_PIECES).any():
        levels += too_many
        n_pieces = _count_pieces(texts, find_cuts(levels))
    return levels


def _build_signatures(texts: Ragged, cuts: np.ndarray) -> list[str]:
    chars = _ALPHABET[
        hash_spans(texts.values, cuts[:-1], np.diff(cuts)) % len(_ALPHABET)
    ]
    joined = chars.tobytes().decode()
    bounds = np.searchsorted(cuts, texts.offsets).tolist()
    return [joined[start:end] for start, end in zip(bounds, bounds[1:])]


def compare_fingerprints(left: str, right: str) -> float:
    """Return the highest signature similarity at a shared block size, or 0 if none is shared."""
    if left == right:
        return 1.0
    left_sigs = _parse_fingerprint(left)
    right_sigs = _parse_fingerprint(right)
    shared_sizes = left_sigs.keys() & right_sigs.keys()
    return max(
        (_compare_signatures(left_sigs[s], right_sigs[s]) for s in shared_sizes),
        default=0.0,
    )


def _parse_fingerprint(fingerprint_text: str) -> dict[int, str]:
    size, fine, coarse = fingerprint_text.split(":")
    return {int(size): fine, 2 * int(size): coarse}


def _compare_signatures(left: str, right: str) -> float:
    min_length = min(
        MIN_COMMON_SUBSTRING_LENGTH, max(2, min(len(left), len(right)) // 5)
    )
    if not any(
        left[i : i + min_length] in right for i in range(len(left) - min_length + 1)
    ):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))


def edit_distance(left: str, right: str) -> int:
    """Compute the insertion/deletion edit distance using bit-parallel dynamic programming."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()
