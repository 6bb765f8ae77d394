"""Static range asymmetric numeral system (rANS) coder (Duda, 2013).

Lanes are interleaved (Giesen, 2014): symbol `i` of a block is assigned to lane `i % num_lanes`.
Each lane has a 64-bit state, all lanes share one stream of 32-bit words, and each vectorized step
advances all lanes.
"""

import zlib
from functools import cached_property
from typing import Self

import numpy as np

# Each lane adds eight bytes of checkpoint state, so the lane count scales with the block size.
SYMBOLS_PER_LANE = 512
MIN_PRECISION_BITS = 18

_STATE_LOWER_BOUND = 2**31


class CorruptData(ValueError):
    """Raised when stored tokens are inconsistent with their checksums or frequency table."""


class FrequencyTable:
    """rANS encoder and decoder for a table of symbol frequencies that sum to a power of two."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, np.uint64)
        self.checksum = zlib.crc32(self.frequencies.astype("<u4"))
        self._starts = np.cumsum(self.frequencies) - self.frequencies
        self._bits = int(self.frequencies.sum()).bit_length() - 1

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Quantize counts to frequencies. Every observed symbol gets a frequency of at least 1."""
        num_observed = int(np.count_nonzero(counts))
        total = 2 ** max(MIN_PRECISION_BITS, num_observed.bit_length() + 5)
        frequencies = (counts / max(counts.sum(), 1) * (total - num_observed)).astype(
            np.int64
        )
        frequencies += counts > 0
        frequencies[np.argmax(counts)] += total - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def _symbol_at(self) -> np.ndarray:
        size = len(self.frequencies)
        symbols = np.arange(size, dtype=np.min_scalar_type(size))
        return np.repeat(symbols, self.frequencies.astype(np.int64))

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode symbols, returning the decoder's initial lane states and the word stream."""
        num_lanes = max(1, -(-len(symbols) // SYMBOLS_PER_LANE))
        states = np.full(num_lanes, _STATE_LOWER_BOUND, np.uint64)
        words = [np.empty(0, "<u4")]
        for start in reversed(range(0, len(symbols), num_lanes)):
            lane_symbols = symbols[start : start + num_lanes].astype(np.intp)
            state = states[: len(lane_symbols)]
            frequency = self.frequencies[lane_symbols]
            if not frequency.all():
                raise ValueError("Some symbol has no frequency in this table.")
            renorm_lanes = np.flatnonzero(state >> (63 - self._bits) >= frequency)
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= 32
            quotient = state // frequency
            state += quotient * (2**self._bits - frequency) + self._starts[lane_symbols]
        return states.astype("<u8"), np.concatenate(words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode `count` symbols from the lane states and word stream."""
        states = states.astype(np.uint64)
        symbols = np.empty(count, "<u4")
        read_pos = 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slots = state & (2**self._bits - 1)
            lane_symbols = self._symbol_at[slots.view(np.int64)].astype(np.intp)
            symbols[start : start + len(lane_symbols)] = lane_symbols
            state[:] = (
                self.frequencies[lane_symbols] * (state >> self._bits)
                + slots
                - self._starts[lane_symbols]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if read_pos + len(renorm_lanes) > len(words):
                raise CorruptData("The coded words end too early.")
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[read_pos : read_pos + len(renorm_lanes)]
            )
            read_pos += len(renorm_lanes)
        if read_pos != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise CorruptData(
                "Decoding didn't return to the state where encoding began."
            )
        return symbols
