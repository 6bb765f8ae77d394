"""Ragged arrays stored as flat values and offsets, for vectorized numpy operations on batches."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class Ragged:
    """Ragged array where row `i` is `values[offsets[i]:offsets[i + 1]]`. Rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_bytes(cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> Self:
        """View an Arrow string or binary column as rows of `dtype`. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.ListArray) -> Self:
        """View a numeric Arrow list column as a ragged array. Nulls become empty rows."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls(column.flatten().to_numpy(), lengths_to_offsets(lengths))

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary column containing each row's raw bytes."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list column containing each row's values."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, data: np.ndarray, dtype=np.int64) -> np.ndarray:
        """Sum `data` by row. It must have one element per entry in `values`."""
        totals = np.zeros(len(self), dtype)
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            data, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        return totals

    def take(self, indices: np.ndarray) -> Self:
        """Select the rows at `indices`, in the given order."""
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def parts(
        self, max_values: int, max_rows: int = 2**16
    ) -> Iterator[tuple[slice, Self]]:
        """Yield `(row_slice, chunk)` for consecutive chunks of whole rows within both limits.

        A row longer than `max_values` becomes its own chunk.
        """
        start_row = 0
        while start_row < len(self):
            start_offset = self.offsets[start_row]
            max_end_row = (
                int(np.searchsorted(self.offsets, start_offset + max_values, "right"))
                - 1
            )
            end_row = min(max(max_end_row, start_row + 1), start_row + max_rows)
            offsets = self.offsets[start_row : end_row + 1]
            yield slice(start_row, end_row), Ragged(
                self.values[start_offset : offsets[-1]], offsets - start_offset
            )
            start_row = end_row
