"""Ragged arrays: variable-length rows stored in flat NumPy arrays for vectorized processing."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

    Offsets start at 0.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[Sequence], dtype: DTypeLike) -> Ragged:
        """Build a ragged array from Python lists."""
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype),
            lengths_to_offsets(list(map(len, rows))),
        )

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> Ragged:
        """View the bytes of a string or binary column as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        byte_offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ].view(dtype)
        return cls(values, (byte_offsets - byte_offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array, which Spark transfers much faster than numeric lists."""
        value_bytes = self.values.itemsize * math.prod(self.values.shape[1:])
        data = pa.py_buffer(self.values.ravel().view(np.uint8))
        buffers = [None, pa.py_buffer(self.offsets * value_bytes), data]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with the given values and the same offsets."""
        return Ragged(values, self.offsets)

    def take(self, indices: np.ndarray) -> Ragged:
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def starting_with(self, value: int) -> Ragged:
        """Return a copy with ``value`` prepended to each row."""
        new_values = np.insert(self.values, self.offsets[:-1], value)
        return Ragged(new_values, self.offsets + np.arange(len(self.offsets)))

    def ending_in(self, value: int) -> Ragged:
        """Return a copy with ``value`` appended to each row."""
        new_values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(new_values, self.offsets + np.arange(len(self.offsets)))

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, keeping rows that become empty."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with ``ufunc``, summing by default. Empty rows yield 0."""
        nonempty_rows = np.flatnonzero(self.lengths)
        reduced = ufunc.reduceat(self.values, self.offsets[nonempty_rows])
        result = np.zeros((len(self), *reduced.shape[1:]), reduced.dtype)
        result[nonempty_rows] = reduced
        return result

    def distinct(self) -> Ragged:
        """Return each row deduplicated and sorted in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_run_start = np.append(run_start_mask(values), True)
        is_run_start[self.offsets] = True
        return self.holding(values).where(is_run_start[:-1])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where any column differs from its previous value."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask
