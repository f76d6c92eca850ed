"""Ragged arrays backed by a flat NumPy array, with conversions to and from Arrow."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row `i` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[np.ndarray]) -> RaggedArray:
        """Build from one or more row arrays."""
        return cls(np.concatenate(rows), lengths_to_bounds([len(row) for row in rows]))

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from an Arrow list column without nulls."""
        column = to_contiguous_array(column)
        return cls(
            column.flatten().to_numpy(),
            lengths_to_bounds(column.value_lengths().to_numpy()),
        )

    @classmethod
    def from_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8
    ) -> RaggedArray:
        """View an Arrow string or binary column without nulls as rows of `dtype` values."""
        column = to_contiguous_array(column)
        offset_type = (
            "i8" if column.type in (pa.large_string(), pa.large_binary()) else "i4"
        )
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, offset_type, column.offset + len(column) + 1)
        bounds = bounds[column.offset :].astype(np.int64)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_bytes(self, arrow_type: pa.DataType = pa.binary()) -> pa.Array:
        """Convert to an Arrow binary or string column containing each row's raw bytes."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(arrow_type, len(self), [None, offsets, data])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the rows at `indices`, in the given order."""
        starts = self.bounds[indices]
        lengths = self.bounds[1:][indices] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def lengths_to_bounds(lengths) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def runs(mask: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true values within a row."""
    flat_mask = mask.values
    continues_run = np.zeros(len(flat_mask) + 1, bool)
    np.logical_and(flat_mask[1:], flat_mask[:-1], out=continues_run[1:-1])
    continues_run[mask.bounds] = False
    return (
        np.flatnonzero(flat_mask & ~continues_run[:-1]),
        np.flatnonzero(flat_mask & ~continues_run[1:]) + 1,
    )
