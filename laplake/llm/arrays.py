"""NumPy views of Arrow batches, for vectorized text processing without Python loops."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Ragged:
    """Variable-length rows in one flat array: row i is values[offsets[i]:offsets[i + 1]]."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> "Ragged":
        """Build `num_rows` rows from values that are sorted by row index."""
        return cls.from_lengths(values, np.bincount(row_indices, minlength=num_rows))

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8
    ) -> "Ragged":
        """Read each string or binary value as packed items of `dtype`. Nulls become empty rows."""
        column = to_contiguous(column).cast(pa.large_binary()).fill_null(b"")
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Read a column of numeric lists. Null lists become empty rows."""
        column = to_contiguous(column)
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls.from_lengths(column.flatten().to_numpy(), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        return gather_slices(
            self.values, starts, self.offsets[1:][row_indices] - starts
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged.from_lengths(self.values[mask], row_sums(mask, self.offsets))

    def to_binary(self) -> pa.Array:
        values = np.ascontiguousarray(self.values)
        offsets = self.offsets.astype(np.int64) * values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return to_list_array(pa.array(self.values), self.offsets)


def to_contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + length) for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def gather_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Ragged:
    return Ragged.from_lengths(values[ranges(starts, lengths)], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row independently of the other rows. Empty rows sum to zero."""
    dtype = np.int64 if values.dtype.kind in "bi" else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in sorted order."""
    values = np.sort(values)
    return values[mark_run_starts(values)]


def find_in_sorted(
    queries: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the queries found in `sorted_values`, and each one's first position."""
    positions = np.searchsorted(sorted_values, queries)
    found = np.flatnonzero(positions < len(sorted_values))
    found = found[sorted_values[positions[found]] == queries[found]]
    return found, positions[found]


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`. Larger items get their own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply union-find to the edges in place, so `roots` holds the smallest member of each set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 64-bit integer starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def hash_rows(rows: Ragged) -> np.ndarray:
    """Compute a 64-bit hash of each row of bytes."""
    lengths = rows.lengths
    num_blocks = (lengths + 7) >> 3
    offsets = lengths_to_offsets(num_blocks)
    positions = ranges(0, num_blocks)
    blocks = sliding_uint64(rows.values)[
        np.repeat(rows.offsets[:-1], num_blocks) + 8 * positions
    ]
    non_empty = lengths > 0
    blocks[offsets[1:][non_empty] - 1] <<= ((-lengths[non_empty] & 7) << 3).view(
        np.uint64
    )
    blocks += (positions.view(np.uint64) + 1) * GOLDEN_GAMMA
    return mix64(row_sums(mix64(blocks), offsets) + lengths.view(np.uint64))
