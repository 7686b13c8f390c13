"""Ragged arrays stored as flat values and offsets, shared zero-copy between NumPy and Arrow."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """List ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The offsets span all of ``values``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: Sequence[Sequence[int]]) -> RaggedArray:
        offsets = lengths_to_offsets([len(items) for items in lists])
        return cls(
            np.fromiter(chain.from_iterable(lists), np.int32, offsets[-1]), offsets
        )

    @classmethod
    def from_bytes(
        cls, strings: pa.Array, dtype: np.dtype | type = np.uint8
    ) -> RaggedArray:
        """View an Arrow string or binary array as lists of ``dtype``. It must not contain nulls."""
        if not len(strings):
            return cls(np.zeros(0, dtype), lengths_to_offsets([]))
        strings = strings.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def concatenate(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        starts = lengths_to_offsets([len(part.values) for part in parts])
        ends = [
            start + part.offsets[1:]
            for start, part in zip(starts[:-1], parts, strict=True)
        ]
        return cls(
            np.concatenate([part.values for part in parts]),
            np.concatenate([[0], *ends]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        return RaggedArray.from_bytes(self.to_bytes().take(indices), self.values.dtype)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each list to the values where ``mask`` is true."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def joined(self, group_offsets: np.ndarray) -> RaggedArray:
        """Concatenate consecutive lists into one list per group, delimited by ``group_offsets``."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def sums(self, dtype: type) -> np.ndarray:
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def to_bytes(self) -> pa.Array:
        """Return an Arrow binary array with one byte string per list."""
        offsets_buffer = pa.py_buffer(
            self.offsets.astype(np.int64) * self.values.itemsize
        )
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets_buffer, data_buffer]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def ragged_arange(lengths: np.ndarray) -> RaggedArray:
    """Return the list ``0, 1, ..., length - 1`` for each length in ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return RaggedArray(
        np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths), offsets
    )


def runs(*columns: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive rows with equal values in all ``columns``."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    bounds = [0, *(np.flatnonzero(changes) + 1).tolist(), len(columns[0])]
    return (slice(start, stop) for start, stop in pairwise(bounds) if start < stop)
