"""NumPy building blocks for the work inside a task."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values in which every bit affects every other."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for the first value and wherever a value differs from the one before."""
    changed = np.ones(len(values), dtype=bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


@dataclass(frozen=True)
class RaggedArray:
    """Rows of differing ``lengths``, laid end to end in ``values``."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> Self:
        return cls(
            lists.flatten().to_numpy(),
            lists.value_lengths().to_numpy().astype(np.int64),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds().astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.lengths)

    def bounds(self) -> np.ndarray:
        """Where each row starts, and finally where the last one ends."""
        return np.concatenate(([0], np.cumsum(self.lengths)))

    def starts(self) -> np.ndarray:
        """Where the rows that are not empty start."""
        return self.bounds()[:-1][self.lengths > 0]

    def owners(self) -> np.ndarray:
        """Each value's row."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Each value's place in its row, from 0."""
        return np.arange(len(self.values)) - np.repeat(self.bounds()[:-1], self.lengths)

    def rows(self) -> list[np.ndarray]:
        bounds = self.bounds().tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def like(self, values: np.ndarray) -> Self:
        """Other values in rows of the same lengths."""
        return type(self)(values, self.lengths)

    def sums(self) -> np.ndarray:
        totals = np.zeros(len(self), dtype=np.result_type(self.values, np.int64))
        totals[self.lengths > 0] = np.add.reduceat(
            self.values, self.starts(), dtype=totals.dtype
        )
        return totals

    def where(self, keep: np.ndarray) -> Self:
        return type(self)(self.values[keep], self.like(keep).sums())

    def distinct(self) -> Self:
        """Each row as a sorted set."""
        ordered = self.like(self.values.copy())
        for row in ordered.rows():
            row.sort()
        first = run_start_mask(ordered.values)
        first[self.starts()] = True
        return ordered.where(first)


def encode_varints(numbers: RaggedArray) -> pa.BinaryArray:
    """Each row of non-negative numbers as LEB128 bytes, so that small numbers take little room."""
    rest = numbers.values.astype(np.uint64)
    widths = np.ones(len(rest), dtype=np.uint8)
    for bits in range(7, int(rest.max(initial=0)).bit_length(), 7):
        widths += rest >= 1 << bits
    bounds = np.concatenate(([0], np.cumsum(widths, dtype=np.int64)))
    data = np.empty(bounds[-1], dtype=np.uint8)
    places = bounds[:-1]
    while len(rest):
        more = rest > 127
        data[places] = rest.astype(np.uint8) & 127 | more.view(np.uint8) << 7
        rest, places = rest[more] >> 7, places[more] + 1
    offsets = bounds[numbers.bounds()].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(numbers), buffers)


def decode_varints(packed: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """The inverse of ``pack``."""
    rows = packed.to_pylist()
    data = np.frombuffer(b"".join(rows), dtype=np.uint8)
    ends = np.flatnonzero(data < 128)
    widths = np.diff(ends, prepend=-1).astype(np.uint8)
    numbers = data[ends].astype(np.uint64)
    for back in range(1, widths.max(initial=0)):
        longer = np.flatnonzero(widths > back)
        numbers[longer] = numbers[longer] << 7 | data[ends[longer] - back] & 127
    row_ends = np.searchsorted(ends, np.cumsum([len(row) for row in rows]))
    return RaggedArray(numbers, np.diff(row_ends, prepend=0))


def union_find(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size - 1`` and links between them, the smallest node that each reaches."""
    parents = np.arange(size)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        left, right = parents[left], parents[right]
        apart = left != right
        left, right = left[apart], right[apart]
    return parents
