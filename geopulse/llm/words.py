"""Words, hashes and n-grams of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than space and tab to carriage return. All
functions work on one slice of documents laid end to end (:class:`Texts`), so a task
never builds Python objects per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A slice of documents holds about this many bytes of text; a longer document is a slice of its own.
SLICE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240201)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C13  # odd, and 3 modulo 4
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, modulo 2^64."""
    forward, backward = (np.full(size, value, np.uint64) for value in (_BASE, pow(_BASE, -1, 1 << 64)))
    forward[0] = backward[0] = 1
    return np.multiply.accumulate(forward), np.multiply.accumulate(backward)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    step = SLICE_BYTES + 4096  # one step serves every slice but those of a longer document
    return _powers(-(-int(size) // step) * step)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (one to one)."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


class Sums:
    """Hashes of any span of a sequence of 64-bit values, from one pass over it."""

    def __init__(self, values: np.ndarray):
        forward, self._inverse = powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * forward[:len(values)], out=self._sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal spans have equal hashes wherever they stand."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of each run of ``width`` values, by its first position."""
        count = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:count]) * self._inverse[:count])


class Texts:
    """The bytes of a slice of documents with the bounds of their words.

    ``first[d]:first[d + 1]`` are the words of document ``d``; ``start`` and ``end`` are
    byte positions. A null text counts as empty.
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column, "").cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        self.data = _LOWER[data] if lower else data
        self.white = _WHITE[data]
        solid = ~self.white
        filled = self.offsets[:-1] < self.offsets[1:]
        heads, tails = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= self.white[:-1]
        ends[:-1] &= self.white[1:]
        begins[heads], ends[tails] = solid[heads], solid[tails]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def byte_sums(self) -> Sums:
        return Sums(_BYTE_VALUES[self.data])

    def word_hashes(self) -> np.ndarray:
        return self.byte_sums().spans(self.start, self.end)

    def owners(self, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The document of each word, and whether ``width`` words of it start there."""
        owner = np.repeat(np.arange(len(self)), self.n_words)
        return owner, np.arange(len(owner)) + width <= self.first[1:][owner]


def slices(column: pa.Array, limit: int = SLICE_BYTES, rows: int = 1 << 30) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text and at most ``rows`` rows each, covering all rows."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(sizes):
        done = sizes[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        end = min(end, row + rows)
        yield row, end
        row = end


def repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once in the array."""
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return contained(values, twice)


def contained(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``chosen``."""
    if not len(chosen):
        return np.zeros(len(values), bool)
    bits = np.uint64((1 << max(16, len(chosen).bit_length() + 3)) - 1)
    marks = np.zeros(int(bits) + 1, bool)
    marks[chosen & bits] = True
    found = marks[values & bits]
    at = np.flatnonzero(found)
    place = np.minimum(np.searchsorted(chosen, values[at]), len(chosen) - 1)
    found[at] = chosen[place] == values[at]
    return found


def counts_by_owner(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marks are set between each two neighbouring bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(marks), bounds))
