"""Words, lines and n-grams of many texts at once, as numpy arrays.

An Arrow string column already holds all texts of a batch in one byte buffer. The
functions here find word and line borders in that buffer and hash every word in a few
vectorised passes, so a task spends nanoseconds, not microseconds, on a word.

Hashes are 64-bit and the same on every machine. Words and n-grams count as equal when
their hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 2 << 20
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[np.uint64, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """`base` to the powers 0 to n - 1."""
    if len(_powers.get(base, ())) < n:
        grown = np.full(max(n, min(2 * n, SLICE_BYTES + 1)), base, dtype=np.uint64)
        grown[0] = 1
        _powers[base] = np.multiply.accumulate(grown)
    return _powers[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Texts:
    """The texts of one slice of a batch: all their bytes, and where each begins and ends."""

    data: np.ndarray
    offsets: np.ndarray
    lower: bool = False

    def __post_init__(self) -> None:
        self._sums: np.ndarray | None = None

    def _hash_sums(self) -> np.ndarray:
        """Running sums that give the hash of any span. Made when first asked for, as they take many times the text's memory."""
        if self._sums is None:
            codes = _BYTE_CODES[_LOWER] if self.lower else _BYTE_CODES
            n = len(self.data)
            self._sums = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(codes[self.data] * _power(_BASE, n)[:n], out=self._sums[1:])
        return self._sums

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span; equal bytes give equal hashes wherever they stand."""
        sums = self._hash_sums()
        return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(self.data) + 1)[starts])

    def spans(self, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every longest run of bytes other than the separators; none crosses texts."""
        inner = np.ones(256, dtype=bool)
        inner[list(separators)] = False
        inside = inner[self.data]
        first = np.zeros(len(self.data) + 1, dtype=bool)
        first[self.offsets] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | first[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | first[1:-1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every line between newlines, empty ones too, and each text's first line number."""
        breaks = np.flatnonzero(self.data == 10)
        text_of = np.searchsorted(self.offsets, breaks, side="right") - 1
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        counts = np.bincount(text_of, minlength=len(self)) + 1
        firsts = np.concatenate([[0], np.cumsum(counts)])
        ends = np.empty_like(starts)
        ends[:-1] = starts[1:] - 1
        ends[firsts[1:] - 1] = self.offsets[1:]
        return starts, ends, firsts

    def per_text(self, starts: np.ndarray) -> np.ndarray:
        """Given sorted span starts, the number of each text's first span; the last entry is the total."""
        return np.searchsorted(starts, self.offsets)


def slices(column: pa.Array | pa.ChunkedArray, lower: bool = False, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into runs of rows with about `size` bytes of text; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
        high = min(high, len(column))
        yield low, high, Texts(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], lower)
        low = high


def grams(words: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words within a text, by the number of their first word.

    `firsts` has each text's first word number and the total. Returns the numbers and the hashes.
    """
    if len(words) < n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    room = len(words) - n + 1
    total = np.zeros(room, dtype=np.uint64)
    for k in range(n):
        total = total * _STEP + words[k : k + room]
    fits = np.ones(room, dtype=bool)
    for k in range(1, n):  # a run may not begin in the last n - 1 words of a text
        late = firsts[1:-1] - k
        fits[late[(late >= 0) & (late < room)]] = False
    at = np.flatnonzero(fits)
    return at, mix(total[at])


def covered(at: np.ndarray, n: int, size: int) -> np.ndarray:
    """Marks the words that lie in any of the runs of n words beginning at the given numbers."""
    steps = np.zeros(size + 1, dtype=np.int32)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + n, -1)
    return np.cumsum(steps[:-1]) > 0


def signed(values: np.ndarray) -> pa.Array:
    """64-bit hashes as a column that Spark reads as long."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
