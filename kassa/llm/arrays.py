"""Text of Arrow batches as flat numpy arrays: bytes, words and their hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes (one long text may exceed it).
SLICE_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one to one)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``first_row, bytes, offsets`` for runs of rows; a NULL text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Hasher:
    """64-bit hashes of byte ranges from one running sum over a slice."""

    def __init__(self, lower: bool = False, blank: bytes = b"\t\n\x0b\x0c\r ") -> None:
        codes = np.arange(1, 257, dtype=np.uint64)
        self.codes = mixed(codes * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        if lower:
            self.codes[65:91] = self.codes[97:123]
        self.blank = np.zeros(256, bool)
        self.blank[list(blank)] = True
        self.base = 0x5851F42D4C957F2D
        self.power = np.ones(1, np.uint64)
        self.inverse = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        if len(self.power) < n:
            n = max(n, SLICE_BYTES + 1)
            for name, base in (("power", self.base), ("inverse", pow(self.base, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        self.grow(len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.power[: len(data)], out=out[1:])
        return out

    def ranges(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((sums[ends] - sums[starts]) * self.inverse[starts])

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``starts, ends, hashes, first``: words between blanks, and each row's first word (one more at the end)."""
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~self.blank[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        return starts, ends, self.ranges(self.sums(data), starts, ends), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` successive words and their row; a shorter row with words has one of all its words."""
    count = np.diff(first)
    rows = np.repeat(np.arange(len(count)), count)
    total = np.zeros(len(words), np.uint64)
    last = first[1:][rows] if len(rows) else np.zeros(0, np.int64)
    at = np.arange(len(words))
    for k in range(size):
        here = at + k < last
        part = np.zeros(len(words), np.uint64)
        part[here] = words[(at + k)[here]]
        total = mixed(total * np.uint64(3) + part + np.uint64(k))
    whole = (at + size <= last) | ((at == first[:-1][rows]) if len(rows) else False)
    return total[whole], rows[whole]
