"""Word and shingle hashes of whole text columns, computed on Arrow buffers with numpy.

Words are runs of bytes other than space and 0x09-0x0D, with A-Z lower-cased.
Each gets a 64-bit hash; no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 1 << 18
BASE = 0x9E3779B97F4A7C15


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Let an Arrow function give back the memory of its batches at its end; Python workers live on and would keep it."""

    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return tidied


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser that spreads every input bit over the whole word."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column; null counts as the empty text."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return offsets.astype(np.int64), np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


class WordHasher:
    """Hashes the words of text columns; one per task, as it keeps its power tables."""

    def __init__(self):
        byte = np.arange(256, dtype=np.uint64)
        lower = np.where((byte >= 65) & (byte <= 90), byte + np.uint64(32), byte)
        self.value = mix((lower + np.uint64(1)) * np.uint64(BASE))
        self.space = (byte == 32) | ((byte >= 9) & (byte <= 13))
        self.up = self.down = np.ones(0, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, WINDOW + 1)
            self.up, self.down = np.ones(n, np.uint64), np.ones(n, np.uint64)
            self.up[1:], self.down[1:] = BASE, pow(BASE, -1, 1 << 64)
            np.cumprod(self.up, out=self.up)
            np.cumprod(self.down, out=self.down)

    def _window(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and hashes of the words in ``data``; a text starts at each of ``cuts``."""
        self._powers(len(data) + 1)
        gap = np.ones(len(data) + 1, bool)
        gap[:-1] = self.space[data]
        first, last = ~gap[:-1], ~gap[:-1]
        first[1:] &= gap[:-2]
        last &= gap[1:]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        first[cuts] |= ~gap[cuts]
        last[cuts - 1] |= ~gap[cuts - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.value[data] * self.up[: len(data)], out=total[1:])
        return start, end, mix((total[end] - total[start]) * self.down[start] + (end - start).astype(np.uint64))

    def __call__(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, words per row, hashes) for runs of rows; every row comes once and whole."""
        offsets, data = buffers(column)
        row, rows = 0, len(offsets) - 1
        while row < rows:
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + WINDOW, "right")) - 1)
            stop = min(stop, rows)
            lo, hi = offsets[row], offsets[stop]
            if stop - row > 1 or hi - lo <= WINDOW:
                cuts = offsets[row : stop + 1] - lo
                start, _, hashes = self._window(data[lo:hi], cuts)
                yield row, np.diff(np.searchsorted(start, cuts)), hashes
            else:
                parts = [self._window(data[a:b], np.zeros(0, np.int64))[2] for a, b in self._pieces(data, lo, hi)]
                hashes = np.concatenate(parts)
                yield row, np.array([len(hashes)]), hashes
            row = stop

    def _pieces(self, data: np.ndarray, lo: int, hi: int) -> Iterator[tuple[int, int]]:
        """Cut one long text at white space into windows."""
        while lo < hi:
            end = min(lo + WINDOW, hi)
            while end < hi:
                gaps = np.flatnonzero(self.space[data[end : end + WINDOW]])
                if len(gaps):
                    end += int(gaps[0])
                    break
                end = min(end + WINDOW, hi)
            yield lo, end
            lo = end


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Distinct hashes, sorted, of the runs of ``k`` words; a shorter text is one run, no words give none."""
    if not len(words):
        return words
    width = min(k, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for j in range(width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[j : j + n]
    total = np.sort(mix(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
