"""Vectorised scans over Arrow batches of texts: words, lines, word windows, hashes.

Texts are read as their UTF-8 bytes. A word is a maximal run of bytes other than space and
tab to carriage return. A word, line or any other stretch is identified by a 64-bit hash
taken from one running sum over the bytes, so every stretch costs the same. NULL texts
count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BREAKS = np.zeros(256, bool)
_WORD_BREAKS[[0x20, *range(0x09, 0x0E)]] = True
_SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Texts:
    """The texts of one slice as a single byte array; ``offsets[i]:offsets[i + 1]`` is text i."""

    def __init__(self, column: pa.Array, fold_case: bool = False):
        column = pc.fill_null(column, "").cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][: len(column) + 1]
        raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        self.data = raw[offsets[0]: offsets[-1]] if len(offsets) else raw[:0]
        self.offsets = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)
        self.n_bytes = np.diff(self.offsets)
        values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[self.data]
        size = 1 << max(20, int(len(self.data) + 1).bit_length())
        self._up, self._down = _powers(size)
        self._sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values * self._up[: len(values)], out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.n_bytes)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each byte stretch; equal stretches have equal hashes wherever they stand."""
        raw = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mix(raw + (ends - starts).astype(np.uint64))

    def words(self, punctuation: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the index of the text it stands in. Without
        ``punctuation``, every ASCII character but letters and digits ends a word too."""
        inside = ~(_WORD_BREAKS if punctuation else _SIGNS)[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(inside))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, side="right") - 1

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every line (split at line feeds) and the index of its text."""
        feeds = np.flatnonzero(self.data == 0x0A)
        starts = np.concatenate([self.offsets[:-1], feeds + 1])
        ends = np.concatenate([self.offsets[1:], feeds])
        text = np.concatenate([np.arange(len(self)), np.searchsorted(self.offsets, feeds, side="right") - 1])
        by_start, by_end = np.lexsort((starts, text)), np.lexsort((ends, text))
        return starts[by_start], ends[by_end], text[by_start]

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum of a per-byte weight over each text."""
        sums = np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def windows(words: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``n`` words inside one text, and the position of its first word."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    at = np.flatnonzero(text[:count] == text[n - 1:])
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(_BASE) + words[at + k])
    return out, at


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs of at most ``limit`` bytes of text; a longer text
    makes a run by itself."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            reach = (ends[at - 1] if at else 0) + limit
            to = max(at + 1, int(np.searchsorted(ends, reach, side="right")))
            yield batch.slice(at, to - at)
            at = to
