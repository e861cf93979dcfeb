"""Words and lines of Arrow text columns as NumPy arrays, for use inside Spark tasks.

A word is a run of bytes other than the ASCII blanks (space, tab to carriage
return), which is the same on UTF-8 bytes as on characters.  All documents of a
batch are cut and hashed at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Odd multipliers of the polynomial hashes; any large odd numbers do.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93

SLICE_BYTES = 2 << 20


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values over all bits (an invertible finaliser)."""
    x = x + np.uint64((seed * 0x632BE59BD9B4E019 + 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(texts) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(table, column: str = "text", limit: int = SLICE_BYTES) -> Iterator:
    """Consecutive parts of a batch with about ``limit`` bytes in ``column`` each, to bound memory."""
    sizes = pc.fill_null(pc.binary_length(table.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(part)]):
        if stop > start:
            yield table.slice(start, stop - start)


class Words:
    """The words of a batch of texts: byte spans, the first word of each text, and word hashes."""

    def __init__(self, texts, lower: bool = False):
        data, self.rows = text_buffer(texts)
        self.data = LOWER[data] if lower else data
        blank = BLANK[self.data]
        edge = np.zeros(len(data) + 1, bool)
        edge[self.rows] = True
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= blank[:-1]
        after[:-1] |= blank[1:]
        self.starts = np.flatnonzero(before & ~blank)
        self.ends = np.flatnonzero(after & ~blank) + 1
        self.first = np.searchsorted(self.starts, self.rows)
        self._blank = blank

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word; it depends on the word's bytes alone."""
        if not len(self):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        begin = np.cumsum(lengths) - lengths
        letters = self.data[~self._blank]
        place = np.arange(len(letters), dtype=np.int32) - np.repeat(begin.astype(np.int32), lengths)
        powers = np.full(int(lengths.max()), BYTE_BASE, np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        codes = mix(np.arange(256, dtype=np.uint64))
        return mix(np.add.reduceat(codes[letters] * powers[place], begin) + lengths.astype(np.uint64))

    def fits(self, size: int) -> np.ndarray:
        """For each window of ``size`` words of the whole batch: does it lie within one text?"""
        n = len(self) - size + 1
        if n <= 0:
            return np.zeros(0, bool)
        return np.arange(n) + size <= np.repeat(self.first[1:], np.diff(self.first))[:n]


def windows(hashes: np.ndarray, size: int, base: int = WORD_BASE) -> np.ndarray:
    """Rabin-Karp hash (modulo 2**64) of every ``size`` consecutive values, joined from windows of doubling width."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64)
    whole, covered, part, width, left = None, 0, hashes, 1, size
    while left:
        shift = np.uint64(pow(base, width, 1 << 64))
        if left & 1:
            keep = n - covered - width + 1
            whole = part if whole is None else whole[:keep] * shift + part[covered:covered + keep]
            covered += width
        left >>= 1
        if left:
            keep = n - 2 * width + 1
            part = part[:keep] * shift + part[width:width + keep]
            width *= 2
    return whole
