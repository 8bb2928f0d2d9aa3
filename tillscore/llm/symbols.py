"""Vectorised views of a batch of texts: flat bytes, words and rolling hashes.

A batch of texts is handled as one flat array plus document offsets, so splitting
and hashing cost a few numpy passes instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

KEPT_POWERS = 1 << 21  # more are made anew for a very long text, so that workers don't hold them for good


def make_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    rows = np.full((2, n), [[BASE], [INVERSE]], np.uint64)
    rows[:, 0] = 1
    return tuple(np.multiply.accumulate(rows, axis=1))


kept_powers = lru_cache(1)(lambda: make_powers(KEPT_POWERS))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    base, inverse = kept_powers() if n <= KEPT_POWERS else make_powers(n)
    return base[:n], inverse[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Rolling:
    """Hashes of arbitrary spans of a symbol array, each in constant time."""

    def __init__(self, codes: np.ndarray):
        power, self.inverse = powers(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * power[:-1], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def grams(self, k: int) -> np.ndarray:
        """The hash of the k symbols from each position on."""
        if len(self.sums) <= k:
            return np.zeros(0, np.uint64)
        return mix((self.sums[k:] - self.sums[:-k]) * self.inverse[: len(self.sums) - k])


def flat(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and each text's offsets; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks)
    kind = pa.large_binary()
    texts = (texts.fill_null("") if not pa.types.is_binary(texts.type) else texts.fill_null(b"")).cast(kind)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch | pa.Table, column: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about `most` bytes of text each, so that working arrays stay small."""
    sizes = np.diff(flat(batch.column(column))[1])
    group = (np.cumsum(sizes) - sizes) // most
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()  # workers live on, and so would this memory


class Words:
    """The words of a batch: byte spans, 64-bit codes and each document's offsets among them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES):
        inside = ~separators[data]
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[offsets[offsets < len(data)]] = False
        after[offsets[offsets > 0] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.offsets = np.searchsorted(self.starts, offsets)
        self.codes = Rolling(BYTE_CODES[data]).spans(self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)


def within(offsets: np.ndarray, k: int, n: int) -> np.ndarray:
    """Which of the n positions start k symbols that end inside their own document."""
    owner_end = np.repeat(offsets[1:], np.diff(offsets))[:n]
    return np.arange(n) + k <= owner_end


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct k-word shingles of each document, and the documents' offsets among them.

    A document of fewer than k words has its whole sequence as its one shingle; one
    without words has none.
    """
    rolling, counts = Rolling(words.codes), np.diff(words.offsets)
    sizes = np.where(counts >= k, counts - k + 1, counts > 0)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    values = np.zeros(offsets[-1], np.uint64)
    grams = rolling.grams(k)
    short = np.flatnonzero((counts > 0) & (counts < k))
    whole = np.ones(len(values), bool)
    whole[offsets[short]] = False
    values[whole] = grams[within(words.offsets, k, len(grams))]
    values[offsets[short]] = rolling.spans(words.offsets[short], words.offsets[short + 1])
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[offsets[:-1][sizes > 0]] = True
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]
