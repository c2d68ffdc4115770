"""Whole batches of texts as numpy byte arrays: word spans, word hashes and shingles.

Arrow keeps a string column as one byte buffer plus offsets, so the words of
thousands of documents can be found and hashed with a few array operations
instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time. A longer document is worked on alone.
SLICE_BYTES = 2 << 20

_RNG = np.random.default_rng(20240229)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Words made of digits, letters and everything outside ASCII.
ALNUM_WORD = np.zeros(256, dtype=bool)
ALNUM_WORD[ord("0"):ord("9") + 1] = True
ALNUM_WORD[ord("a"):ord("z") + 1] = True
ALNUM_WORD[ord("A"):ord("Z") + 1] = True
ALNUM_WORD[128:] = True

#: Words between ASCII white space.
SPACED_WORD = np.ones(256, dtype=bool)
SPACED_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_column(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its n + 1 offsets into them; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` bytes each."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


class Words:
    """The words of consecutive documents: ``start`` and ``end`` in ``data``, and ``bounds[d]:bounds[d + 1]`` of document d."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray):
        self.data = LOWER[data]
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = word_byte[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        ends = ~inside
        ends[1:] &= inside[:-1]
        ends[0] = False
        cut = offsets[1:-1]
        cut = cut[(cut > 0) & (cut < len(data))]
        joined = cut[inside[cut] & inside[cut - 1]]  # a word may end where the next document begins with one
        begins[joined] = True
        ends[joined] = True
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends)
        self.bounds = np.searchsorted(self.start, offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's lower-cased bytes."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        length = self.end - self.start
        longest = int(length.max())
        powers = np.full(longest, _STEP, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        if longest <= 64:
            total = np.zeros(len(length), np.uint64)
            order = np.argsort(length, kind="stable")
            at, left = self.start[order], length[order]
            for i in range(longest):
                first = int(np.searchsorted(left, i, "right"))
                total[order[first:]] += _BYTE_CODES[self.data[at[first:] + i]] * powers[i]
        else:
            firsts = np.concatenate([[0], np.cumsum(length)[:-1]])
            inner = np.arange(int(length.sum())) - np.repeat(firsts, length)
            values = _BYTE_CODES[self.data[np.repeat(self.start, length) + inner]] * powers[inner]
            total = np.add.reduceat(values, firsts)
        return mix(total + length.astype(np.uint64))

    def text(self, word: int) -> str:
        return self.data[self.start[word]:self.end[word]].tobytes().decode("utf-8", "replace")


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of every k consecutive words, by the place of the first; shorter inputs give none."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total = total * _STEP + words[i:i + n]
    return mix(total)
