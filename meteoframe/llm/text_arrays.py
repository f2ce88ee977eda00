"""Text columns as numpy arrays: words, lines and window hashes of many documents at once.

A batch's text column is one byte buffer with row offsets, so words are found
and hashed for all of its rows together, without a Python loop over words.
Words are maximal runs of bytes other than space and U+0009..U+000D; in UTF-8
these separators never occur inside another character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer document is a chunk of its own.
CHUNK_BYTES = 2 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """The 64-bit finaliser of splitmix64: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=8)
def _powers_to(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    return _powers_to(base, 1 << max(16, (n - 1).bit_length()))[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each span, equal for equal contents."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(base, n), out=sums[1:])
    inverse = powers(pow(base, -1, 1 << 64), n + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


class Texts:
    """The texts of some rows: ``data[offsets[i]:offsets[i + 1]]`` are the bytes of row i."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = LOWER_ASCII[data] if lower else data
        self.offsets = offsets
        in_word = ~IS_SPACE[data]
        self.in_word = in_word
        begins = in_word.copy()
        begins[1:] &= ~in_word[:-1]
        firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[firsts] = in_word[firsts]
        stops = in_word.copy()
        stops[:-1] &= ~in_word[1:]
        lasts = firsts - 1
        lasts = lasts[lasts >= 0]
        stops[lasts] = in_word[lasts]
        #: Byte spans of the words, and the number of words before each row.
        self.word_starts = np.flatnonzero(begins)
        self.word_ends = np.flatnonzero(stops) + 1
        self.word_offsets = np.searchsorted(self.word_starts, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def word_hashes(self) -> np.ndarray:
        return span_hashes(BYTE_CODES[self.data], self.word_starts, self.word_ends, BYTE_BASE)

    def word_rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self)), np.diff(self.word_offsets))

    def window_starts(self, width: int) -> np.ndarray:
        """First words of all windows of ``width`` words that lie within one row."""
        room = np.repeat(self.word_offsets[1:], np.diff(self.word_offsets))
        return np.flatnonzero(np.arange(len(room)) + width <= room)


def window_hashes(words: np.ndarray, starts: np.ndarray, width: int, base: int = WORD_BASE) -> np.ndarray:
    """Hashes of the windows of ``width`` consecutive word hashes at ``starts``."""
    return span_hashes(words, starts, starts + width, base)


def text_chunks(batch: pa.RecordBatch, column: str = "text", lower: bool = False,
                max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, Texts]]:
    """Pieces of a batch as ``(first row, texts)``; null texts are empty."""
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    rows = len(texts)
    if rows == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + rows + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, Texts(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first],
                           lower)
        first = last
