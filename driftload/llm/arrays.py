"""Text columns as flat arrays: words, word hashes and rolling window hashes.

An Arrow string column is one byte buffer plus row offsets. The helpers here work
on that buffer with numpy, so a task handles millions of words without making a
Python object per word. Columns are cut into slices of bounded size first, which
bounds a task's memory whatever the number of rows in an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes that one step of a task holds as arrays (each byte needs up to about
# 50 bytes of working memory). A longer single text is still handled whole.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
WHITE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_MULTIPLIER = 0x9E3779B97F4A7C13  # odd, 3 modulo 8: powers stay distinct modulo 2^64
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2^64, at least n of each."""
    have = _powers.get(0)
    if have is None or len(have[0]) < n:
        size = max(n, SLICE_BYTES + (1 << 16))
        tables = []
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        have = _powers[0] = (tables[0], tables[1])
    return have


def byte_values(data: np.ndarray) -> np.ndarray:
    """The 64-bit value that stands for each byte in hashes of byte strings."""
    return _VALUES[data]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of values[start:end] for every span, from one prefix sum.

    The hash of a span is the polynomial of its values in a fixed multiplier modulo
    2^64, so equal spans have equal hashes wherever they stand.
    """
    powers, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """UTF-8 bytes of consecutive rows; row i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray
    first_row: int

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of rows of at most `limit` bytes (or one row). Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], row)
        row = end


@dataclass
class Words:
    """White-space separated words; those of row i are first[i]:first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def separated_slices(column: pa.Array, separators: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Like text_slices, but a longer text comes in several slices, cut behind separators.

    `separators` marks the byte values that separate words. Only a single longer word is
    handled whole.
    """
    for texts in text_slices(column, limit):
        n, start = len(texts.data), 0
        if n <= limit:
            yield texts
            continue
        while start < n:
            end = min(start + limit, n)
            if end < n:
                before = np.flatnonzero(separators[texts.data[start:end]])
                after = end if len(before) else end + int(np.argmax(np.append(separators[texts.data[end:]], True)))
                end = start + int(before[-1]) + 1 if len(before) else after
            yield Texts(texts.data[start:end], np.array([0, end - start]), texts.first_row)
            start = end


def words_of(texts: Texts, lower: bool = False, white: np.ndarray = WHITE) -> Words:
    """All runs of bytes other than white space (or what `white` marks instead), with a 64-bit hash of each."""
    data, offsets = texts.data, texts.offsets
    n = len(data)
    white = white[data]
    opens = np.ones(n + 1, dtype=bool)
    opens[1:] = np.append(white[: n - 1], True) if n else True
    opens[offsets] = True
    inside = ~white
    starts = np.flatnonzero(inside & opens[:n])
    closes = np.append(white, True)
    closes[offsets] = True
    ends = np.flatnonzero(inside & closes[1:]) + 1
    values = _VALUES[LOWER[data] if lower else data]
    return Words(starts, ends, np.searchsorted(starts, offsets), span_hashes(values, starts, ends))


def windows_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within one row, and the first word of each."""
    return windows(words.hashes, words.first, size)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    ends_of_row = np.repeat(first[1:], np.diff(first))
    at = np.flatnonzero(np.arange(len(hashes)) + size <= ends_of_row)
    return span_hashes(hashes, at, at + size), at
