"""Words of many texts at once, as numpy arrays over Arrow's UTF-8 buffers.

A word is a run of bytes outside ASCII white space (0x20 and 0x09-0x0D). Words
and word windows are identified by 64-bit polynomial hashes, so a task handles
millions of words without creating a Python object for any of them. Two
different words or windows among n share a hash with probability n^2 / 2^65.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer single text is handled alone.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C13 | 1
_WORD_BASE = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_CODES = np.random.default_rng(20_240_607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[ord("A"): ord("Z") + 1] = _CODES[ord("a"): ord("z") + 1]

_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64, kept between calls up to the chunk size."""
    have = _tables.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        have = np.cumprod(factors, dtype=np.uint64)
        if n <= CHUNK_BYTES + 1:
            _tables[base] = have
    return have[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread hash values evenly over all 64 bits (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """Consecutive texts: their bytes, and where each begins and ends among them."""

    data: np.ndarray
    offsets: np.ndarray
    first_row: int

    def __len__(self) -> int:
        return len(self.offsets) - 1


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of up to ``limit`` bytes; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Texts(data[offsets[row]: offsets[stop]], offsets[row: stop + 1] - offsets[row], row)
        row = stop


def hash_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hashes of the bytes from each start to its end; ``fold_case`` takes A-Z as a-z."""
    data = texts.data
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED if fold_case else _CODES)[data] * _powers(_BASE, len(data)), out=sums[1:], dtype=np.uint64)
    return mix((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)[starts])


@dataclass
class Words:
    """The words of some texts. ``bounds[i]:bounds[i + 1]`` are the words of text i."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def split(texts: Texts, fold_case: bool = False) -> Words:
    """Find and hash the words; ``fold_case`` takes A-Z as a-z."""
    data, offsets = texts.data, texts.offsets
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    finishes = inside[:-1] & ~inside[1:]
    tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    finishes[tails] = inside[tails]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(finishes) + 1
    return Words(starts, ends, hash_spans(texts, starts, ends, fold_case), np.searchsorted(starts, offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words within one text."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words.hashes * _powers(_WORD_BASE, n), out=sums[1:], dtype=np.uint64)
    hashes = (sums[size:] - sums[:-size]) * _powers(pow(_WORD_BASE, -1, 1 << 64), n)[: n - size + 1]
    last = np.repeat(words.bounds[1:], words.counts())[: n - size + 1]
    at = np.flatnonzero(np.arange(n - size + 1) + size <= last)
    return at, mix(hashes[at])


def signed(values: np.ndarray) -> np.ndarray:
    """Hash values as Spark's long."""
    return values.view(np.int64)
