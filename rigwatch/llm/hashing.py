"""Vectorised 64-bit hashes of byte ranges, word shingles and vectors of texts.

Texts arrive as Arrow string columns. Their UTF-8 bytes already lie one after
the other in one buffer, so a prefix sum of ``code(byte) * BASE**position``
(modulo 2**64) gives the hash of any byte range in two lookups. The hashes are
equal in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.Generator(np.random.PCG64(20240101)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


class TextSlice(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a column: row i has ``data[bounds[i - first] : bounds[i - first + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into runs of whole rows of about ``most`` bytes. A null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, side="right")) - 1)
        yield TextSlice(first, last, raw[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last
    pa.default_memory_pool().release_unused()  # a worker lives on after its task, and should not keep what batches needed


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    have = _powers[base]
    while len(have) < n:
        step = np.uint64(pow(base, len(have), 1 << 64))
        have = np.concatenate([have, have * step])
    _powers[base] = have if len(have) <= 8 * SLICE_BYTES else have[: 2 * SLICE_BYTES]
    return have[:n]


class RangeHashes:
    """Hashes of the byte ranges of one slice."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        terms = (_LOWER_CODES if fold_case else _CODES)[data]
        terms *= _power(_BASE, len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each range [start, end); equal bytes have equal hashes wherever they stand."""
        return mix((self._sums[end] - self._sums[start]) * _power(_BASE_INVERSE, len(self._sums))[start])

    def windows(self, length: int) -> np.ndarray:
        """The hashes of all ranges of ``length`` bytes, by start."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * _power(_BASE_INVERSE, n)) if n else np.zeros(0, np.uint64)


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words: runs without space, tab, line feed, vertical tab, form feed and carriage return."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = bounds[1:-1]
    cuts = cuts[cuts < len(data)]
    first[cuts] = inside[cuts]
    last = np.empty_like(inside)
    last[:-1] = inside[:-1] & (~inside[1:] | first[1:])
    last[-1] = inside[-1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_shingles(piece: TextSlice, words: int) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its runs of ``words`` words, A to Z lower-cased.

    A row with fewer words has one shingle, all its words; a row without words has none.
    """
    start, end = word_bounds(piece.data, piece.bounds)
    hashes = RangeHashes(piece.data, fold_case=True)(start, end)
    of_row = np.searchsorted(start, piece.bounds)
    for a, b in zip(of_row[:-1].tolist(), of_row[1:].tolist()):
        n = min(words, b - a)
        if n == 0:
            yield np.zeros(0, np.uint64)
            continue
        run = np.full(b - a - n + 1, n, np.uint64)
        for k in range(n):
            run = run * np.uint64(0x9E3779B97F4A7C15) + hashes[a + k : b - n + 1 + k]
        yield np.unique(mix(run))
