"""Hashing the words of many texts at once, straight from Arrow string buffers.

A word's hash is a polynomial over its bytes, read off two prefix sums, so the
cost is a few array operations per byte and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SHINGLE_BASE = 0xD6E8FEB86659FD93

#: Bytes that separate words: the six ASCII white-space characters.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes outside letters; bytes of multi-byte characters count as letters.
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False

#: Bytes outside letters and digits.
NOT_ALNUM = NOT_LETTER.copy()
NOT_ALNUM[48:58] = False

#: A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse modulo 2^64, kept between calls."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, 1 << 20)
        made = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = (made[0], made[1])
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def small_batches(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


@dataclass(frozen=True)
class Words:
    """The words of several texts, in order: first and last byte, number of the text, and prefix sums for hashing."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    sums: np.ndarray

    def hashes(self, most: int | None = None) -> np.ndarray:
        """Hashes of the words, or of their first ``most`` bytes; a cut word differs from a whole one."""
        ends = self.ends if most is None else np.minimum(self.ends, self.starts + most)
        length = (ends - self.starts + (ends < self.ends) * (1 << 40)).astype(np.uint64)
        return mix((self.sums[ends] - self.sums[self.starts]) * _power_tables(len(self.sums))[1][self.starts] + length)


def find_words(column: pa.Array, separator: np.ndarray = SPACE) -> Words:
    """All words of a string column, lower-cased in A-Z; null counts as empty."""
    data, offsets = text_bytes(column)
    inside = ~separator[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[LOWER[data]] * _power_tables(len(data))[0][: len(data)], out=sums[1:])
    return Words(starts, ends, np.searchsorted(offsets, starts, "right") - 1, sums)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive words of one text; of all its words when it has fewer."""
    n = max(1, len(hashes) - width + 1) if len(hashes) else 0
    total = np.zeros(n, np.uint64)
    for k in range(min(width, len(hashes))):
        total = total * np.uint64(_SHINGLE_BASE) + hashes[k : k + n]
    return mix(total + np.uint64(min(width, len(hashes))))
