"""Vectorised word and shingle hashing over Arrow text columns.

Texts are hashed as UTF-8 bytes with numpy, many rows at a time, so a task
spends nanoseconds per character and never builds a Python string per word.
Words are runs of bytes that a 256-entry table marks as word bytes; every
separator used here is ASCII, so working on bytes equals working on
characters.  A-Z hash like a-z.

A word's hash is a polynomial over random byte values, read from prefix sums
modulo 2**64, and then mixed.  Different words share a 64-bit hash with a
probability around 2**-50 or less.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Rows are hashed in runs of about this many bytes; one longer text is one run.
RUN_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def _table(separators: range | list[int]) -> np.ndarray:
    words = np.ones(256, dtype=bool)
    words[list(separators)] = False
    return words


#: Words between white space: anything but space, tab, LF, VT, FF and CR.
BETWEEN_SPACES = _table([0x20, *range(0x09, 0x0E)])
#: Words of digits, letters and all non-ASCII characters.
ALPHANUMERIC = _table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class Words(NamedTuple):
    """Word hashes of a run of rows; row i owns words first[i]:first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))[_LOWER]
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, RUN_BYTES)
        steps = np.full(size, _MULTIPLIER, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = _INVERSE
        _inverses = np.cumprod(steps)
    return _powers, _inverses


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into runs: (first row, row after the last, bytes, offsets).

    Nulls count as empty texts.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + run_bytes, side="right")) - 1)
        stop = min(stop, n)
        yield row, stop, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def hash_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Hash every word of a run of texts, ignoring the case of A-Z."""
    n = len(data)
    if not n:
        return Words(np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64))
    inside = word_bytes[data]
    joined = inside[1:] & inside[:-1]  # byte i + 1 continues the word of byte i
    cuts = offsets[1:-1]
    joined[cuts[(cuts > 0) & (cuts < n)] - 1] = False
    starts = inside.copy()
    starts[1:] &= ~joined
    ends = inside
    ends[:-1] &= ~joined
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    powers, inverses = _power_tables(n)
    sums = np.empty(n + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_BYTES[data] * powers[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def hash_shingles(words: Words, size: int) -> Words:
    """Hash each run of ``size`` consecutive words of a row.

    A row with fewer words, but at least one, has its whole word sequence as
    its only shingle; a row without words has none.
    """
    counts = np.diff(words.first)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(shingles)))
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], shingles)
    last = np.repeat(words.first[1:], shingles)
    padded = np.concatenate((words.hashes, np.zeros(size, dtype=np.uint64)))
    total = np.zeros(len(at), dtype=np.uint64)
    short = bool((counts < size).any())
    for k in range(size):
        total *= np.uint64(_MULTIPLIER)
        total += np.where(at + k < last, padded[at + k], np.uint64(0)) if short else padded[at + k]
    return Words(mix(total), first)
