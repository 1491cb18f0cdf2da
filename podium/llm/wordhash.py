"""Vectorised word and n-gram hashing of Arrow text columns.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Those are single bytes in
UTF-8, so words are found and hashed on the column's raw bytes without one
Python object per word.  Hashes are 64 bits wide and the same on every
machine and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first n powers of the step (or of its inverse) modulo 2**64."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), _STEP if kind == "up" else _UNSTEP, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def prefix_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running sums from which ``span_hashes`` gives the hash of any span of the bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER if lower else _BYTE)[data] * _power("up", len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans of bytes; equal spans have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power("down", len(sums))[starts])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (an invertible finaliser)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


@dataclass
class Words:
    """Word hashes of a run of texts; text i has ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of texts of about ``size`` bytes; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        stop = min(max(stop, row + 1), n)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def hash_words(column: pa.Array, lower: bool = True) -> Iterator[Words]:
    """Word hashes of every text of a column, in runs; A-Z are folded when ``lower``."""
    for first, data, offsets in text_chunks(column):
        n = len(data)
        if not n:
            none = np.zeros(0, np.int64)
            yield Words(first, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none, data)
            continue
        gap = _SEPARATOR[data]
        fresh = np.ones(n + 1, bool)
        fresh[1:-1] = gap[:-1]
        fresh[offsets] = True
        starts = np.flatnonzero(fresh[:-1] & ~gap)
        over = np.ones(n, bool)
        over[:-1] = gap[1:]
        over[offsets[(offsets > 0)] - 1] = True
        ends = np.flatnonzero(over & ~gap) + 1
        hashes = span_hashes(prefix_sums(data, lower), starts, ends)
        yield Words(first, hashes, np.searchsorted(starts, offsets), starts, ends, data)


def shingle_hashes(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the bounds of each text's runs.

    A text of 1 to width - 1 words has one shingle, all its words; a text
    without words has none.  Repeats are kept.
    """
    h, counts = words.hashes, np.diff(words.bounds)
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(per_text)))
    at = np.repeat(words.bounds[:-1] - bounds[:-1], per_text) + np.arange(bounds[-1])
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate((h, np.zeros(width, np.uint64)))
    short = np.repeat(counts < width, per_text)
    length = np.repeat(counts, per_text)
    for k in range(width):
        part = padded[at + k]
        if short.any():
            part = np.where(short & (k >= length), np.uint64(0), part)
        out = (out + part) * np.uint64(_STEP)
        out ^= out >> np.uint64(29)
    return mix(out), bounds
