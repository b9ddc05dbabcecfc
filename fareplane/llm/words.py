"""Vectorised words of text columns, for use inside Arrow functions.

A text column is handled as one run of UTF-8 bytes.  Words are maximal runs of
bytes of a class; every word becomes a 64-bit polynomial hash of its
lower-cased (A-Z only) bytes, so counting and comparing words needs no Python
string per word.  Two different words share a hash with odds of about 2^-60.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that one step handles at once; a single longer text is still taken whole.
STEP_BYTES = 512 << 10

_BASE = 0x9E3779B97F4A7C13
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SEEDS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _byte_class(member) -> np.ndarray:
    return np.array([member(b) for b in range(256)])


#: Bytes of words between white space (space and \t \n \v \f \r).
SPACED = _byte_class(lambda b: b != 32 and not 9 <= b <= 13)
#: Bytes of words of letters and digits; every byte of a non-ASCII character counts.
ALNUM = _byte_class(lambda b: 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128)


class Words(NamedTuple):
    """Word hashes of several texts; text i has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    lengths: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, and where each text begins; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def steps(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, one row at least.

    Before the first and after the last one, Arrow's unused memory goes back to the system: earlier tasks may
    have left some, and the worker may idle while others need it.
    """
    pa.default_memory_pool().release_unused()
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = utf8(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end
    pa.default_memory_pool().release_unused()


_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, STEP_BYTES + 1)
        fill = np.full(size, _BASE, np.uint64)
        fill[0] = 1
        _powers = np.multiply.accumulate(fill)
        fill[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.multiply.accumulate(fill)
    return _powers, _inverses


def word_hashes(column: pa.Array, members: np.ndarray = SPACED) -> Words:
    """Hash every word of every text, in order."""
    data, bounds = utf8(column)
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(column) + 1, np.int64), np.empty(0, np.int64))
    inside = members[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:] = inside[:-1]
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    powers, inverses = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return Words(mix((sums[ends] - sums[starts]) * inverses[starts]), np.searchsorted(starts, bounds), ends - starts)


def hash_word(word: str) -> int:
    """The hash that ``word_hashes`` gives one word."""
    total = sum((int(_LOWER[b]) + 1) * pow(_BASE, i, 1 << 64) for i, b in enumerate(word.encode()))
    return int(mix(np.array([total % (1 << 64)], np.uint64))[0])


def shingle_sets(words: Words, width: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``width`` words.

    A text of fewer words has its whole sequence as its only shingle; a text
    without words has none.
    """
    h, bounds = words.hashes, words.bounds
    n = max(0, len(h) - width + 1)
    joined = np.zeros(n, np.uint64)
    for i in range(width):
        joined += h[i : i + n] * _SEEDS[i]
    joined = mix(joined)
    out = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= width:
            own = np.sort(joined[start : end - width + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            out.append(own[keep])
        elif end > start:
            short = np.add.reduce(h[start:end] * _SEEDS[: end - start]) + np.uint64(end - start)
            out.append(mix(np.array([short], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out
