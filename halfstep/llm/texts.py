"""Whole texts as byte arrays: slicing Arrow batches, finding words, hashing them.

Everything here works on one Arrow batch inside a task. Texts are cut into
slices of bounded size (one text at least), so a task's memory follows its
longest text and not the number of rows in a batch. A null text counts as
empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words that white space separates: all but space and 0x09 to 0x0D.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers = {_FACTOR: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


class Slice(NamedTuple):
    """Rows ``start`` to ``stop`` of a batch; text i is data[offsets[i]:offsets[i + 1]]."""

    start: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of a string column as byte slices of about ``limit`` bytes."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    if not n:
        return
    _, raw, data = column.buffers()
    offsets = np.frombuffer(raw, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(n, max(stop, start + 1))
        yield Slice(start, stop, data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start])
        start = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word (and the total)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = word_bytes[data]
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(factor: int, n: int) -> np.ndarray:
    """factor ** i modulo 2 ** 64 for i below n."""
    if len(_powers[factor]) < n:
        table = np.full(max(n, SLICE_BYTES + 1), factor, np.uint64)
        table[0] = 1
        _powers[factor] = np.multiply.accumulate(table)
    return _powers[factor][:n]


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``hashes_between`` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_FACTOR, len(data)), out=sums[1:])
    return sums


def hashes_between(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes have equal hashes."""
    return mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return hashes_between(running_sums(data), starts, ends)


def word_hashes(part: Slice, word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z in lower case, and for each text the index of its first word."""
    data = LOWER[part.data]
    starts, ends, first = word_spans(data, part.offsets, word_bytes)
    return span_hashes(data, starts, ends), first


def column_word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """:func:`word_hashes` of a whole column, worked out slice by slice to need little memory besides the result."""
    parts = [word_hashes(part) for part in slices(column)]
    sizes = np.concatenate([np.diff(first) for _, first in parts])
    return np.concatenate([words for words, _ in parts]), np.concatenate(([0], np.cumsum(sizes)))
