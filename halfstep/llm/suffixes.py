"""Suffix arrays by two-stage sorting, in numpy.

Only suffixes smaller than their successor are sorted directly. The rest follow
by one scan over the buckets of first bytes: each placed suffix puts the one
before it, if that is larger, next in its own bucket.
"""

from __future__ import annotations

import numpy as np

#: Suffixes are told apart by this many bytes at least.
DEPTH = 56


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, zeros beyond the end."""
    padded = np.concatenate((data, np.zeros(DEPTH + 8, np.uint8))).astype(np.uint64)
    for width in (1, 2, 4):
        padded[:-width] = (padded[:-width] << np.uint64(8 * width)) | padded[width:]
    return padded


def _direct(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places in order of their first 56 bytes."""
    places = places[np.argsort(keys[places], kind="stable")]
    new = np.ones(len(places), bool)
    new[1:] = keys[places[1:]] != keys[places[:-1]]
    for depth in range(8, DEPTH, 8):
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        group, key = np.cumsum(new)[at], keys[places[at] + depth]
        order = np.lexsort((key, group))
        places[at], key = places[at[order]], key[order]
        fresh = new[at]
        fresh[1:] |= key[1:] != key[:-1]
        new[at] = fresh
    return places


def suffix_array(data: np.ndarray, keys: np.ndarray | None = None) -> np.ndarray:
    """Starts of all suffixes of ``data`` in order; those equal in 56 bytes in any order."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    keys = eights(data) if keys is None else keys
    # Smaller than the successor: the next different byte is larger.
    step = np.sign(np.diff(data.astype(np.int16), append=-1))
    changes = np.flatnonzero(step)
    small = _direct(np.flatnonzero(step[changes[np.searchsorted(changes, np.arange(n))]] > 0), keys)
    bounds = np.searchsorted(data[small], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        bucket, wave = [], np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(wave):
            bucket.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[data[wave] == byte]
        bucket.append(small[bounds[byte]:bounds[byte + 1]])
        placed = np.concatenate(bucket)
        out.append(placed)
        before = placed[placed > 0] - 1
        first = data[before]
        before, first = before[first > byte], first[first > byte]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        starts = np.searchsorted(first, np.arange(257))
        for b in np.flatnonzero(np.diff(starts)):
            waiting[b].append(before[starts[b]:starts[b + 1]])
    return np.concatenate(out)


def common_prefix(keys: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in order, whether it shares ``length`` (8 to 56) bytes with the one before."""
    same = np.zeros(len(order), bool)
    same[1:] = True
    for depth in (*range(0, length - 7, 8), length - 8):
        same[1:] &= keys[order[1:] + depth] == keys[order[:-1] + depth]
    return same
