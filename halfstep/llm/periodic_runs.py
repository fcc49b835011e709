"""Periodic runs in texts: stretches in which the same words come round again and again.

The texts are read once from left to right. A word that stood ``lag`` words
earlier lies on the diagonal of that lag, and every further word that repeats
at the same lag makes the match on this diagonal one longer. When the match
ends, it is a run if it was long enough for its lag.

Most earlier occurrences can't belong to a run, so few diagonals are kept. A run
of period q repeats any q of its words no sooner than q words later. It
therefore suffices to look for the nearest earlier occurrence of a word together
with the k - 1 words before it, for k = 1, 2, 4 and so on, and to keep its lag
if k / 2 < lag <= k. A word is followed to the next k only while it can be part
of a run with a longer period: its k words must occur three times in the text,
and so must those of enough neighbours. In prose that leaves almost nothing
after the first steps, and work never grows beyond n log n.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstep.llm.texts import NOT_SPACE, mixed, slices, span_hashes, word_spans

#: A run has at least so many words, and its period comes round so often.
LEAST_WORDS, LEAST_ROUNDS = 6, 4


class Runs(NamedTuple):
    """Runs of a slice by text, start and period; ``start`` counts the words of the slice."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of neighbours begin and end; same[i] links neighbours i and i + 1."""
    cuts = np.flatnonzero(~same) + 1
    return np.concatenate(([0], cuts)), np.concatenate((cuts, [len(same) + 1]))


def occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key the index of its nearest earlier occurrence (-1: none), and how often it occurs."""
    n = len(keys)
    bits = np.uint64(max(1, n - 1).bit_length())
    # Sorting keys with their index in the low bits is faster than sorting indices.
    packed = np.sort((keys >> bits << bits) | np.arange(n, dtype=np.uint64))
    order = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    same = keys[order[1:]] == keys[order[:-1]]
    if (~same & (packed[1:] >> bits == packed[:-1] >> bits)).any():
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
    before = np.full(n, -1, np.int64)
    before[order[1:][same]] = order[:-1][same]
    begin, end = stretches(same)
    times = np.empty(n, np.int64)
    times[order] = np.repeat(end - begin, end - begin)
    return before, times


def runs(words: np.ndarray, first: np.ndarray) -> Runs:
    """All runs in texts of hashed words; text i has the words first[i] to first[i + 1]."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys = mixed(mixed(words) + text.astype(np.uint64) + np.uint64(1))
    place = np.arange(len(words))
    found = []
    k = 1
    while len(place):
        before, times = occurrences(keys)
        lag = np.where(before >= 0, place - place[before], 0)
        lag[(lag <= k // 2) | (lag > k)] = 0
        # Matches grow along their diagonal; those that ended were long enough or not.
        begin, end = stretches((lag[1:] == lag[:-1]) & (place[1:] == place[:-1] + 1))
        period = lag[begin]
        length = end - begin + k - 1 + period
        long = (period > 0) & (length >= np.maximum(LEAST_WORDS, LEAST_ROUNDS * period))
        start = place[begin[long]] - k + 1 - period[long]
        found.append((text[start], start, length[long], period[long]))
        # Longer periods need (LEAST_ROUNDS - 1) * k + 2 neighbours whose k words come round again and again.
        often = times >= LEAST_ROUNDS - 1
        begin, end = stretches(often[1:] & often[:-1] & (place[1:] == place[:-1] + 1) & (text[place[1:]] == text[place[:-1]]))
        more = np.repeat(often[begin] & (end - begin >= (LEAST_ROUNDS - 1) * k + 2), end - begin)
        # The k words before are there too unless the stretch begins here.
        more_before = np.zeros_like(more)
        more_before[k:] = more[k:] & more[:-k] & (place[k:] == place[:-k] + k) & (text[place[k:]] == text[place[:-k]])
        at = np.flatnonzero(more_before)
        keys, place = mixed(keys[at - k] * np.uint64(0x9E3779B97F4A7C15) + keys[at]), place[at]
        k *= 2
    if not found:
        return Runs(*(np.zeros(0, np.int64) for _ in range(4)))
    text, start, length, period = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((period, start))
    return Runs(text[order], start[order], length[order], period[order])


def kept_words(found: Runs, n: int) -> np.ndarray:
    """False for each word that a run repeats: those after its first round."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, found.start + found.period, 1)
    np.add.at(depth, found.start + found.length, -1)
    return np.cumsum(depth[:-1]) == 0


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    sizes = (ends - starts)[keep]
    kept_first = np.concatenate(([0], np.cumsum(keep)))[first]
    gaps = np.ones(len(sizes), np.int64)
    gaps[kept_first[1:][np.diff(kept_first) > 0] - 1] = 0
    places = np.concatenate(([0], np.cumsum(sizes + gaps)))
    out = np.full(places[-1], 32, np.uint8)
    shift = np.repeat(places[:-1] - np.concatenate(([0], np.cumsum(sizes)[:-1])) if len(sizes) else places[:0], sizes)
    inside = np.arange(len(shift)) + np.repeat(starts[keep] - np.concatenate(([0], np.cumsum(sizes)[:-1])) if len(sizes) else places[:0], sizes)
    out[np.arange(len(shift)) + shift] = data[inside]
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(places[kept_first]), pa.py_buffer(out)).cast(pa.string())


def _found(batches):
    for batch in batches:
        for part in slices(batch.column("text")):
            starts, ends, first = word_spans(part.data, part.offsets, NOT_SPACE)
            found = runs(span_hashes(part.data, starts, ends), first)
            rows = pa.StructArray.from_arrays(
                [pa.array(x) for x in (found.start - first[found.text], found.length, found.period)], ["start", "length", "period"])
            offsets = np.searchsorted(found.text, np.arange(len(first))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(part.start, part.stop - part.start), pa.array(np.diff(first)),
                 pa.ListArray.from_arrays(pa.array(offsets), rows), joined(part.data, starts, ends, first, kept_words(found, len(starts)))],
                ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each row of (doc_id, text), other columns unread.

    Words are what white space separates, numbered from 0. A run is a stretch of
    at least six words with smallest period q, at least 4 * q words long, that
    neither neighbour extends. ``runs`` holds (start, length, period) by start,
    then period; ``collapsed`` is the text with each run cut to its first round
    and one space between words. Null and empty texts have no words and no runs.
    Each row is judged by itself, so repeated rows and empty tables are nothing
    special.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _found, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: how many runs it has, the longest of them, and digests of all runs and of the collapsed text.

    Of equally long runs the first one counts, then the one with the smallest
    period. Texts without a run have nulls there.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("back"), (-r.period).alias("short"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return periodic_runs(docs).withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.back")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.short")).alias("period"), F.floor(1000 * F.col("top.length") / -F.col("top.short")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
