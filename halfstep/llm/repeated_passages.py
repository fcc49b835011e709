"""Removing passages that already stand in an earlier document.

Every string of 50 bytes is looked for in all documents. Strings are dealt out
by the least hash of the 20-byte pieces in them, so equal strings always meet;
neighbouring strings with the same least hash travel together as one stretch of
text. Stretches whose hash occurs in a single document end there. The others
are fetched, equal ones merged, and those that differ are sorted by suffix:
adjacent suffixes that share 50 bytes are the same string. A phrase that very
many documents embed in text of their own gives one hash more stretches than a
task can sort; these are taken apart, and each string goes its own way.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstep.llm.suffixes import common_prefix, eights, suffix_array
from halfstep.llm.tables import small_or_shuffled
from halfstep.llm.texts import Slice, hashes_between, running_sums, slices
from halfstep.session import discard, materialize

LENGTH, PIECE = 50, 20
PIECES = LENGTH - PIECE + 1
#: Strings in one stretch at most, one bit each; stretches sorted in one task, and most of one hash that are sorted.
STRINGS, SORTED = 62, 10_000


def _sliding(x: np.ndarray, width: int, choose: np.ufunc, fill: int) -> np.ndarray:
    """The least or largest of each ``width`` neighbours, from prefixes and suffixes of blocks."""
    blocks = np.full(-(-len(x) // width) * width, fill, np.uint64)
    blocks[:len(x)] = x
    blocks = blocks.reshape(-1, width)
    ahead = choose.accumulate(blocks, axis=1).ravel()
    back = choose.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return choose(back[:len(x) - width + 1], ahead[width - 1:len(x)])


def stretches(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each stretch its text's number, start in the text, number of strings and hash."""
    data, offsets = part.data, part.offsets
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    hashes = hashes_between(running_sums(data), slice(0, len(data) - PIECE + 1), slice(PIECE, None))
    least = _sliding(hashes, PIECES, np.minimum, 2 ** 64 - 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[:len(least)] == text[LENGTH - 1:]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | ~inside[:-1] | (text[1:len(least)] != text[:len(least) - 1])
    starts = np.flatnonzero(new & inside)
    n = np.add.reduceat(inside.astype(np.int64), np.flatnonzero(new))[inside[new]]
    if len(n) and n.max() > STRINGS:  # text with a short period
        parts = -(-n // STRINGS)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, n = np.repeat(starts, parts) + nth * STRINGS, np.minimum(STRINGS, np.repeat(n, parts) - nth * STRINGS)
    return text[starts], starts - offsets[text[starts]], n, least[starts].view(np.int64)


def _tags(part: Slice) -> np.ndarray:
    """A mark of each text, to tell apart texts that share a doc_id."""
    return (hashes_between(running_sums(part.data), part.offsets[:-1], part.offsets[1:]) >> np.uint64(43)).astype(np.int64) << 41


def _unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and number of strings of a stretch."""
    return place % (1 << 41) // 64, place % 64


def _stretches(batches):
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for part in slices(batch.column("text")):
            text, start, n, value = stretches(part)
            yield pa.RecordBatch.from_arrays([pa.array(value), pa.array(ids[part.start + text]), pa.array(_tags(part)[text] + start * 64 + n)], ["value", "doc_id", "place"])


def _shared(batches):
    """Of rows in order of (value, doc_id), those whose value occurs under several ids."""
    held, going_on = None, None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if held is not None:  # the last value so far, seen under one id only
            rows = pa.concat_tables([held, rows]).combine_chunks()
        value, ids = rows["value"].to_numpy(), rows["doc_id"].to_numpy()
        if not len(value):
            continue
        starts = np.concatenate(([0], np.flatnonzero(np.diff(value)) + 1))
        ends = np.append(starts[1:], len(value))
        several = ids[starts] != ids[ends - 1]
        several[0] |= going_on is not None and value[0] == going_on
        held, going_on = (None, value[-1]) if several[-1] else (rows.slice(starts[-1]), None)
        yield from rows.filter(pa.array(np.repeat(several, ends - starts))).to_batches()


def _cut(batches):
    """The text of each wanted stretch."""
    for batch in batches:
        ids, wanted = batch.column("doc_id").to_numpy(), batch.column("wanted")
        for part in slices(batch.column("text")):
            lists = wanted.slice(part.start, part.stop - part.start)
            rows = lists.flatten()
            place, value = rows.field("place").to_numpy(), rows.field("value").to_numpy()
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            own = place >> 41 == _tags(part)[text] >> 41
            place, value, text = place[own], value[own], text[own]
            start, n = _unpacked(place)
            start, size = part.offsets[text] + start, n + LENGTH - 1
            ends = np.cumsum(size)
            data = part.data[np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
            bounds = pa.py_buffer(np.concatenate(([0], ends)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(value), pa.array(ids[part.start + text]), pa.array(place), pa.Array.from_buffers(pa.binary(), len(size), [None, bounds, pa.py_buffer(data)])],
                ["value", "doc_id", "place", "stretch"])


def earliest(texts: list[bytes], ids: np.ndarray) -> list[np.ndarray]:
    """For every 50-byte string of each text, the least id of a text that holds it."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    keys = eights(data)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
    order = suffix_array(data, keys)
    order = order[left[order] >= LENGTH]
    groups = np.flatnonzero(~common_prefix(keys, order, LENGTH))
    least = np.zeros(len(data), np.int64)
    owner = np.repeat(ids, sizes)
    least[order] = np.repeat(np.minimum.reduceat(owner[order], groups), np.diff(np.append(groups, len(order))))
    ends = np.cumsum(sizes)
    return [least[end - size:end - LENGTH + 1] for end, size in zip(ends, sizes)]


def _first_owners(frame: pd.DataFrame) -> pd.DataFrame:
    """Who first holds the strings of each stretch: one id for all of them, or one for each."""
    alone = ~frame["value"].duplicated(keep=False).to_numpy()
    ids, out = frame["first"].to_numpy(), np.empty(len(frame), object)
    for k in np.flatnonzero(alone):
        out[k] = ids[k:k + 1]
    rest = np.flatnonzero(~alone)
    if len(rest):
        for k, least in zip(rest, earliest([frame["stretch"].iat[k] for k in rest], ids[rest])):
            out[k] = least if (least != least[0]).any() else least[:1]
    return pd.DataFrame({"value": frame["value"], "mark": frame["mark"], "owners": out})


def _owners_by_string(distinct: DataFrame, spark: SparkSession) -> DataFrame:
    """The same, one id for each string, for hashes with any number of stretches: equal strings meet in a shuffle."""
    nth = F.sequence(F.lit(1), F.octet_length("stretch") - LENGTH + 1)
    strings = materialize(distinct.select("value", "mark", "first", F.posexplode(F.transform(nth, lambda k: F.col("stretch").substr(k, F.lit(LENGTH)))).alias("nth", "string")), spark, "strings")
    least = materialize(strings.groupBy("string").agg(F.min("first").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n"), spark, "least")
    owners = F.array_sort(F.collect_list(F.struct("nth", F.coalesce("least", "first").alias("owner"))))
    return strings.join(small_or_shuffled(least), "string", "left").groupBy("value", "mark").agg(owners["owner"].alias("owners"))


def _remove(batches):
    for batch in batches:
        found = batch.column("found")
        for part in slices(batch.column("text")):
            rows, tags = [], _tags(part)
            for k in range(part.stop - part.start):
                data, spans = part.data[part.offsets[k]:part.offsets[k + 1]], found[part.start + k].values
                gone = np.zeros(len(data) + 1, np.int32)
                if spans is not None:
                    place, bits = spans.field("place").to_numpy(), spans.field("bits").to_numpy()
                    own = place >> 41 == tags[k] >> 41
                    start, n = _unpacked(place[own])
                    bits = bits[own]
                    np.add.at(gone, start[bits == -1], 1)
                    np.add.at(gone, (start + n)[bits == -1] + LENGTH - 1, -1)
                    start, bits = start[bits != -1], bits[bits != -1]
                    row, b = np.nonzero(bits[:, None] >> np.arange(STRINGS) & 1)
                    np.add.at(gone, start[row] + b, 1)
                    np.add.at(gone, start[row] + b + LENGTH, -1)
                gone = np.cumsum(gone[:-1]) > 0
                rows.append((len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + (gone[0] if len(gone) else 0)), data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(part.start, part.stop - part.start), *(pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the remaining bytes of every row.

    A byte goes if a string of 50 bytes over it also starts in a document with
    a smaller doc_id; strings overlap, never cross documents, and are judged on
    the input. Null texts are empty. Rows without doc_id are kept whole and
    compared with none; rows that share a doc_id never remove from each other.
    Only doc_id and text are read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    long_enough = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    shared = materialize(
        long_enough.mapInArrow(_stretches, "value long, doc_id long, place long").repartition("value").sortWithinPartitions("value", "doc_id")
        .mapInArrow(_shared, "value long, doc_id long, place long"), spark, "shared")
    wanted = shared.groupBy("doc_id").agg(F.collect_list(F.struct("value", "place")).alias("wanted"))
    cut = materialize(long_enough.join(wanted, "doc_id").mapInArrow(_cut, "value long, doc_id long, place long, stretch binary"), spark, "stretches")
    discard(shared)
    crowded = materialize(cut.groupBy("value").agg(F.count("*").alias("n")).where(F.col("n") > SORTED).select("value"), spark, "crowded")
    several = crowded.count() > 0

    def distinct(how: str) -> DataFrame:
        rows = cut.join(small_or_shuffled(crowded), "value", how) if several else cut
        return rows.groupBy("value", "stretch").agg(F.min("doc_id").alias("first")).withColumn("mark", F.xxhash64("stretch"))

    tasks = max(1, cut.count() // SORTED)
    owners = distinct("left_anti").groupBy(F.pmod("value", F.lit(tasks)).alias("task")).applyInPandas(_first_owners, "value long, mark long, owners array<long>")
    if several:
        owners = owners.unionByName(_owners_by_string(distinct("left_semi"), spark))
    owners = materialize(owners, spark, "owners")
    bits = F.when(F.size("owners") == 1, F.when(F.col("owners")[0] < F.col("doc_id"), F.lit(-1)).otherwise(F.lit(0)).cast("long")).otherwise(
        F.aggregate(F.reverse("owners"), F.lit(0).cast("long"), lambda bits, owner: bits * 2 + (owner < F.col("doc_id")).cast("long")))
    found = (cut.select("value", "doc_id", "place", F.xxhash64("stretch").alias("mark")).join(owners, ["value", "mark"])
             .select("doc_id", "place", bits.alias("bits")).where("bits != 0")
             .groupBy("doc_id").agg(F.collect_set(F.struct("place", "bits")).alias("found")))
    found = materialize(found, spark, "found")
    discard(cut)
    discard(owners)
    return docs.join(found, "doc_id", "left").mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without passages of earlier ones, as a digest."""
    left = without_repeats(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
