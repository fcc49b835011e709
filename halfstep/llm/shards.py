"""Shards of near-equal bytes over fixed virtual slots.

Records are hashed into thousands of virtual slots that never change. Bytes are
added up for each slot, and a small versioned map says which shard holds a
slot. Rebalancing edits the map: only the slots it moves change their shard.
The map has one row for each slot, a number fixed by parameter, so it is always
small enough for the driver and for a broadcast.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstep.session import materialize

SLOTS = 8192


def record_bytes() -> Column:
    """UTF-8 bytes of a record's text (null: none) and eight for its id."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8


def virtual_slot(slots: int = SLOTS) -> Column:
    """The slot of a record: by doc_id, or by its text where doc_id is null."""
    return F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.crc32(F.col("text").cast("binary")))), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame) -> DataFrame:
    """Bytes and rows of every used slot, from rows of (virtual_slot, size)."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def dealt(loads: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """A first map: slots in order of falling bytes, each to the shard with the fewest."""
    heap = [(0, shard) for shard in range(shards)]
    heapify(heap)
    held = {}
    for slot in sorted(range(slots), key=lambda s: (-loads.get(s, 0), s)):
        total, shard = heap[0]
        held[slot] = shard
        heapreplace(heap, (total + loads.get(slot, 0) + (0 if loads.get(slot) else 1), shard))
    return held


def rebalanced(held: dict[int, int], loads: dict[int, int], shards: int) -> dict[int, int]:
    """The map for new loads or more shards, moving few slots.

    The fullest shard gives a slot to the emptiest, the one that evens the two
    out best, until no move narrows the gap.
    """
    held, totals = dict(held), [0] * shards
    for slot, shard in held.items():
        totals[shard] += loads.get(slot, 0)
    while True:
        full, empty = max(range(shards), key=totals.__getitem__), min(range(shards), key=totals.__getitem__)
        gap = totals[full] - totals[empty]
        movable = [s for s, shard in held.items() if shard == full and 0 < loads.get(s, 0) < gap]
        if not movable:
            return held
        slot = min(movable, key=lambda s: (abs(gap - 2 * loads[s]), s))
        held[slot] = empty
        totals[full] -= loads[slot]
        totals[empty] += loads[slot]


def shard_map(spark: SparkSession, loads: DataFrame, shards: int, before: DataFrame | None = None, slots: int = SLOTS) -> DataFrame:
    """The next version of the map: (version, virtual_slot, shard), one row for each slot.

    Without ``before`` it is version 1. Save it with the data it deals out; a
    later call takes it as ``before`` and moves only what it must.
    """
    sizes = {r.virtual_slot: r.bytes for r in loads.collect()}
    if before is None:
        version, held = 1, dealt(sizes, shards, slots)
    else:
        last = before.where(F.col("version") == before.agg(F.max("version")).first()[0]).collect()
        version, held = last[0].version + 1, rebalanced({r.virtual_slot: r.shard for r in last}, sizes, shards)
    return spark.createDataFrame([(version, slot, shard) for slot, shard in held.items()], "version int, virtual_slot int, shard int")


def sharded(spark: SparkSession, docs: DataFrame, shards: int = 24) -> DataFrame:
    """The rows of ``docs`` with the shard that holds them, all other columns kept.

    A column already named shard is replaced. Nulls, empty texts, repeated rows
    and empty tables need nothing special: every row has one slot and one shard.
    """
    records = docs.select(virtual_slot().alias("virtual_slot"), record_bytes().alias("size"))
    held = shard_map(spark, slot_loads(records), shards)
    kept = docs.drop("shard", "virtual_slot").withColumn("virtual_slot", virtual_slot())
    return kept.join(F.broadcast(held.drop("version")), "virtual_slot").drop("virtual_slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 24 shards of near-equal bytes.

    ``slot`` is a record's place in its shard, without gaps from 0, in order of
    virtual slots. ``version`` is that of the map.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    records = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), record_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), virtual_slot().alias("virtual_slot")), spark, "records")
    loads = materialize(slot_loads(records), spark, "slot_loads")
    held = shard_map(spark, loads, 24)
    # One short row for each slot, so these windows stay small whatever the data.
    ahead = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    places = held.join(loads, "virtual_slot").withColumn("ahead", F.coalesce(F.sum("rows").over(ahead), F.lit(0)))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (records.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(places.select("virtual_slot", "shard", "version", "ahead")), "virtual_slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("ahead") + F.col("place")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "version"))
