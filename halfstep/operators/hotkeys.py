"""Split hot sensor ids into chunks of about equally many events.

Per-sensor logic is sequential in arrival order, so a plain
``partitionBy("id")`` would put a sensor that carries a third of all rows
into one task. Instead every id gets a ``chunk`` column: 0 for ordinary ids,
and for an id with more than ``chunk_rows`` events, the index of a range of
``seq``. The ranges end at quantiles of the id's events, so a burst is split like
any other stretch. Chunks of one id are contiguous in ``seq`` and numbered
in ``seq`` order, so per-id state can be carried from chunk to chunk through
small per-chunk tables.

The hot-key table has at most ``N / chunk_rows`` rows and a few times as many range
ends, and ``chunk_rows`` is at least ``N / (4 * parallelism)``; its size is bounded by
the cluster, not by the data, so it is safe to broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstep import session

# Largest |value| for which the two-sided bound of the averaging fold cannot overflow.
_MAX_FOLD_BOUND = 2.0 ** 1020

HOT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("nchunks", T.IntegerType()),
    T.StructField("ends", T.ArrayType(T.LongType())),
    T.StructField("bound", T.DoubleType()),
])


@dataclass
class HotKeys:
    """Chunking plan: the broadcastable hot-key table (None when no key is hot)."""
    table: DataFrame | None
    chunk_rows: int
    count: int

    @property
    def any(self) -> bool:
        return self.table is not None


def plan(spark: SparkSession, events: DataFrame, *, chunk_rows: int | None = None,
         min_chunk_rows: int = 1000, oversplit: int = 2) -> HotKeys:
    """Find ids with more than ``chunk_rows`` events and plan their chunks.

    ``events`` needs ``id``, ``seq``, ``kind`` and ``value``. The per-id bound
    is the largest finite |value| of the id; it is left NULL (no bounded fold
    across chunks) when halving sums of such values could overflow.
    """
    total = events.count()
    if chunk_rows is None:
        chunk_rows = max(min_chunk_rows, math.ceil(total / (4 * session.parallelism(spark))))
    size = F.abs("value")
    rows = (events.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(size < float("inf"), size)).alias("max_abs"))
        .filter(F.col("n") > chunk_rows).collect())
    if not rows:
        return HotKeys(None, chunk_rows, 0)
    # Powers of two, so that a binary search finds the chunk of an event.
    chunks = {r["id"]: 1 << math.ceil(math.log2(max(2, oversplit * r["n"] / chunk_rows))) for r in rows}
    ends = _range_ends(spark, events, chunks)
    out = []
    for r in rows:
        max_abs = r["max_abs"] or 0.0
        out.append((r["id"], chunks[r["id"]], ends[r["id"]], max(max_abs, 1.0) if max_abs < _MAX_FOLD_BOUND else None))
    return HotKeys(spark.createDataFrame(out, HOT_SCHEMA), chunk_rows, len(out))


def _range_ends(spark: SparkSession, events: DataFrame, chunks: dict[str, int]) -> dict[str, list[int]]:
    """Per hot id the last ``seq`` of each chunk but the last one."""
    hot = spark.createDataFrame(list(chunks.items()), "id string, nchunks int")
    sizes = sorted(set(chunks.values()))
    quantiles = [F.percentile_approx(F.when(F.col("nchunks") == n, F.col("seq")), [k / n for k in range(1, n)], 20 * n) for n in sizes]
    found = events.select("id", "seq").join(F.broadcast(hot), "id").groupBy("id").agg(F.coalesce(*quantiles).alias("ends"))
    return {r["id"]: r["ends"] for r in found.collect()}


def with_chunks(events: DataFrame, hot: HotKeys) -> DataFrame:
    """Add ``chunk`` (0 for ordinary ids), ``hot`` and ``bound`` (NULL unless hot)."""
    if not hot.any:
        return (events.withColumn("chunk", F.lit(0)).withColumn("hot", F.lit(False))
                .withColumn("bound", F.lit(None).cast("double")))
    halves = F.transform(F.sequence(F.lit(1), F.log2("nchunks").cast("int")), lambda k: F.call_function("shiftright", F.col("nchunks"), k))
    h = F.broadcast(hot.table.withColumn("halves", halves))
    # The number of range ends below seq.
    chunk = F.aggregate("halves", F.lit(0), lambda at, half: F.when(F.get("ends", at + half - 1) < F.col("seq"), at + half).otherwise(at))
    return (events.join(h, "id", "left")
            .withColumn("chunk", F.when(F.col("nchunks").isNotNull(), chunk).otherwise(0))
            .withColumn("hot", F.col("nchunks").isNotNull())
            .drop("nchunks", "ends", "halves"))


def all_chunks(hot: HotKeys) -> DataFrame:
    """One row per (hot id, chunk), with the id's bound."""
    return hot.table.select(
        "id", F.explode(F.sequence(F.lit(0), F.col("nchunks") - 1)).alias("chunk"), "bound")
