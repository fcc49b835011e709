"""Mixing sources to target weights by balanced sampling with the cube method.

A source that is to give r times its words takes every document floor(r) times
and one more copy with probability r - floor(r). Those fractional chances are
moved through the null space of two constraints, the number of documents and
their words, until they are 0 or 1: three open documents always leave one
direction in which both totals stay as they are. Buckets of a source do this
side by side; what each leaves open meets in the next level, and the few
documents still open at the end are settled from long to short so that the
words come out nearest the target.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstep.llm.tables import small_or_shuffled
from halfstep.session import materialize

#: Documents that one task balances together, and those it leaves open.
BUCKET_ROWS, OPEN = 20_000, 40
MOST_COPIES = 3


def targets(sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to rows of (source, source_size, weight), one for each source.

    Targets share the total size by weight. None exceeds ``most`` times its
    source's size; the excess is shared again by weight among the others.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # In order of size for weight, those below the share that is left at their turn are full.
    before = Window.orderBy(F.col("source_size") / F.col("weight"), "weight", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(most * F.sum("source_size").over(before), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    marked = sources.withColumn("full", most * F.col("source_size") * weights <= left * F.col("weight"))
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(F.when(F.col("full"), most * F.col("source_size"))).over(everything), F.lit(0))
    share = F.col("weight") / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return marked.withColumn("target", F.when(F.col("full"), (most * F.col("source_size")).cast("double")).otherwise(rest * share)).drop("full")


def flight(sizes: np.ndarray, chances: np.ndarray, left: int, seed: int) -> np.ndarray:
    """Moves chances to 0 or 1, keeping their sum and the expected size, until ``left`` are open."""
    size, chance = sizes.astype(float).tolist(), chances.tolist()
    is_open = [k for k, p in enumerate(chance) if 0 < p < 1]
    draws = iter(np.random.default_rng(seed).random(2 * len(is_open) + 8).tolist())
    count, live = len(is_open), []
    for k in is_open:
        live.append(k)
        while len(live) == 3 and count > left:
            a, b, c = live
            move = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
            if not any(move):
                move = (1.0, -1.0, 0.0)
            up = min((1 - chance[i]) / m if m > 0 else -chance[i] / m for i, m in zip(live, move) if m)
            down = min(chance[i] / m if m > 0 else (chance[i] - 1) / m for i, m in zip(live, move) if m)
            step = up if next(draws) * (up + down) < down else -down
            for i, m in zip(live, move):
                chance[i] += step * m
                if chance[i] < 1e-9 or chance[i] > 1 - 1e-9:
                    chance[i] = float(round(chance[i]))
            rest = [i for i in live if 0 < chance[i] < 1]
            count -= 3 - len(rest)
            live = rest
        if count <= left:
            break
    return np.array(chance)


def landing(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Settles the last open chances, long documents first, each towards the target."""
    out, off = chances.copy(), 0.0
    for k in sorted(np.flatnonzero((chances > 0) & (chances < 1)), key=lambda k: (-sizes[k], k)):
        out[k] = abs(off + sizes[k] * (1 - chances[k])) < abs(off - sizes[k] * chances[k])
        off += sizes[k] * (out[k] - chances[k])
    return out


def copies(spark: SparkSession, records: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds source_size, target and copies to saved rows of (doc_id, source, size).

    ``sources`` has one row of (source, source_size, target, n) for each source,
    n being its rows. Reruns over the same rows agree: buckets, order and draws
    all follow from doc_id. Rows that repeat a doc_id count as documents.
    """
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    side = small_or_shuffled(sources.withColumnRenamed("source", "of"))
    rows = (records.join(side, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("whole", F.floor(ratio + 1e-9).cast("int")).withColumn("chance", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
            .withColumn("buckets", F.ceil(F.col("n") / BUCKET_ROWS).cast("int")).drop("n"))

    def balance(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["draw", "doc_id", "size"], kind="stable")
        size, seed = frame["size"].to_numpy(), int(frame["draw"].iloc[0]) & 0x7FFFFFFF
        chance = flight(size, frame["chance"].to_numpy(), OPEN, seed)
        return frame.assign(chance=landing(size, chance) if frame["buckets"].iloc[0] <= 1 else chance)

    settled, most = None, sources.agg(F.max("n")).first()[0] or 0
    while True:
        rows = rows.withColumn("draw", F.xxhash64("doc_id", "buckets")).withColumn("bucket", F.pmod("draw", "buckets"))
        done = materialize(rows.groupBy("source", "bucket").applyInPandas(balance, rows.schema), spark, "balanced")
        still_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled = done.where(~still_open) if settled is None else settled.union(done.where(~still_open))
        if most <= BUCKET_ROWS:
            break
        most = OPEN * ceil(most / BUCKET_ROWS)
        rows = done.where(still_open).drop("draw", "bucket").withColumn("buckets", F.ceil(OPEN * F.col("buckets") / BUCKET_ROWS).cast("int"))
    return settled.withColumn("copies", F.col("whole") + F.col("chance").cast("int")).drop("whole", "chance", "buckets", "bucket", "draw")


def mix(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    Sizes are words that white space separates (null or empty text: 0). Sources
    in order of code points, null last, weigh 1, 2, 3 and so on in turn, and
    share the size of the whole table. Only doc_id, source and text are read.
    """
    records = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")), spark, "sizes")
    sources = records.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = materialize(targets(sources.withColumn("weight", turn % 3 + 1)).drop("weight"), spark, "targets")
    return copies(spark, records, sources)


def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it."""
    taken = mix(spark, docs).groupBy("doc_id").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    taken = small_or_shuffled(materialize(taken, spark, "taken").withColumnRenamed("doc_id", "_taken"))
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_taken")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_copy", "_copies", "_taken"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: words that it takes of each, repeats counted."""
    return mix(spark, spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
