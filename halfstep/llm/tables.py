"""Joins with a checked side, and connected components, for tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstep.session import materialize

#: Most rows of a side that is sent whole to every executor; its rows are a few short columns.
BROADCAST_ROWS = 500_000


def small_or_shuffled(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A saved table, to be broadcast if it has at most ``rows`` rows, else joined by a shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): one row (id, component) for every linked id.

    ``component`` is the smallest id that can be reached. Every round hangs
    each id's larger neighbours, then its smaller ones, on the smallest of
    them, until each id hangs on its component directly; rounds grow with the
    logarithm of the longest chain. Links stay in tables throughout.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links = materialize(links, spark, "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).union(links.join(least, "a").select("a", F.col("m").alias("b")))
                 .where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
                 .where("a != b").distinct())
        links = materialize(small, spark, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
