"""Nearest vectors by multi-index hashing of learned binary codes.

Vectors are rotated so that the signs of their parts lose as little as possible
(iterative quantization), and the signs of several such rotations become a
256-bit code. A code is cut into 16 substrings with an index each. If two codes
differ in at most r bits, some substring differs in at most r / 16 of them, so
the buckets that near a query's substrings hold every code within the radius.
These are ranked by the exact inner product.

Codes of vectors at an angle differ in a part of their bits that grows with the
angle. So once k vectors are found, the worst of them says how far codes of
better ones may lie, and the radius is widened to that.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstep.session import materialize

BITS, PARTS = 256, 16
#: The first radius, and standard deviations between the expected distance of a code and the last radius.
RADIUS, MARGIN = 96, 1.5
#: Vectors indexed, and queries asked, in one task.
INDEXED, ASKED = 10_000, 10_000


def rotations(sample: np.ndarray, rounds: int = 30, seed: int = 5) -> np.ndarray:
    """A projection to 256 parts whose signs keep most of a sample, made of orthogonal turns."""
    values, vectors = np.linalg.eigh(sample.T @ sample)
    top = vectors[:, np.argsort(-values)[:BITS]]
    x, rng, turns = sample @ top, np.random.default_rng(seed), []
    for _ in range(-(-BITS // top.shape[1])):
        turn = np.linalg.qr(rng.normal(size=(top.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(x.T @ np.where(x @ turn >= 0, 1.0, -1.0))
            turn = left @ right
        turns.append(top @ turn)
    return np.hstack(turns)[:, :BITS]


def codes(vectors: np.ndarray, project: np.ndarray) -> np.ndarray:
    """The signs of each vector's 256 parts as four integers."""
    return np.packbits(vectors @ project >= 0, axis=1).view(np.uint64)


class Index:
    """Substring tables over the codes of one block of vectors."""

    def __init__(self, held: np.ndarray):
        #: For each substring, its distinct values (the buckets) and the bucket of every code.
        self.codes, self.tables = held, [np.unique(part, return_inverse=True) for part in held.view(np.uint16).T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes within the radius of a code."""
        near = np.zeros(len(self.codes), bool)
        reach, more = divmod(radius, PARTS)
        for k, ((buckets, bucket), part) in enumerate(zip(self.tables, code.view(np.uint16))):
            # Were the first parts all farther than reach and the others than reach - 1, the sum would exceed the radius.
            probed = np.bitwise_count(buckets ^ part) <= reach - (k > more)
            near |= probed.take(bucket)
        found = np.flatnonzero(near)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(1, dtype=np.int64) <= radius]


def last_radius(cosine: float) -> int:
    """The radius that holds nearly all codes of vectors with at least this cosine."""
    part = np.arccos(np.clip(cosine, -1, 1)) / np.pi
    return min(BITS, int(np.ceil(BITS * part + MARGIN * np.sqrt(BITS * part * (1 - part)))))


def nearest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of (vec_id, embedding) that can be compared.

    Null and zero vectors and those with a null, NaN or infinite part take no
    part, nor do those that lack an id or the commonest number of parts.
    """
    parts = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), parts.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0))
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (sizes.n if sizes else 0))


def search(spark: SparkSession, vectors: DataFrame, is_query, k: int = 20, sample: int = 10_000) -> DataFrame:
    """The k nearest other rows of every row that meets the condition ``is_query``.

    Nearness is the largest inner product in double precision; ties go to the
    smaller vec_id. Returns query_id, rank from 1, vec_id and score, fewer than
    k rows only where there are fewer candidates. The rotation is learned from
    at most ``sample`` vectors, in order of a hash of their ids; all vectors are
    indexed. Rows that repeat a vec_id are candidates each, but never of a query
    with that id.
    """
    rows = materialize(usable(vectors).withColumn("is_query", F.coalesce(is_query, F.lit(False))), spark, "vectors")
    learned = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toArrow()["embedding"]
    if not len(learned):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    project = rotations(learned.combine_chunks().flatten().to_numpy().reshape(len(learned), -1))
    asked = materialize(rows.where("is_query").dropDuplicates(["vec_id"]), spark, "asked")
    blocks, turns = -(-rows.count() // INDEXED), max(1, -(-asked.count() // ASKED))
    # Every block of the index meets every turn of the queries.
    sides = (rows.select("vec_id", "embedding", F.lit(False).alias("asks"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(turns - 1).cast("long"))).alias("turn"))
             .union(asked.select("vec_id", "embedding", F.lit(True), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))),
                                 F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(turns)))))

    def best(frame: pd.DataFrame) -> pd.DataFrame:
        """The best of one block for every query of one turn."""
        asks, ids = frame["asks"].to_numpy(), frame["vec_id"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame([], columns=["query_id", "vec_id", "score"])
        points = np.stack(frame["embedding"].to_numpy())
        held, held_ids, out = points[~asks], ids[~asks], []
        index, longest = Index(codes(held, project)), np.linalg.norm(held, axis=1).max()
        for query, own, code in zip(ids[asks], points[asks], codes(points[asks], project)):
            radius, last = RADIUS, None
            while True:
                found = index.within(code, radius)
                found = found[held_ids[found] != query]
                if last is None and len(found) < k and radius < BITS:
                    radius = min(BITS, radius + PARTS)
                    continue
                # One order of additions for all, so equal vectors have equal scores.
                scores = np.einsum("ij,j->i", held[found], own)
                top = nearest(scores, held_ids[found], k)
                if last is None and len(top):
                    last = last_radius(scores[top[-1]] / (np.linalg.norm(own) * longest))
                    if last > radius:
                        radius = last
                        continue
                break
            out.append((np.full(len(top), query), held_ids[found[top]], scores[top]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    found = sides.groupBy("block", "turn").applyInPandas(best, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth of them."""
    return search(spark, spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
