"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

A document is the set of its distinct runs of ``width`` words. Documents whose
sets are equal are merged first. Signatures of the others are cut into bands;
documents that share a band are brought together in groups. Inside a group,
signatures are compared batch by batch, a pair is dropped as soon as the
posterior chance of a similarity above the threshold falls below ``miss``, and
what survives is verified on the full sets. Large groups are dealt out as pairs
of blocks, and each task returns only the links that join what is not joined
yet, so neither rows nor memory grow with the number of pairs.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstep.llm.tables import components, small_or_shuffled
from halfstep.llm.texts import mixed, slices, word_hashes
from halfstep.session import materialize

HASHES, BAND_ROWS, BATCH = 96, 4, 32
#: Documents compared with each other in one task.
BLOCK = 1000

_random = np.random.default_rng(2024)
_FACTORS = _random.integers(0, 2 ** 32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2 ** 32, HASHES, dtype=np.uint32)
_PLACES = np.array([0x9E3779B97F4A7C15, 0xD1B54A32D192ED03, 0x8CB92BA72F3D8DD7, 0xABC98388FB8FAC03, 0xF1357AEA2E62A9C5], np.uint64)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct runs of ``width`` words as sorted hashes; fewer words are one run."""
    if not len(words):
        return words
    size = min(width, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs += words[k:len(words) - size + 1 + k] * (_PLACES[k % 5] + np.uint64(2 * (k // 5)))
    return np.unique(mixed(runs))


def signature(runs: np.ndarray) -> np.ndarray:
    """For each hash function the least value over the set."""
    short, least = (runs >> np.uint64(32)).astype(np.uint32), np.full(HASHES, 2 ** 32 - 1, np.uint32)
    for k in range(0, len(short), 256):
        np.minimum(least, (short[k:k + 256, None] * _FACTORS + _SHIFTS).min(0), out=least)
    return least


def _sketches(batches, width):
    for batch in batches:
        for part in slices(batch.column("text")):
            words, first = word_hashes(part)
            rows = []
            for k in range(part.stop - part.start):
                runs = shingles(words[first[k]:first[k + 1]], width)
                rows.append((len(runs), int(np.bitwise_xor.reduce(runs).view(np.int64)) if len(runs) else 0,
                             int(np.add.reduce(mixed(runs)).view(np.int64)) if len(runs) else 0,
                             signature(runs).tobytes() if len(runs) else None))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(part.start, part.stop - part.start),
                 *(pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def _sets(batches, width):
    for batch in batches:
        for part in slices(batch.column("text")):
            words, first = word_hashes(part)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(part.start, part.stop - part.start),
                 pa.array([shingles(words[first[k]:first[k + 1]], width).tobytes() for k in range(part.stop - part.start)], pa.binary())],
                ["doc_id", "runs"])


def least_matches(percent: int, miss: float) -> list[tuple[int, int]]:
    """For 32, 64, ... compared hashes, the fewest matches at which a pair stays.

    With every similarity equally likely beforehand, m matches in n leave a
    chance of P(Binomial(n + 1, threshold) <= m) that it reaches the threshold.
    """
    t, out = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        below = np.cumsum([comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m) for m in range(n + 1)])
        out.append((n, int(np.searchsorted(below, miss))))
    return out


def linked(ids, marks, runs, sides, percent, bounds) -> list[tuple[int, int]]:
    """Links among documents of one group that join all that belong together.

    ``sides`` is 0 for documents of a first block, 1 for those of a second, to
    be compared with the first only; all 0 compares a block with itself.
    """
    parent = list(range(len(ids)))

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    left, right = np.flatnonzero(sides == 0), np.flatnonzero(sides == 1)
    out = []
    for k, x in enumerate(left):
        others = right if len(right) else left[k + 1:]
        done = 0
        matches = np.zeros(len(others), np.int64)
        for upto, least in bounds:
            matches += (marks[others, done:upto] == marks[x, done:upto]).sum(1)
            others, matches, done = others[matches >= least], matches[matches >= least], upto
            if not len(others):
                break
        for y in others[np.argsort(-matches, kind="stable")]:
            a, b = root(x), root(y)
            n = len(runs[x]) + len(runs[y])
            if a == b or min(len(runs[x]), len(runs[y])) * 100 < percent * max(len(runs[x]), len(runs[y])):
                continue
            both = np.concatenate((runs[x], runs[y]))
            both.sort(kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= percent * (n - common):
                parent[max(a, b)] = min(a, b)
                out.append((int(ids[x]), int(ids[y])))
    return out


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """Each row's doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of ``width``-word runs share at least
    ``percent`` of their union; component_id is the smallest doc_id reachable
    over links, and kept marks the row that has it. Words are what white space
    separates, with A-Z in lower case. A document without words links with
    nothing, nor does a row without doc_id (component_id null, kept). Rows that
    repeat a doc_id share a component and are all kept or dropped together.
    Only doc_id and text are read; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    table = materialize(texts.mapInArrow(
        lambda batches: _sketches(batches, width), "doc_id long, n_shingles long, set_a long, set_b long, signature binary"), spark, "signatures")
    # One document stands for all with an equal set.
    whole = table.where("doc_id is not null and n_shingles > 0")
    stands = materialize(whole.groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), spark, "sets")
    bands = stands.select("id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(HASHES // BAND_ROWS - 1)),
        lambda b: F.xxhash64(b, F.substring("signature", b * (4 * BAND_ROWS) + 1, F.lit(4 * BAND_ROWS))))).alias("band"))
    first = bands.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last").select("band", "b")
    together = components(spark, bands.join(first, "band").select(F.col("id").alias("a"), "b").distinct())
    together = materialize(together.withColumnRenamed("component", "together"), spark, "together")
    # Full sets only of documents that have company.
    texts = texts.join(small_or_shuffled(together).select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    sets = texts.mapInArrow(lambda batches: _sets(batches, width), "doc_id long, runs binary")
    sizes = together.groupBy("together").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    bounds = least_matches(percent, miss)
    # Small groups share tasks; a large one is cut into blocks and every two blocks meet.
    tasks = max(32, together.count() // BLOCK)
    members = (stands.select("id", "signature").join(together, "id").join(sizes, "together")
               .join(sets.select(F.col("doc_id").alias("id"), "runs"), "id")
               .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("id", "signature", "runs", "together", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                       (F.col("block") > F.col("other")).cast("int").alias("side"))
               .withColumn("task", F.when((F.col("low") == 0) & (F.col("high") == 0), F.pmod(F.xxhash64("together"), F.lit(tasks)))
                           .otherwise(F.xxhash64("together", "low", "high"))))

    def links(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in frame.groupby(["together", "low", "high"], sort=False):
            out += linked(group["id"].to_numpy(), np.stack([np.frombuffer(x, np.uint32) for x in group["signature"]]),
                          [np.frombuffer(x, np.uint64) for x in group["runs"]], group["side"].to_numpy(), percent, bounds)
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    joined = components(spark, members.groupBy("task").applyInPandas(links, "a long, b long"))
    least = stands.select("n_shingles", "set_a", "set_b", "id").join(joined, "id", "left").select(
        "n_shingles", "set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    return (table.drop("signature").join(least, ["n_shingles", "set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: runs of four words, similarity 0.8."""
    return near_duplicates(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"), width=4)
