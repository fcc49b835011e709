"""A byte-level convolutional network that tells good documents from poor ones.

A text is read as bytes in overlapping chunks that cover all of it. At each
byte the network sees which byte it is and whether it repeats one of the bytes
shortly before. Learned filters slide over these inputs and are averaged over
their chunk; the strongest chunk of the document decides for each filter, and a
logistic unit combines the filters into one probability. Forward and backward
passes are plain numpy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstep.llm.texts import slices

#: Half a chunk in bytes; a chunk is two neighbouring halves.
HALF = 128
LAGS = 24
INPUTS = 256 + LAGS


class Network(NamedTuple):
    filters: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    bias: float


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Average inputs of every chunk, and for each text its first chunk.

    An empty text has one chunk without inputs.
    """
    sizes = np.diff(offsets)
    halves = np.maximum(1, -(-sizes // HALF))
    first = np.concatenate(([0], np.cumsum(halves)))
    place = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
    half = np.repeat(first[:-1], sizes) + place // HALF
    total = int(first[-1])
    seen = np.empty((total, INPUTS), np.float32)
    seen[:, :256] = np.bincount(half * 256 + data, minlength=total * 256).reshape(total, 256)
    for lag in range(1, LAGS + 1):
        same = np.zeros(len(data), bool)
        same[lag:] = (data[lag:] == data[:-lag]) & (place[lag:] >= lag)
        seen[:, 255 + lag] = np.bincount(half[same], minlength=total)
    length = np.bincount(half, minlength=total).astype(np.float32)
    last = first[1:] - 1
    after, more = np.zeros_like(seen), np.zeros_like(length)
    after[:-1], more[:-1] = seen[1:], length[1:]
    after[last], more[last] = 0, 0
    # A last half alone is covered by the chunk before it.
    keep = np.ones(total, bool)
    keep[last[halves > 1]] = False
    seen = (seen + after)[keep] / np.maximum(1, length + more)[keep, None]
    return seen, np.concatenate(([0], np.cumsum(np.maximum(1, halves - 1))))


def forward(net: Network, seen: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The probability of good quality for each text."""
    active = np.maximum(seen @ net.filters + net.shifts, 0)
    return 1 / (1 + np.exp(-(np.maximum.reduceat(active, first[:-1], axis=0) @ net.weights + net.bias)))


def fit(seen: np.ndarray, first: np.ndarray, labels: np.ndarray, filters: int = 24, epochs: int = 40, batch: int = 200, seed: int = 7) -> Network:
    """Trains by Adam on batches of texts; the same input gives the same network."""
    rng = np.random.default_rng(seed)
    net = [rng.normal(0, 1, (INPUTS, filters)), np.full(filters, 0.05), rng.normal(0, 0.3, filters), np.zeros(1)]
    net = [x.astype(np.float32) for x in net]
    means, squares, step = [np.zeros_like(x) for x in net], [np.zeros_like(x) for x in net], 0
    for epoch in range(epochs):
        order = rng.permutation(len(labels))
        for k in range(0, len(order), batch):
            texts = order[k:k + batch]
            rows = np.concatenate([np.arange(first[t], first[t + 1]) for t in texts])
            starts = np.concatenate(([0], np.cumsum(first[texts + 1] - first[texts])))
            x = seen[rows]
            active = np.maximum(x @ net[0] + net[1], 0)
            # The strongest chunk of every text for every filter.
            best = np.stack([active[a:z].argmax(0) + a for a, z in zip(starts[:-1], starts[1:])])
            pooled = np.take_along_axis(active, best, 0)
            wrong = (1 / (1 + np.exp(-(pooled @ net[2] + net[3]))) - labels[texts])[:, None] / len(texts)
            back = wrong * net[2] * (pooled > 0)
            slopes = [np.einsum("tfi,tf->if", x[best], back), back.sum(0), (wrong * pooled).sum(0), wrong.sum(0)]
            step += 1
            for i, slope in enumerate(slopes):
                slope = slope + 1e-5 * net[i]
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.99 * squares[i] + 0.01 * slope ** 2
                net[i] = (net[i] - 0.03 * 0.95 ** epoch * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return Network(net[0], net[1], net[2], float(net[3][0]))


def held_out() -> Column:
    """Documents that are never learned from: a fifth, chosen by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, most: int = 3000) -> Network:
    """A network for ``labels.quality``, from at most ``most`` labelled documents.

    The sample is the same in every run: documents in order of a hash of their
    id, none of them held out. Labels with a null, and repeated ones beyond the
    first, are not used. Without any label every text gets the same score.
    """
    marked = labels.where("quality is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"))
    marked = marked.where(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
              .join(F.broadcast(marked), "doc_id").orderBy(F.xxhash64("doc_id"), "text").limit(most))
    found = sample.select("text", "quality").mapInArrow(_trained, "filters array<float>, shifts array<float>, weights array<float>, bias double").first()
    if found is None:
        return Network(np.zeros((INPUTS, 1), np.float32), np.zeros(1, np.float32), np.zeros(1, np.float32), 0.0)
    filters, shifts, weights = (np.array(x, np.float32) for x in found[:3])
    return Network(filters.reshape(INPUTS, -1), shifts, weights, found.bias)


def _trained(batches):
    """The network for a whole sample, which one task holds; only its weights leave the task."""
    found, counts, labels = [], [], []
    for batch in batches:
        labels.append(batch.column("quality").to_numpy(zero_copy_only=False) > 0)
        for part in slices(batch.column("text")):
            seen, first = chunks(part.data, part.offsets)
            found.append(seen)
            counts.append(np.diff(first))
    if found:
        first = np.concatenate(([0], np.cumsum(np.concatenate(counts))))
        net = fit(np.concatenate(found), first, np.concatenate(labels).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([x.ravel()], pa.list_(pa.float32())) for x in net[:3]), pa.array([net.bias])], ["filters", "shifts", "weights", "bias"])


def scored(docs: DataFrame, net: Network) -> DataFrame:
    """doc_id and score for every row of ``docs``; a null text counts as empty."""
    def scores(batches):
        for batch in batches:
            for part in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.start, part.stop - part.start), pa.array(forward(net, *chunks(part.data, part.offsets)).astype(float))],
                    ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(scores, "doc_id long, score double")


def good_documents(docs: DataFrame, net: Network, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with all their columns."""
    def passing(batches):
        for batch in batches:
            texts = batch.column("text")
            keep = [forward(net, *chunks(part.data, part.offsets)) >= least for part in slices(texts)]
            if keep:
                yield batch.filter(pa.array(np.concatenate(keep)))

    return docs.mapInArrow(passing, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, by a network trained on those not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    net = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return scored(docs, net).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
