"""Likelihood of texts under a hidden Markov model of their words.

Latent states emit words and follow each other. Expected counts (Baum-Welch)
are gathered over all training texts and added up; the scaled forward recursion
then gives each text's exact likelihood.

Texts are kept in blocks with the sorted list of their distinct words. Ranges of
word hashes, as many as the corpus needs, add up what the blocks know of their
words. A block sends each range one parcel of counts and gets the totals of the
same words back, so what is learned of words never stands in one place. Only
words seen a few times, from which no state can learn, share one emission; their
counts over the corpus tell them apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstep.llm.texts import column_word_hashes, mixed, slices
from halfstep.session import discard, materialize

STATES, ROUNDS = 8, 5
#: A word seen this often in training has emissions of its own.
LEAST = 5
#: Bytes of text in a block.
BLOCK = 1 << 24
#: About so many words of blocks, copies included, meet in one range of hashes.
RANGE = 1 << 18
#: Training texts are cut into runs of this many tokens, which become sequences of their own.
RUN = 128
#: Tokens of every block: a word without emissions of its own, and the end of a text. The block's words follow.
REST, END, FIRST = 0, 1, 2


class Model(NamedTuple):
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


class Expected(NamedTuple):
    """Expected counts; ``sums`` are the totals of all words, ``others`` included, and ``size`` is the number of emissions."""

    start: np.ndarray
    moves: np.ndarray
    others: np.ndarray
    sums: np.ndarray
    size: int


def held_out() -> Column:
    """Documents that are never learned from: a seventh, chosen by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def packed(numbers: np.ndarray) -> bytes:
    """All first bytes of the numbers, then all second ones and so on: some of them hardly vary and compress away."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The numbers of :func:`packed`."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def compressed(numbers: np.ndarray) -> bytes:
    """Many numbers in little space. Blocks move in every round, and a shuffle alone compresses them much less."""
    return pa.compress(packed(numbers), "zstd", asbytes=True)


def _numbers(block: pa.Table, name: str, kind: type) -> np.ndarray:
    """A block's :func:`compressed` numbers."""
    with pa.input_stream(pa.py_buffer(block[name][0].as_py()), compression="zstd") as data:
        return unpacked(data.read(), kind)


def blocks(texts: DataFrame) -> DataFrame:
    """Texts as tokens in blocks, each with its distinct words and how often they occur in training texts."""
    def cut(batches):
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch.column("text"), BLOCK):
                n_texts = part.stop - part.start
                found, first = column_word_hashes(batch.column("text").slice(part.start, n_texts))
                words, place = np.unique(found, return_inverse=True)
                ids, out = (batch.column(c).slice(part.start, n_texts) for c in ("doc_id", "held_out"))
                learned = np.repeat(~out.to_numpy(zero_copy_only=False), np.diff(first))
                bounds = first + np.arange(n_texts + 1)
                tokens = np.full(bounds[-1], END, np.int32)
                inner = np.ones(len(tokens), bool)
                inner[bounds[1:] - 1] = False
                tokens[inner] = place + FIRST
                n = np.bincount(place[learned], minlength=len(words))
                lists = [ids, out, pa.array(np.diff(bounds)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([compressed(tokens)]), pa.array([compressed(words)]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists)],
                    ["block", "tokens", "words", "doc_id", "held_out", "sizes", "n"])
                block += 1

    return texts.mapInArrow(cut, "block long, tokens binary, words binary, doc_id array<long>, held_out array<boolean>, sizes array<long>, n array<long>")


PARCEL = "block long, range long, words binary, counts binary, rest binary"
TOTALS = "block long, range long, totals binary, sums array<double>"


def _parcels(block: int, words: np.ndarray, counts: np.ndarray, bits: int, rest: np.ndarray) -> pa.Table:
    """The sorted words of a block with their counts, cut at the ends of the 2 ** bits ranges; ``rest`` goes to any range."""
    of = (words >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(of)) + 1
    parts = [(of[a], words[a:z].tobytes(), counts[a:z].tobytes(), None) for a, z in zip([0, *cuts], [*cuts, len(of)]) if z > a]
    parts.append((block % (1 << bits), b"", b"", rest.tobytes()))
    kinds = pa.int64(), pa.binary(), pa.binary(), pa.binary()
    return pa.table([pa.array([block] * len(parts)), *(pa.array(x, t) for x, t in zip(zip(*parts), kinds))], ["block", "range", "words", "counts", "rest"])


def _added(parcels: DataFrame, width: int, first: bool = False) -> DataFrame:
    """Totals of each parcel's words over all blocks, in the parcel's order; rows without block have sums over a whole range.

    Sums are those of ``rest``, then those of distinct words. At ``first``, when
    occurrences are counted, the latter are :func:`_vocabulary`.
    """
    def add(parts: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x, np.uint64) for x in parts["words"].to_pylist()]
        words, place = np.unique(np.concatenate(sent), return_inverse=True)
        counts = np.concatenate([np.frombuffer(x, np.float32) for x in parts["counts"].to_pylist()]).reshape(-1, width)
        totals = np.stack([np.bincount(place, weights=counts[:, k], minlength=len(words)) for k in range(width)], 1)
        rest = sum(np.frombuffer(x) for x in parts["rest"].to_pylist() if x is not None)
        sums = np.concatenate((np.atleast_1d(rest), _vocabulary(words, totals[:, 0]) if first else totals.sum(0)))
        back = totals.astype(np.float64 if first else np.float32)[place]
        write = packed if first else np.ndarray.tobytes
        ends = np.cumsum([len(x) for x in sent])
        replies = [write(back[z - len(x):z]) for x, z in zip(sent, ends)]
        return pa.table([pa.concat_arrays([parts["block"].combine_chunks(), pa.nulls(1, pa.int64())]), pa.concat_arrays([parts["range"].combine_chunks(), pa.nulls(1, pa.int64())]),
                         pa.array([*replies, None], pa.binary()), pa.array([None] * len(sent) + [sums], pa.list_(pa.float64()))], ["block", "range", "totals", "sums"])

    return parcels.groupBy("range").applyInArrow(add, TOTALS)


def _sums(totals: DataFrame) -> np.ndarray:
    """The sums over all ranges."""
    rows = totals.where("block is null").select(F.posexplode("sums").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).orderBy("at").collect()
    return np.array([row.x for row in rows])


def first_counts(words: np.ndarray, n: np.ndarray, states: int = STATES) -> np.ndarray:
    """What training starts from: states differ by the words' hashes."""
    noise = [mixed(words ^ np.uint64(k + 1)) / 2.0 ** 64 - 0.5 for k in range(states)]
    return (n[:, None] + 0.1) * np.exp(2.4 * np.stack(noise, 1))


def _vocabulary(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Tokens and distinct words seen in training, the same of words with emissions of their own, and the first counts of these."""
    own = n >= LEAST
    return np.concatenate(([n.sum(), (n > 0).sum(), n[own].sum(), own.sum()], first_counts(words[own], n[own]).sum(0)))


def _values(block: pa.Table, name: str) -> np.ndarray:
    return block[name][0].values.to_numpy(zero_copy_only=False)


class Known(NamedTuple):
    """A block's tokens and words, the emission that each of its words uses, the model for them, and how often words occur in training."""
    tokens: np.ndarray
    words: np.ndarray
    emission: np.ndarray
    model: Model
    n: np.ndarray


def _in_block(counts: Expected, block: pa.Table, found: pa.Table) -> Known:
    """``found`` has the block's occurrences (step 0) and, after the first round, its words' expected counts (step 1)."""
    found = found.sort_by([("step", "ascending"), ("range", "ascending")])
    seen, learned = ([x for x, s in zip(found["totals"].to_pylist(), found["step"].to_pylist()) if s == step] for step in (0, 1))
    n, words = np.concatenate([unpacked(x, np.float64) for x in seen]), _numbers(block, "words", np.uint64)
    at = np.flatnonzero(n >= LEAST)
    emits, emission = np.zeros((len(words) + FIRST, len(counts.start))), np.full(len(words) + FIRST, REST)
    emits[:FIRST] = counts.others
    emits[at + FIRST] = np.frombuffer(b"".join(learned), np.float32).reshape(len(at), -1) if any(learned) else first_counts(words[at], n[at])
    emission[END], emission[at + FIRST] = END, at + FIRST
    return Known(_numbers(block, "tokens", np.int32), words, emission, model_of(counts.start, counts.moves, emits, counts.sums, counts.size), n)


def _with_words(table: DataFrame, seen: DataFrame, learned: DataFrame | None, work, schema: str) -> DataFrame:
    """``work`` on every block and what is known of its words."""
    found = seen.select(F.col("block").alias("of"), "range", "totals", F.lit(0).alias("step"))
    if learned is not None:
        found = found.union(learned.select("block", "range", "totals", F.lit(1)))
    return table.groupBy("block").cogroup(found.where("of is not null").groupBy("of")).applyInArrow(work, schema)


def expected(model: Model, tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of sequences, by forward and backward recursion."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    live = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    seen, ahead, scales = [], [], []
    state = None
    for t, n in enumerate(live):
        emit = model.emits[tokens[starts[:n] + t]]
        state = emit * (model.start if state is None else state[:n] @ model.moves)
        scale = state.sum(1, keepdims=True)
        state = state / scale
        seen.append(emit)
        ahead.append(state)
        scales.append(scale)
    moves, back = np.zeros_like(model.moves), np.ones_like(ahead[-1])
    for t in range(len(live) - 1, -1, -1):
        if t < len(live) - 1:
            n = live[t + 1]
            after = seen[t + 1] * back / scales[t + 1]
            moves += ahead[t][:n].T @ after
            back = np.ones_like(ahead[t])
            back[:n] = after @ model.moves.T
        ahead[t] = ahead[t] * back
    gone = np.concatenate([tokens[starts[:n] + t] for t, n in enumerate(live)])
    weight = np.concatenate(ahead)
    emits = np.stack([np.bincount(gone, weights=weight[:, k], minlength=len(model.emits)) for k in range(len(model.start))], 1)
    return ahead[0].sum(0), moves * model.moves, emits


def _round(table: DataFrame, seen: DataFrame, learned: DataFrame | None, counts: Expected, bits: int) -> tuple[DataFrame, Expected]:
    """One round of Baum-Welch over all training texts; deletes ``learned``, the counts of the round before."""
    states = len(counts.start)

    def count(block: pa.Table, found: pa.Table) -> pa.Table:
        known = _in_block(counts, block, found)
        tokens, sizes, learns = known.emission[known.tokens], _values(block, "sizes"), ~_values(block, "held_out").astype(bool)
        first, sizes = (np.cumsum(sizes) - sizes)[learns], sizes[learns]
        pieces = -(-sizes // RUN)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts, lengths = np.repeat(first, pieces) + nth * RUN, np.minimum(RUN, np.repeat(sizes, pieces) - nth * RUN)
        emits, rest = np.zeros(known.model.emits.shape), np.zeros((states + 1, states))
        for a in range(0, len(starts), 4000):
            start, moves, more = expected(known.model, tokens, starts[a:a + 4000], lengths[a:a + 4000])
            emits += more
            rest += np.concatenate((start[None], moves))
        own = np.flatnonzero(known.n >= LEAST)
        return _parcels(block["block"][0].as_py(), known.words[own], emits[own + FIRST].astype(np.float32), bits,
                        np.concatenate((emits[:FIRST], rest)))

    # Saved before they are added up, so that neither the blocks' shuffle files nor the last round's counts lie beside the new ones.
    parcels = materialize(_with_words(table.drop("doc_id", "n"), seen, learned, count, PARCEL), table.sparkSession, "parcels")
    if learned is not None:
        discard(learned)
    added = materialize(_added(parcels, states), table.sparkSession, "expected")
    discard(parcels)
    sums = _sums(added).reshape(-1, states)
    others, start, moves, words = sums[:FIRST], sums[FIRST], sums[FIRST + 1:-1], sums[-1]
    return added, Expected(start, moves, others, words + others.sum(0), counts.size)


def model_of(start: np.ndarray, moves: np.ndarray, emits: np.ndarray, sums: np.ndarray | None = None, size: int | None = None) -> Model:
    """Probabilities from expected counts; every state keeps a little of the overall frequencies.

    Where ``emits`` has only some of the words, ``sums`` and ``size`` are those of all.
    """
    sums, size = emits.sum(0) if sums is None else sums, size or len(emits)
    common = (emits.sum(1) + 0.1) / (sums.sum() + 0.1 * size)
    emits = (emits + 2 * common[:, None]) / (sums + 2)
    moves, start = moves + 0.1, start + 0.1
    return Model((start / start.sum()).astype(np.float32), (moves / moves.sum(1, keepdims=True)).astype(np.float32), emits.astype(np.float32))


def forward(model: Model, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The log10 probability of every whole sequence."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    starts, out = first[:-1][order], np.zeros(len(sizes))
    live = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    state = None
    for t, n in enumerate(live):
        state = model.emits[tokens[starts[:n] + t]] * (model.start if state is None else state[:n] @ model.moves)
        scale = state.sum(1)
        state = state / scale[:, None]
        out[:n] += np.log10(scale)
    back = np.empty_like(out)
    back[order] = out
    return back


def likelihood(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Likelihood of every text, learned from those not held out.

    Words are what white space separates, A-Z in lower case; the end of a text
    is a token too, so null and empty texts have one. ``n_known`` counts tokens
    seen in training, ``base_score`` is the log10 probability by smoothed counts
    alone, ``score`` by the model. Rows without doc_id are learned from.
    Repeated rows count each time. Without any training text every score is
    that of an empty vocabulary. Only doc_id and text are read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn("held_out", held_out())
    table = materialize(blocks(texts), spark, "blocks")
    size = table.agg(F.coalesce(F.sum(F.size("n")), F.lit(0))).first()[0]
    bits = max(1, int(size // RANGE).bit_length())

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = pa.Table.from_batches([batch.slice(k, 1)])
                ends = np.array([(~_values(block, "held_out").astype(bool)).sum()], float)
                yield from _parcels(block["block"][0].as_py(), _numbers(block, "words", np.uint64), _values(block, "n").astype(np.float32), bits, ends).to_batches()

    seen = materialize(_added(table.select("block", "held_out", "words", "n").mapInArrow(occurrences, PARCEL), 1, first=True), spark, "occurrences")
    ends, n_all, distinct, n_own, distinct_own, *sums = _sums(seen) if table.head(1) else np.zeros(5 + STATES)
    tokens, ends_known = int(n_all + ends), int(ends > 0)

    # States that last, each with an equal share of the words without emissions of their own.
    others = np.repeat(np.array([n_all - n_own, ends])[:, None] + 0.1, STATES, 1)
    moves = np.full((STATES, STATES), 0.05 / STATES) + np.eye(STATES) * 0.95
    counts, learned = Expected(np.ones(STATES), moves * 1000, others, np.array(sums) + others.sum(0), int(distinct_own) + FIRST), None
    for _ in range(ROUNDS if tokens else 0):
        learned, counts = _round(table, seen, learned, counts, bits)
    whole = np.log10(tokens + distinct + ends_known + 1)
    shared = np.log10(n_all - n_own + distinct - distinct_own + 1)

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        known = _in_block(counts, block, found)
        n, sizes = np.concatenate(([0, ends], known.n)), _values(block, "sizes")
        logs, first = np.log10(n + 1), np.concatenate(([0], np.cumsum(sizes)))
        within = np.where(known.emission == REST, logs - shared, 0)
        added = [np.add.reduceat(x[known.tokens], first[:-1]) for x in ((n > 0).astype(np.int64), logs - whole, within)]
        return pa.table([block["doc_id"][0].values, block["held_out"][0].values, pa.array(sizes), pa.array(added[0]), pa.array(added[1]),
                         pa.array(forward(known.model, known.emission[known.tokens], first) + added[2])], ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    scores = _with_words(table.drop("n"), seen, learned, score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of all documents under a model trained on those not held out."""
    return likelihood(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
