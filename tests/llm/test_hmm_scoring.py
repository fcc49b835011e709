"""The hidden Markov model against sums over all paths and plain counts."""

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from halfstep.llm import hmm_scoring, texts
from halfstep.llm.hmm_scoring import expected, forward, likelihood, model_of


def small_model():
    rng = np.random.default_rng(3)
    return model_of(rng.random(2), rng.random((2, 2)), rng.random((4, 2)) * 9)


def paths(model, tokens):
    for path in itertools.product(range(2), repeat=len(tokens)):
        p = model.start[path[0]] * model.emits[tokens[0], path[0]]
        for a, b, token in zip(path, path[1:], tokens[1:]):
            p *= model.moves[a, b] * model.emits[token, b]
        yield path, float(p)


def test_recursions_equal_sums_over_paths():
    model, texts = small_model(), [[0, 1, 2, 3, 1], [2], [3, 3, 0]]
    tokens, first = np.array(sum(texts, []), np.uint16), np.array([0, 5, 6, 9])
    want = [sum(p for _, p in paths(model, t)) for t in texts]
    assert np.allclose(forward(model, tokens, first), np.log10(want), atol=1e-5)
    start, moves, emits = np.zeros(2), np.zeros((2, 2)), np.zeros((4, 2))
    for text, total in zip(texts, want):
        for path, p in paths(model, text):
            start[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                moves[a, b] += p / total
            for token, state in zip(text, path):
                emits[token, state] += p / total
    for got, right in zip(expected(model, tokens, first[:-1], np.diff(first)), (start, moves, emits)):
        assert np.allclose(got, right, atol=1e-4)


def test_scores(spark, documents, prose, monkeypatch):
    monkeypatch.setattr(hmm_scoring, "LEAST", 150)
    monkeypatch.setattr(hmm_scoring, "BLOCK", 20_000)
    monkeypatch.setattr(hmm_scoring, "RANGE", 500)
    rows = [(k, prose(k, 60) if k % 2 else re.sub("[aeiou]", "Y", prose(k, 60))) for k in range(300)] + [(400, None), (401, ""), (402, "new words"), (None, "amber"), (403, prose(5, 30_000))]
    got = likelihood(spark, documents(rows).selectExpr("*", "1 as row", "2 as n")).collect()
    split = {i: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + ["<end>"] for i, t in rows}
    out = {i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i in split}
    counts = Counter(w for i, words in split.items() if not out[i] for w in words)
    total, distinct = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for r in got:
        words = split[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[r.doc_id], len(words), sum(w in counts for w in words), total)
        assert abs(r.base_score - base) < 1e-6 * max(1, -base) and r.score < 0
    held = [r for r in got if r.held_out and r.n_tokens > 10]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)
    assert likelihood(spark, documents([])).count() == 0
    empty = [k for k in range(50) if zlib.crc32(str(k).encode()) % 7 != 2][:2]
    assert [(r.n_tokens, r.train_tokens) for r in likelihood(spark, documents([(empty[0], ""), (empty[1], None)])).collect()] == [(1, 2)] * 2


def test_numbers_of_blocks_take_little_space():
    """Made-up tokens, a few of them frequent, take clearly less space than a shuffle alone would leave them."""
    rng = np.random.default_rng(5)
    tokens = rng.permutation(200_000).astype(np.int32)[(rng.pareto(1, 500_000) * 20 % 200_000).astype(int)]
    for numbers in (tokens, tokens[:0], np.sort(texts.mixed(np.arange(9, dtype=np.uint64)))):
        block = pa.table({"numbers": [hmm_scoring.compressed(numbers)]})
        assert hmm_scoring._numbers(block, "numbers", numbers.dtype).tolist() == numbers.tolist()
    assert len(hmm_scoring.compressed(tokens)) < 0.9 * len(pa.compress(hmm_scoring.packed(tokens), "lz4", asbytes=True))


def test_rare_words_tell_states_in_a_large_corpus(spark, documents):
    """Two made-up subjects: a word seen ten times among 400,000 fits the texts of its own subject better."""
    rng = random.Random(8)
    rows, learned = [], [k for k in range(1000) if zlib.crc32(str(k).encode()) % 7 != 2][:200]
    for k, i in enumerate(learned):
        words = [f"{'ab'[k % 2]}{rng.randrange(50)}" for _ in range(2000)]
        words[1000] = f"rare{'ab'[k % 2]}{k // 2 % 10}"
        rows.append((i, " ".join(words)))
    probes = [k for k in range(2000, 3000) if zlib.crc32(str(k).encode()) % 7 == 2][:2]
    common = [f"a{k}" for k in range(50)]
    rows += [(i, " ".join(w for k, a in enumerate(common) for w in (a, f"rare{subject}{k % 10}"))) for i, subject in zip(probes, "ab")]
    got = {r.doc_id: r for r in likelihood(spark, documents(rows)).where("doc_id >= 2000").collect()}
    assert abs(got[probes[0]].base_score - got[probes[1]].base_score) < 1e-6
    assert got[probes[0]].score > got[probes[1]].score + 10


def test_words_of_many_texts_are_hashed_in_little_memory():
    import tracemalloc
    column = pa.array([f"Word{k} of  text {k % 7}" * 40 if k % 5 else None for k in range(10_000)])
    tracemalloc.start()
    found, first = texts.column_word_hashes(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * column.nbytes
    alone = [texts.word_hashes(next(texts.slices(column.slice(k, 1))))[0] for k in range(0, 10_000, 999)]
    for k, words in zip(range(0, 10_000, 999), alone):
        assert found[first[k]:first[k + 1]].tolist() == words.tolist()
