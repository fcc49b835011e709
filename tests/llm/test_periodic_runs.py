"""Runs equal those that a comparison of all words at all lags finds."""

import hashlib
import random

from halfstep.llm import periodic_runs


def all_runs(words):
    """Every maximal stretch of at least 6 words and 4 rounds of its smallest period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            begin = at
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            start, length = begin - period, at - begin + period
            stretch = words[start:start + length]
            if length >= max(6, 4 * period) and not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((start, length, period))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    """Random words of small vocabularies, most with a part that comes round again, and odd white space."""
    rng = random.Random(4)
    for _ in range(400):
        words = [rng.choice("abcdefé"[:rng.choice([1, 2, 3, 7])]) * rng.choice([1, 1, 2]) for _ in range(rng.randint(0, 70))]
        if words and rng.random() < 0.7:
            a, p = rng.randrange(len(words)), rng.randint(1, 8)
            words = [words[a + (i - a) % p] if i >= a and a + p <= len(words) else w for i, w in enumerate(words)]
        yield rng.choice(["", " ", "\n"]) + "".join(w + rng.choice([" ", "  ", "\t\n", "\r"]) for w in words)


def test_runs_equal_a_comparison_at_every_lag(spark, documents):
    texts = dict(enumerate([*made_up_texts(), None, "", " \n", "x", "so " * 6, "so " * 5, "very " * 50_000, "a b c " * 4 + "a b d"]))
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(documents(list(texts.items()))).collect()}
    assert len(got) == len(texts) and sum(len(r.runs) for r in got.values()) > 100
    for i, text in texts.items():
        words = (text or "").split()
        runs = all_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in got[i].runs] == runs
        assert (got[i].n_words, got[i].collapsed) == (len(words), collapsed(words, runs))


def test_report_names_the_longest_run(spark, documents):
    rows = [(1, "x " * 6 + "- " + "y " * 6), (2, "plain words"), (2, "plain words"), (3, None)]
    docs = documents(rows).selectExpr("*", "1 as runs", "2 as start", "3 as n_words")
    got = sorted(map(tuple, periodic_runs.run_report(docs).collect()))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    none = (0, None, None, None, None, digest(""))
    assert got == [(1, 2, 0, 6, 1, 6000, digest("0,6,1\n7,6,1\n"), digest("x - y")),
                   *[(2, *none, digest("plain words"))] * 2, (3, *none, digest(""))]
    assert periodic_runs.run_report(docs.limit(0)).collect() == []
