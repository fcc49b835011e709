"""Benchmark passages against a search of every window at every place."""

import hashlib
import random
import re

from halfstep.llm.decontaminate import contamination, document_contamination


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    have, hit, names = split(text), set(), set()
    for name, item in items:
        want = split(item)
        size = min(10, len(want))
        for s in range(len(want) - size + 1) if want else ():
            for p in range(len(have) - size + 1):
                if have[p:p + size] == want[s:s + size]:
                    hit |= set(range(p, p + size))
                    names.add(str(name))
    return len(have), len(hit), sorted(names)


def test_hits_equal_full_search(spark, documents, prose, tmp_path):
    rng = random.Random(4)
    items = [(k, prose(k + 50, 24)) for k in range(12)] + [(20, "Two words"), (21, "été"), (22, ""), (23, None), (24, prose(50, 24) + " more"), (25, "again again again again again again again again again again again again")]
    rows = [(1, None), (2, ""), (3, "été"), (4, "an été, TWO\twords été"), (5, "again " * 30), (6, "two")]
    for k in range(60):
        body = prose(1000 + k, 80).split()
        passage = split(items[rng.randrange(12)][1])
        cut = rng.randrange(0, 15)
        body[rng.randrange(80):1] = passage[cut:cut + rng.randrange(5, 24)]
        rows.append((10 + k, " ".join(body).upper() if k % 7 == 0 else "\n".join(body)))
    rows.append((500, prose(1, 5_000) + " " + items[3][1]))
    table = documents(rows).selectExpr("*", "1 as words", "2 as item_id")
    bench = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 as doc_id")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(spark, table, bench).collect()}
    assert got == {i: brute(text, items) for i, text in rows}
    assert any(n for _, n, _ in got.values())
    table.write.parquet(f"{tmp_path}/documents.parquet")
    bench.write.parquet(f"{tmp_path}/benchmark.parquet")
    for r in document_contamination(spark, str(tmp_path)).collect():
        assert r.items_sha256 == hashlib.sha256(",".join(got[r.doc_id][2]).encode()).hexdigest() and r.contaminated == (got[r.doc_id][1] > 0)
    assert contamination(spark, documents([]), bench).count() == 0
    assert [r.n_hit for r in contamination(spark, documents([(1, "a b"), (1, "a b"), (None, "a b")]), bench.limit(0)).collect()] == [0, 0, 0]


def near_items(text, items, near=8):
    """Items of which at some place ``near`` pairs of neighbouring words fit, but no window."""
    have, names = split(text), set()
    for name, item in items:
        want = split(item)
        for shift in range(1 - len(want), len(have)):
            fits = "".join("x" if shift + k >= 0 and have[shift + k:shift + k + 2] == want[k:k + 2] else " " for k in range(len(want) - 1))
            if fits.count("x") >= near and "x" * min(9, len(fits)) not in fits:
                names.add(name)
    return len(names)


def test_edited_passages_are_near(spark, documents, prose):
    """Passages with every few words changed, made up for the test, are found whatever the other documents hold."""
    items = [(k, prose(k + 50, 40)) for k in range(12)]
    rows = []
    for k in range(48):
        passage = split(items[k % 12][1])
        edited = [f"changed{k}" if j % (4 + k % 6) == k % 4 else w for j, w in enumerate(passage)][k % 3 * 5:]
        rows.append((k, " ".join([prose(500 + k, k % 5 * 4), *edited, prose(600 + k, 9)])))
    rows += [(100 + k, " ".join(split(item)[j:j + 2])) for k, (_, item) in enumerate(items) for j in range(0, 40, 3)]  # makes the changed words' terms known
    want = sorted((i, near_items(text, items)) for i, text in rows)
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.n_near) for r in contamination(spark, documents(rows), bench).collect()) == want
    assert sum(n for _, n in want) > 30
