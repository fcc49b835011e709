"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from halfstep.llm.near_duplicates import near_duplicates


def brute(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and group[a] > group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_groups_equal_all_pairs(spark, documents, prose):
    rng, rows = random.Random(3), [(0, None), (1, ""), (2, " \t\n"), (3, "One two"), (4, "one TWO"), (5, "one")]
    for family in range(6):
        base = prose(family, 150).split()
        for copy in range(12):
            words = list(base)
            for _ in range(rng.randrange(0, 6)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(10 ** 6)}"
            rows.append((100 + len(rows), " ".join(words)))
    rows.append((900, prose(0, 150) + " " + "x" * 300_000))
    for width, percent in ((4, 80), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark, documents(rows), width, percent).collect()}
        assert got == brute(rows, width, percent)


def test_odd_rows(spark, documents, prose):
    text = prose(1, 60)
    table = documents([(7, text), (7, text), (None, text), (9, text), (8, None)]).selectExpr("*", "1 as id", "2 as kept", "3 as component")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(spark, table).collect())
    assert got == [(0, None, True), (7, 7, True), (7, 7, True), (8, 8, True), (9, 7, False)]
    assert near_duplicates(spark, documents([])).count() == 0
