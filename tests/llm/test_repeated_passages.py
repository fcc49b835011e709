"""Suffix arrays and removed passages against plain searches."""

import hashlib
import random

import numpy as np

from halfstep.llm import repeated_passages
from halfstep.llm.repeated_passages import document_passages, without_repeats
from halfstep.llm.suffixes import common_prefix, eights, suffix_array


def test_suffix_array():
    rng = np.random.default_rng(1)
    for size, letters in ((1, 3), (2, 1), (400, 2), (3000, 4), (2000, 256), (50, 1)):
        data = rng.integers(0, letters, size).astype(np.uint8)
        text, order = data.tobytes(), suffix_array(data)
        assert sorted(order) == list(range(size))
        cut = [text[k:k + 50] for k in order]
        assert cut == sorted(cut)
        if size > 60:
            order = order[order <= size - 20]
            assert list(common_prefix(eights(data), order, 20)) == [False] + [text[a:a + 20] == text[b:b + 20] for a, b in zip(order, order[1:])]


def brute(rows):
    first, out = {}, {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49) if i is not None else ():
            first[data[k:k + 50]] = min(first.get(data[k:k + 50], i), i)
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49) if i is not None else ():
            if first[data[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.setdefault(i, []).append((len(data), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]), hashlib.sha256(kept).hexdigest()))
    return {i: sorted(v) for i, v in out.items()}


def test_removal(spark, documents, prose, tmp_path, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SORTED", 200)
    rng = random.Random(5)
    passages = [prose(k, 12) for k in range(6)] + ["é" * 70, "ha " * 60]
    rows = [(1, None), (2, ""), (3, "short"), (None, passages[0]), (4, passages[1][:50]), (5, passages[1][:49]), (6, "ab" * 300), (7, "x" + "ab" * 100 + "y"), (8, passages[2]), (8, passages[2]), (8, passages[3] + "!")]
    for k in range(80):
        parts = [prose(100 + k, rng.randrange(1, 40))]
        for _ in range(rng.randrange(0, 4)):
            passage = passages[rng.randrange(8)]
            cut = rng.randrange(0, 40)
            parts.append(passage[cut:cut + rng.randrange(30, 200)])
        rng.shuffle(parts)
        rows.append((10 + k, "".join(parts)))
    rows += [(200, rows[30][1]), (201, rows[31][1]), (202, prose(9, 20_000) + passages[4])]
    rng.shuffle(rows)
    documents(rows).selectExpr("*", "1 as value", "2 as place").write.parquet(f"{tmp_path}/documents.parquet")
    got = {}
    for r in document_passages(spark, str(tmp_path)).collect():
        got.setdefault(r.doc_id, []).append((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256))
    assert {i: sorted(v) for i, v in got.items()} == brute(rows)
    assert without_repeats(spark, documents([])).count() == 0


def test_phrase_in_very_many_documents(spark, documents, prose, monkeypatch):
    """No task sorts more than SORTED stretches of one hash, however many documents share a phrase."""
    most, sort = 20, repeated_passages._first_owners

    def sort_few(frame):
        assert frame["value"].value_counts().max() <= most
        return sort(frame)

    monkeypatch.setattr(repeated_passages, "SORTED", most)
    monkeypatch.setattr(repeated_passages, "_first_owners", sort_few)
    phrases = [prose(1, 9)[:70], prose(2, 9)[:45], prose(3, 9)[:50]]
    rows = [(k, prose(100 + k, 6) + phrases[k % 3] + prose(300 + k % 90, 6)) for k in range(150)] + [(200, prose(5, 30)), (201, prose(5, 30))]
    got = {r.doc_id: [(r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())] for r in without_repeats(spark, documents(rows)).collect()}
    assert got == brute(rows)
