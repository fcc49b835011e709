"""Shards hold near-equal bytes, and rebalancing moves little."""

import zlib
from collections import Counter, defaultdict

from halfstep.llm.shards import dealt, document_shards, rebalanced, sharded


def test_rebalancing_moves_few_slots():
    loads = {s: 100 + s % 37 for s in range(2000)}
    held = dealt(loads, 8, 2000)
    grown = rebalanced(held, loads, 9)
    sizes = Counter()
    for slot, shard in grown.items():
        sizes[shard] += loads[slot]
    assert max(sizes.values()) - min(sizes.values()) < 200
    moved = [s for s in held if held[s] != grown[s]]
    assert sum(grown[s] == 8 for s in moved) > 0.8 * len(moved) and len(moved) < 2000 / 6


def test_documents(spark, documents, prose, tmp_path):
    rows = [(k, prose(k, k % 50), "web") for k in range(2500)] + [(None, None), (None, "é"), (7, prose(7, 7))]
    table = documents(rows)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    got = document_shards(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter(
        (r[0], len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows)
    size, places = Counter(), defaultdict(list)
    for r in got:
        size[r.shard] += r["size"]
        places[r.shard].append(r.slot)
    assert set(size) == set(range(24)) and max(size.values()) - min(size.values()) < 2000
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    out = sharded(spark, table.selectExpr("*", "9 as shard"))
    assert out.count() == len(rows) and set(out.columns) == {*table.columns, "shard"}
    assert {(r.doc_id, r.shard) for r in out.collect()} == {(r.doc_id, r.shard) for r in got}
    assert sharded(spark, documents([])).count() == 0
