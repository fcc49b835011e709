"""Mixes come near their targets and repeat themselves exactly."""

import numpy as np
from halfstep.llm import mix_sources
from halfstep.llm.mix_sources import flight, mix, mixed_documents


def test_flight_keeps_totals():
    rng = np.random.default_rng(1)
    size, chance = rng.integers(1, 500, 3000), np.full(3000, 0.37)
    after = flight(size, chance, 3, 5)
    assert ((after > 0) & (after < 1)).sum() <= 3
    assert abs(after.sum() - chance.sum()) < 1e-6 and abs((after * size).sum() - (chance * size).sum()) < 1e-3


def filled(sizes):
    """Targets by sharing again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight, full = {s: k % 3 + 1 for k, s in enumerate(names)}, set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        target = {s: 3 * sizes[s] if s in full else rest * weight[s] / sum(weight[x] for x in names if x not in full) for s in names}
        over = {s for s in names if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix(spark, documents, monkeypatch):
    monkeypatch.setattr(mix_sources, "BUCKET_ROWS", 300)
    rng = np.random.default_rng(2)
    rows = [(k, "w " * int(rng.integers(0, 200)), ["a", "b", "c", "Z", None, "é", "tiny"][min(k % 9, 5) if k != 8 else 6]) for k in range(3000)]
    rows += [(5000, None, "void")]
    table = documents(rows).selectExpr("*", "1 as size", "2 as target")
    got = mix(spark, table).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for _, _, s in rows}
    want = filled(sizes)
    for s in sizes:
        own = [r for r in got if r.source == s]
        assert all(abs(r.target - want[s]) < 1e-6 * (1 + want[s]) and r.source_size == sizes[s] and 0 <= r.copies <= 3 for r in own)
        assert abs(sum(r.copies * r["size"] for r in own) - want[s]) <= max(5, 0.01 * want[s]) or s == "tiny"
    assert sorted(map(str, mix(spark, table.repartition(5)).collect())) == sorted(map(str, got))
    assert mixed_documents(spark, table).count() == sum(r.copies for r in got)
    assert mix(spark, documents([])).count() == 0
