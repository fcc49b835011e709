"""Vector search against a comparison with every vector."""

import numpy as np
from pyspark.sql import functions as F

from halfstep.llm import vector_search
from halfstep.llm.vector_search import BITS, Index, search


def test_every_radius_is_searched_in_full():
    rng = np.random.default_rng(1)
    held = rng.integers(0, 2 ** 64, (3000, BITS // 64), dtype=np.uint64)
    for k in range(1, 600):
        bits = np.zeros(BITS, np.uint8)
        bits[rng.choice(BITS, k % 130, replace=False)] = 1
        held[k] = held[0] ^ np.packbits(bits).view(np.uint64)
    apart, index = np.bitwise_count(held ^ held[0]).sum(1, dtype=int), Index(held)
    for radius in (0, 1, 15, 16, 17, 40, 95, 127, BITS):
        assert list(index.within(held[0], radius)) == list(np.flatnonzero(apart <= radius))


def test_recall(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "INDEXED", 400)
    monkeypatch.setattr(vector_search, "ASKED", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 32))
    points = [(centres[k % 12] + rng.normal(size=32) * (0.1 if k % 3 else 2)) for k in range(1500)]
    points[700:760] = [points[700]] * 60
    rows = [(k, [float(x) for x in p]) for k, p in enumerate(points)]
    odd = [(2000, None), (2020, [0.0] * 32), (2040, [float("nan")] * 32), (2060, [None] + [1.0] * 31), (2080, [float("inf")] * 32), (None, [1.0] * 32), (2100, [1.0]), (2120, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as label", "2 as block")
    got, every = {}, np.stack(points)
    for r in search(spark, table, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = r
    assert set(got) == set(range(0, 1500, 20))
    right = 0
    for q, found in got.items():
        scores = every @ every[q]
        scores[q] = -np.inf
        right += len({found[k].vec_id for k in range(1, 21)} & set(np.lexsort((np.arange(1500), -scores))[:20]))
        assert all(abs(r.score - every[q] @ every[r.vec_id]) < 1e-9 for r in found.values())
        assert [(-found[k].score, found[k].vec_id) for k in range(1, 21)] == sorted((-r.score, r.vec_id) for r in found.values())
    assert right >= 0.95 * 20 * len(got)
    assert sorted(r.vec_id for r in search(spark, table.where("vec_id < 4"), F.col("vec_id") == 0).collect()) == [1, 2, 3]
    assert search(spark, table.limit(0), F.lit(True)).count() == 0
