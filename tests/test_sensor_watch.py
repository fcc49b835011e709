"""Reports on silence and outlying readings where hot sensors are cut into chunks, and middle values by brute force."""

import random

from helpers import log_frame, reading, sensor

from halfstep import session
from halfstep.operators import order_statistics
from halfstep.plans import sensor_watch


def test_middle_values_equal_sorting(spark):
    rng = random.Random(5)
    rows = [("hot", float(rng.choice([rng.gauss(0, 9), 3.0, float("inf")])), rng.randint(1, 4)) for _ in range(3000)]
    rows += [(f"s{k}", float(rng.randint(-3, 3)), rng.randint(1, 3)) for k in range(40) for _ in range(k % 5 + 1)]
    expected = {}
    for i in {r[0] for r in rows}:
        values = sorted(v for r, v, n in rows if r == i for _ in range(n))
        expected[i] = values[(len(values) + 1) // 2 - 1]
    found = order_statistics.with_middle(spark, spark.createDataFrame(rows, "id string, value double, n long"), "value", "middle").collect()
    assert len(found) == len(rows)
    assert all(r.middle == expected[r.id] for r in found)


def test_silence_across_chunks(spark):
    folder, day = session.scratch_path(spark, "silence"), 86_400
    log_frame(spark, [reading(k, "a", 0, 1.0) for k in (5, 10, 10, 20 + day, 25 + day, 26 + 3 * day)]).write.parquet(f"{folder}/reading_messages.parquet")
    log_frame(spark, [sensor(1, "a", "x", True, "C"), sensor(30 + day, "a", "y", True, "F"), sensor(40 + 4 * day, "a", "y", False, "F"),
                      sensor(41 + 4 * day, "b", "z", True, "F"), sensor(42 + 6 * day, "a", "y", False, "F")]).write.parquet(f"{folder}/sensor_messages.parquet")
    expected = {("a", 10, "reading"), ("a", 25 + day, "reading"), ("a", 26 + 3 * day, "disabled"), ("b", 41 + 4 * day, "open")}
    for chunk_rows in (None, 2):
        found = sensor_watch.silent_periods(spark, folder, chunk_rows=chunk_rows).collect()
        assert {(r.id, r.start_seq, r.ended_by) for r in found} == expected and len(found) == len(expected)
