"""Snapshots: round trip, refusal of incomplete ones, clean-up and restart."""


import pytest

from helpers import log_frame, reading, sensor
from halfstep import schemas
from halfstep.operators import snapshots
from halfstep.plans import averaging_job as job
from halfstep.plans import snapshot_jobs as snap
from test_averaging import TRACE_READINGS, TRACE_SENSORS


def state_rows(df):
    def norm(v):
        return "nan" if isinstance(v, float) and v != v else v
    return sorted(tuple(map(norm, r)) for r in df.select(*schemas.STATE_COLUMNS).collect())


def test_load_refuses_incomplete_and_unknown(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    incomplete = (snapshots.manifest(spark, d).filter("status <> 'complete'")
                  .select("snapshot_id").first()[0])
    with pytest.raises(snapshots.SnapshotError):
        snapshots.load(spark, d, incomplete)
    with pytest.raises(snapshots.SnapshotError):
        snapshots.load(spark, d, "no-such-snapshot")


def test_write_then_load_round_trip(spark, data_dir, tmp_path):
    d = f"{data_dir}/sf0.001"
    state, m = snapshots.load(spark, d)
    store = str(tmp_path / "store")
    row = snapshots.write(spark, store, state, parent_id=m["snapshot_id"],
                          source_mark=m["source_mark"])
    again, m2 = snapshots.load(spark, store, row["snapshot_id"])
    assert m2["source_mark"] == m["source_mark"] and m2["parent_id"] == m["snapshot_id"]
    assert state_rows(again) == state_rows(state)
    with pytest.raises(Exception):
        snapshots.write(spark, store, state, parent_id=None, source_mark=1,
                        snapshot_id=row["snapshot_id"])


def test_gc_is_idempotent_and_ignores_enabled(spark, data_dir, tmp_path):
    d = f"{data_dir}/odd"
    retired = spark.read.parquet(f"{d}/{schemas.RETIRED}.parquet")
    store = str(tmp_path / "gc")
    first = snap.run_state_gc(spark, d, retired, store)
    second = snap.run_state_gc(spark, store, retired, store, first["snapshot_id"])
    a, _ = snapshots.load(spark, store, first["snapshot_id"])
    b, _ = snapshots.load(spark, store, second["snapshot_id"])
    assert state_rows(a) == state_rows(b)
    kept = {r["id"] for r in a.collect()}
    gone = {r["id"] for r in retired.collect()}
    assert not kept & gone


def test_trace_cleanup_and_restart(spark, tmp_path):
    """Snapshot after the hand trace, remove sensor1 and sensor2, restart."""
    staged = job.stage(spark, log_frame(spark, TRACE_READINGS), log_frame(spark, TRACE_SENSORS))
    state, mark = snap.take_snapshot_state(spark, staged)
    assert mark == 15
    got = {r["id"]: (r["has_sensor"], r["enabled"], r["average"]) for r in state.collect()}
    assert got == {"sensor1": (True, True, 15.0), "sensor3": (True, True, 6.0),
                   "sensor4": (True, False, None)}
    retired = spark.createDataFrame([("sensor1",), ("sensor2",)], "id string")
    cleaned = snapshots.live(state, retired)
    later = TRACE_READINGS + [reading(16, "sensor3", 16000, 10.0), reading(17, "sensor1", 17000, 50.0),
                              reading(19, "sensor1", 19000, 40.0), reading(21, "sensor3", 21000, 2.0),
                              reading(23, "sensor4", 23000, 3.0)]
    later_sensors = TRACE_SENSORS + [sensor(18, "sensor1", "pantry", True, "F"),
                                     sensor(20, "sensor3", "garage", True, "C"),
                                     sensor(22, "sensor4", "attic", True, "C")]
    staged2 = job.stage(spark, log_frame(spark, later), log_frame(spark, later_sensors))
    rows = snap.restore_frame(spark, staged2, cleaned, mark).collect()
    assert sorted((r["seq"], r["value"]) for r in rows) == [(16, 8.0), (19, 40.0), (21, 5.0), (23, 3.0)]


def test_gc_cycle_with_no_retired_equals_one_run(spark, tmp_path):
    staged = job.stage(spark, log_frame(spark, TRACE_READINGS), log_frame(spark, TRACE_SENSORS))
    none = spark.createDataFrame([], "id string, retired_at timestamp")
    cycle = snap.gc_cycle_frame(spark, staged, none, 8, str(tmp_path / "cycle")).collect()
    one = job.labelled_averages_frame(spark, staged).collect()
    assert sorted(map(tuple, cycle)) == sorted(map(tuple, one))
