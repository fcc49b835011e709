"""Streams that run on: silent configuration, a handover while running, and averages kept by unit."""

import datetime as dt
import time

import model
import pytest
from helpers import log_frame, reading, sensor
from halfstep.operators import snapshots
from halfstep.plans import stream_jobs as stream
from halfstep.streaming import averaging_stream as avs


def rows_of(spark, folder, name):
    return model.distinct([tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select("seq", "received_at", "payload").collect()])


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    return folder, rows_of(spark, folder, "reading_messages"), rows_of(spark, folder, "sensor_messages")


def same_rows(got, expected):
    got, expected = {r[0]: tuple(r) for r in got}, {r[0]: tuple(r) for r in expected}
    assert got.keys() == expected.keys() and got
    for seq, row in got.items():
        assert all(model.same_float(x, y) if isinstance(y, float) else x == y for x, y in zip(row, expected[seq]))


def wait_for(condition, seconds=150):
    end = time.time() + seconds
    while not condition():
        assert time.time() < end, "nothing came in time"
        time.sleep(1)


def test_readings_keep_flowing_while_no_configuration_arrives(spark, tmp_path):
    """Made-up logs: two configurations, then readings only, then a configuration that comes late."""
    paths = [str(tmp_path / "readings"), str(tmp_path / "sensors")]
    readings = [reading(seq, "ab"[seq % 2], seq, seq / 8) for seq in range(4, 90)]
    first = [sensor(1, "a", "x", True, "C"), sensor(2, "b", "y", True, "F")]
    land = lambda rows, path: log_frame(spark, rows).coalesce(1).write.mode("append").parquet(path)
    run = avs.StreamRun(*(str(tmp_path / name) for name in ("cp", "out", "rej")))
    out = lambda: spark.read.schema(avs.OUTPUT_DDL).parquet(run.output).collect()
    land(first, paths[1])
    land(readings[:20], paths[0])
    queries = avs.start(spark, *paths, run, available_now=False, patience=30)
    try:
        for query in queries[:3]:
            query.processAllAvailable()
        # Each message is one second after the one before.
        land(readings[20:60], paths[0])
        wait_for(lambda: len(out()) >= 30)
        land(readings[60:], paths[0])
        wait_for(lambda: len(out()) == 56)
        before = out()
        assert max(r.seq for r in before) == readings[-1][0] - 30
        # A configuration from before, and one for what is still waiting; a copy and a late reading.
        land([sensor(3, "b", "late", True, "K")], paths[1])
        land([readings[5], reading(0, "a", 0, 5.0)], paths[0])
        wait_for(lambda: avs._numbered(spark, run.progress_path)[-1] >= 3)
    finally:
        for query in queries:
            query.stop()
    avs.run_to_end(spark, *paths, run)
    expected = model.replay(model.distinct(readings), model.distinct(first))[0]
    changed = [(*r[:4], "K", "late") if r[1] == "b" and r[0] > readings[-1][0] - 30 else r for r in expected]
    same_rows(out(), changed)
    assert set(map(tuple, before)) <= set(map(tuple, out()))
    assert [r.seq for r in spark.read.option("recursiveFileLookup", "true").parquet(run.late_path).collect()] == [0]


def test_held_back_configuration_applies_to_later_readings(spark, tables):
    folder, readings, sensors = tables
    saved = snapshots.latest_complete(spark, folder)
    silent_from, until = saved["source_mark"], saved["created_at"] + dt.timedelta(days=7)
    silent_to = max(seq for log in (readings, sensors) for seq, row in log.items() if row[1] <= until)
    held = {seq: row for seq, row in sensors.items() if silent_from < seq <= silent_to}
    # Held-back messages take their place behind all readings up to the end of the silence.
    order = lambda seq, late: (max(seq, silent_to) if late else seq, late, seq)
    places = {order(s, s in held): s for s in [*readings, *sensors]}
    number = {s: i for i, (_, s) in enumerate(sorted(places.items()))}
    out = model.replay({number[s]: r for s, r in readings.items()}, {number[s]: r for s, r in sensors.items()})[0]
    back = {i: s for s, i in number.items()}
    assert held
    same_rows(stream.config_outage_stream(spark, folder).collect(), [(back[r[0]], *r[1:]) for r in out])


def test_handover_loses_and_repeats_nothing(spark, tables):
    folder, readings, sensors = tables
    got = stream.live_handover(spark, folder).collect()
    assert len({r.seq for r in got}) == len(got)
    same_rows([tuple(r)[:6] for r in got], model.replay(readings, sensors)[0])
    mark = max(r.seq for r in got if not r.successor)
    assert all(r.successor == (r.seq > mark) for r in got) and any(r.successor for r in got)


def test_averages_move_to_their_unit(spark, tables):
    folder, readings, sensors = tables
    saved = snapshots.latest_complete(spark, folder)
    known = {r.id: (r.name, r.enabled, r.unit) for r in snapshots.saved_sensors(spark, folder, saved["snapshot_id"]).collect()}
    moved = {(r.id, known[r.id][2]): r.value for r in snapshots.saved_averages(spark, folder, saved["snapshot_id"]).collect() if r.id in known}
    out = model.replay(readings, sensors, seed_sensors=known, seed_averages=moved, after=saved["source_mark"], key=lambda sid, cfg: (sid, cfg[2]))[0]
    same_rows(stream.migrate_state_key(spark, folder).collect(), [(r[0], r[1], r[4], r[3]) for r in out])


def test_snapshots_are_loaded_by_their_own_key_only(spark, tmp_path):
    sensors = spark.createDataFrame([("a", "x", True, None, 1)], "id string, name string, enabled boolean, unit string, last_seq long")
    averages = spark.createDataFrame([("a", None, 1.5, 2), ("a", "C", float("nan"), 3)], "id string, unit string, value double, last_seq long")
    row = snapshots.write_tables(spark, str(tmp_path), sensors, averages, parent_id=None, source_mark=3, key_columns=["id", "unit"])
    loaded = snapshots.load_tables(spark, str(tmp_path), row["snapshot_id"], ["id", "unit"])
    assert loaded[1].count() == 2 and loaded[2]["source_mark"] == 3
    with pytest.raises(snapshots.SnapshotError):
        snapshots.load(spark, str(tmp_path), row["snapshot_id"])
