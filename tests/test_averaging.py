"""The as-of rule and the running average, against a hand trace and a sequential model."""

import math
import random

import pytest

import model
from helpers import T0, log_frame, reading, sensor
from halfstep.plans import averaging_job as job

# Made-up messages for the test: seq, id and inputs of the hand trace; outputs as (seq, timestamp, value, unit, name).
TRACE_READINGS = [
    reading(1, "sensor1", 1000, 99.0), reading(3, "sensor1", 3000, 10.0),
    reading(4, "sensor1", 4000, 20.0), reading(5, "sensor1", 2000, 30.0),
    reading(7, "sensor1", 7000, 1000.0), reading(9, "sensor1", 9000, 7.5),
    reading(11, "sensor3", 11000, 0.0), reading(12, "sensor3", 12000, 8.0),
    reading(13, "sensor3", 12000, 8.0), reading(15, "sensor4", 15000, 5.0),
]
TRACE_SENSORS = [
    sensor(2, "sensor1", "kitchen", True, "C"), sensor(6, "sensor1", "kitchen", False, "C"),
    sensor(8, "sensor1", "pantry", True, "F"), sensor(10, "sensor3", "garage", True, "C"),
    sensor(14, "sensor4", "attic", False, "C"),
]
TRACE_OUTPUT = [
    (3, 3000, 10.0, "C", "kitchen"), (4, 4000, 15.0, "C", "kitchen"),
    (5, 2000, 22.5, "C", "kitchen"), (9, 9000, 15.0, "F", "pantry"),
    (11, 11000, 0.0, "C", "garage"), (12, 12000, 4.0, "C", "garage"),
    (13, 12000, 6.0, "C", "garage"),
]


def run(spark, readings, sensors, **kw):
    staged = job.stage(spark, log_frame(spark, readings), log_frame(spark, sensors))
    return job.labelled_averages_frame(spark, staged, **kw).collect()


@pytest.mark.parametrize("chunk_rows", [None, 1])
def test_hand_trace(spark, chunk_rows):
    rows = run(spark, TRACE_READINGS, TRACE_SENSORS, chunk_rows=chunk_rows)
    got = sorted((r["seq"], r["timestamp"], r["value"], r["unit"], r["name"]) for r in rows)
    assert got == TRACE_OUTPUT


def check_against_model(spark, readings, sensors, **kw):
    rows = run(spark, readings, sensors, **kw)
    expected, _, _ = model.replay(model.distinct(readings), model.distinct(sensors))
    got = {r["seq"]: (r["seq"], r["id"], r["timestamp"], r["value"], r["unit"], r["name"]) for r in rows}
    assert len(got) == len(rows) == len(expected)
    for e in expected:
        g = got[e[0]]
        assert g[:3] == e[:3] and model.same_float(g[3], e[3]) and g[4:] == e[4:], (e, g)


def synthetic(seed, n_readings, n_sensors_msgs, hot_share=0.4):
    """Made-up logs for the test: one hot sensor, outliers, copies, re-sends."""
    rnd = random.Random(seed)
    ids = ["hot"] + [f"s{i}" for i in range(12)] + ["S1", "s1 "]
    seqs = rnd.sample(range(1, 10 * (n_readings + n_sensors_msgs)), n_readings + n_sensors_msgs)
    readings, sensors = [], []
    for k, seq in enumerate(seqs):
        sid = "hot" if rnd.random() < hot_share else rnd.choice(ids)
        if k < n_sensors_msgs:
            sensors.append(sensor(seq, sid, rnd.choice(["a", "b", None]), rnd.random() < 0.8,
                                  rnd.choice(["C", "F", None])))
        else:
            v = rnd.uniform(-50, 50) * (1e6 if rnd.random() < 0.01 else 1)
            readings.append(reading(seq, sid, rnd.randrange(0, 10 ** 12), round(v, 3)))
    readings += readings[:7]
    sensors += sensors[:3]
    return readings, sensors


@pytest.mark.parametrize("chunk_rows", [None, 40, 9])
def test_against_sequential_model(spark, chunk_rows):
    readings, sensors = synthetic(1, 600, 40)
    check_against_model(spark, readings, sensors, chunk_rows=chunk_rows)


def test_hot_key_with_few_configurations(spark):
    """A hot sensor configured once: every later chunk carries the configuration in."""
    readings = [reading(10 + i, "hot", i, float((i * 37) % 101)) for i in range(1500)]
    sensors = [sensor(5, "hot", "n", True, "C")]
    check_against_model(spark, readings, sensors, chunk_rows=150)


def test_disabled_stretches_do_not_reset(spark):
    readings = [reading(10 + 2 * i, "hot", i, float(i)) for i in range(400)]
    sensors = [sensor(5, "hot", "n", True, "C"), sensor(201, "hot", "n", False, "C"),
               sensor(601, "hot", "n", True, "F")]
    check_against_model(spark, readings, sensors, chunk_rows=20)


def test_composite_key_never_mixes_units(spark):
    readings = [reading(10 + i, "s", i, float(i)) for i in range(40)]
    sensors = [sensor(1, "s", "n", True, "C"), sensor(20, "s", "n", True, "F"),
               sensor(35, "s", "n", True, "C")]
    staged = job.stage(spark, log_frame(spark, readings), log_frame(spark, sensors))
    folded = job.averages(spark, job.label(spark, staged, chunk_rows=8), key_cols=("id", "unit"))
    got = {r["seq"]: r["avg"] for r in folded.collect()}
    expected, _, _ = model.replay(model.distinct(readings), model.distinct(sensors),
                                  key=lambda rid, cfg: (rid, cfg[2]))
    assert {e[0]: e[3] for e in expected} == got


def test_seeded_restart_keeps_nan_and_zero(spark):
    from halfstep.operators import events
    readings = [reading(100 + i, sid, i, 4.0) for i, sid in enumerate(["n", "z", "u", "n", "z"])]
    staged = job.stage(spark, log_frame(spark, readings), log_frame(spark, []))
    seed_cfg = spark.createDataFrame(
        [("n", "a", True, "C"), ("z", "b", True, "C")], "id string, name string, enabled boolean, unit string")
    seed_avg = spark.createDataFrame([("n", float("nan")), ("z", 0.0)], "id string, value double")
    seeds = events.seed_events(seed_cfg, seed_avg, 50)
    rows = job.labelled_averages_frame(spark, staged, seeds=seeds, after=50, chunk_rows=1).collect()
    got = sorted((r["seq"], r["id"], r["value"]) for r in rows)
    assert [g[:2] for g in got] == [(100, "n"), (101, "z"), (103, "n"), (104, "z")]
    assert math.isnan(got[0][2]) and math.isnan(got[2][2])
    assert got[1][2] == 2.0 and got[3][2] == 3.0


def test_arrival_order_follows_receive_time(spark):
    """Made-up logs whose receive times disagree with seq: arrival order decides."""
    import datetime as dt
    import json
    from halfstep.plans import sensor_reports as rep

    def at(seq, second, payload):
        return (seq, T0 + dt.timedelta(seconds=second), json.dumps(payload))

    readings = [at(10, 1, {"id": "s", "timestamp": 1, "value": 4.0}),
                at(11, 5, {"id": "s", "timestamp": 2, "value": 8.0}),
                at(12, 3, {"id": "s", "timestamp": 3, "value": 2.0}),
                at(13, 3, {"id": "s", "timestamp": 4, "value": 2.0})]
    sensors = [at(20, 0, {"id": "s", "name": "n", "enabled": True, "unit": "C"}),
               at(21, 4, {"id": "s", "name": "n", "enabled": False, "unit": "C"}),
               at(22, 6, {"id": "s", "name": "m", "enabled": True, "unit": "F"})]
    staged = job.stage(spark, log_frame(spark, readings + readings[:1]), log_frame(spark, sensors))
    for chunk_rows in (None, 1):
        got = sorted((r["seq"], r["value"], r["unit"]) for r in
                     rep.arrival_order_frame(spark, staged, chunk_rows=chunk_rows).collect())
        # Arrival: cfg(0) r10(1) its copy(1) r12(3) r13(3) cfg-off(4) r11(5) cfg(6): r11 is dropped.
        assert got == [(10, 4.0, "C"), (10, 4.0, "C"), (12, 3.0, "C"), (13, 2.5, "C")]


def test_hot_sensor_with_nan_seed_stays_nan_in_every_chunk(spark):
    from halfstep.operators import events
    readings = [reading(100 + i, "h", i, float(i % 7)) for i in range(400)]
    staged = job.stage(spark, log_frame(spark, readings), log_frame(spark, []))
    seeds = events.seed_events(
        spark.createDataFrame([("h", "a", True, "C")], "id string, name string, enabled boolean, unit string"),
        spark.createDataFrame([("h", float("nan"))], "id string, value double"), 50)
    labelled = job.label(spark, staged, seeds=seeds, after=50, chunk_rows=40)
    assert labelled.hot.any
    folded = job.averages(spark, labelled)
    rows = job.output_rows(folded).collect()
    assert len(rows) == 400 and all(math.isnan(r["value"]) for r in rows)
