"""Repaired readings change exactly the results that a replay from the start would change."""

import json
import math

import model
from helpers import T0, log_frame, reading, sensor

from halfstep.operators import decode
from halfstep.plans import averaging_job as job
from halfstep.plans import replay_job


def made_up(seq, timestamp, value, sid='"a"'):
    """A reading as a faulty device may send it, made up for the test."""
    return seq, T0, f'{{"id":{sid},"timestamp":{timestamp},"value":{value}}}'


BROKEN = {
    11: ('"5"', "3.5", (5, 3.5)), 12: ("1.9", "4", (1, 4.0)), 13: ('"-7.25"', '"1e2"', (-7, 100.0)), 14: ("0.00000001", "1", (0, 1.0)),
    15: ("1e3", "1", None), 16: ('"1e3"', "1", None), 17: ('" 5"', "1", None), 18: ("5", '"NaN"', None), 19: ("5", '""', None),
    20: ('"9223372036854775808"', "1", None), 21: ("5", "true", None), 22: ("null", "1", None), 23: ('"05"', "1", None), 24: ("5", '"2.5"', (5, 2.5)),
}


def test_what_is_repaired(spark):
    log = log_frame(spark, [made_up(seq, *sent[:2]) for seq, sent in BROKEN.items()] * 2)
    staged = job.stage(spark, log, log_frame(spark, []))
    found = {r.seq: (r.timestamp, r.value) for r in replay_job.repaired_readings(staged).collect()}
    assert found == {seq: sent[2] for seq, sent in BROKEN.items() if sent[2]}


def test_corrections_equal_a_full_replay(spark):
    sensors = [sensor(1, "a", "pump", True, "C"), sensor(2, "b", "fan", True, "C"), sensor(26, "a", "pump", False, "C")]
    readings = [reading(s, "a" if s % 2 else "b", s, float(s)) for s in (3, 4, 25, 27, 28)] + [made_up(seq, *sent[:2]) for seq, sent in BROKEN.items()]
    readings += [made_up(30, '"9"', "1"), made_up(31, '"9"', "1", '"unknown"')]
    staged = job.stage(spark, log_frame(spark, readings), log_frame(spark, sensors))
    published = job.labelled_averages_frame(spark, staged)
    done = replay_job.replayed(spark, staged, published)

    fixed = [(seq, at, json.dumps({"id": "a", "timestamp": BROKEN[seq][2][0], "value": BROKEN[seq][2][1]})) if BROKEN.get(seq, [None] * 3)[2] else (seq, at, body)
             for seq, at, body in readings]
    old, new = (model.replay(model.distinct(rows), model.distinct(sensors))[0] for rows in (readings, fixed))
    assert sorted(map(tuple, done.output.collect())) == sorted(new)
    assert sorted(map(tuple, replay_job.merged(done.output, done.corrections).collect())) == sorted(new)
    before = {r[0]: r[3] for r in old}
    expected = {r[0]: "changed" if r[0] in before else "added" for r in new if not math.isclose(before.get(r[0], math.inf), r[3], rel_tol=0)}
    assert {r.seq: r.change for r in done.corrections.collect()} == expected and set(expected.values()) == {"added", "changed"}
    repaired = {seq for seq, sent in BROKEN.items() if sent[2]} | {30, 31}
    assert {r.seq for r in done.rejects.collect()} == {r.seq for r in decode.staged_rejects(staged).collect()} - repaired
