"""Strict decoding of reading and configuration payloads."""

import datetime as dt

import pytest

from helpers import log_frame
from halfstep.operators import decode

T = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

# Made-up payloads for the test, many deliberately malformed.
READING_CASES = [
    ('{"id":"a","timestamp":1,"value":22}', ("a", 1, 22.0)),
    ('{"id":"a","timestamp":1,"value":1.5,"x":2}', ("a", 1, 1.5)),
    ('{"id":7,"timestamp":1,"value":1.5}', ("7", 1, 1.5)),
    ('{"value":2.5,"timestamp":3,"id":"b"}', ("b", 3, 2.5)),
    ('\n{\n  "id": "a",\n  "timestamp": 1,\n  "value": 1e3\n}\n', ("a", 1, 1000.0)),
    ('{"id":" A ","timestamp":-5,"value":-0.25}', (" A ", -5, -0.25)),
    ('{"id":"a","timestamp":1}', None),
    ('{"id":null,"timestamp":1,"value":1.5}', None),
    ('{"id":{"x":1},"timestamp":1,"value":1.5}', None),
    ('{"id":["a"],"timestamp":1,"value":1.5}', None),
    ('{"id":"a","timestamp":1.9,"value":1.5}', None),
    ('{"id":"a","timestamp":1.0,"value":1.5}', None),
    ('{"id":"a","timestamp":1e3,"value":1.5}', None),
    ('{"id":"a","timestamp":"1","value":"1.5"}', None),
    ('{"id":"a","timestamp":1,"value":NaN}', None),
    ('{"id":"a","timestamp":1,"value":Infinity}', None),
    ('{"id":"a","timestamp":1,"value":null}', None),
    ("{'id':'a','timestamp':1,'value':1.5}", None),
    ('{"id":"a"', None),
    ('{"id":"a","timestamp":1,"value":1} x', None),
    ('{"id":"a","timestamp":1,"value":1}]', None),
    ('[{"id":"a","timestamp":1,"value":1}]', None),
    ('{"id":"a","timestamp":99999999999999999999,"value":1}', None),
    ('{"id":"a","timestamp":1,"value":1}]}', None),
    ('{"id":"a","timestamp":1,"value":1,"x":0}] junk }', None),
    ('{"id":"a","timestamp":1,"value":1,"x":0},{}', None),
    ('{"id":"a","timestamp":1,"value":1}\u2028', None),
    ('{"id":"a","timestamp":1,"value":1}\u0085', None),
    ('{"id":98765432109876543210,"timestamp":1,"value":1}', ("98765432109876543210", 1, 1.0)),
    ('{"a":{"id":12345678901234567890},"id":12345678901234567891,"timestamp":1,"value":1}', ("12345678901234567891", 1, 1.0)),
    ('{"a":"\\\\\\" ,12345678901234567890, ","value":1.12345678901234567890,"timestamp":1,"id":12345678901234567891}', ("12345678901234567891", 1, 1.1234567890123457)),
    ('{"id":12345678901234567891.0,"timestamp":1,"value":1}', None),
    ('{"id": -1234567890123456789012345678901234567890123 ,"timestamp":1,"value":1}', ("-1234567890123456789012345678901234567890123", 1, 1.0)),
    ('{"id":98765432109876543210.5,"timestamp":1,"value":1}', None),
    ('{"id":1e30,"timestamp":1,"value":1}', None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("with_copies", [False, True])
def test_reading_payloads(spark, with_copies):
    rows = [(i, T, p) for i, (p, _) in enumerate(READING_CASES)]
    if with_copies:
        rows = rows + rows[:5]
    log = log_frame(spark, rows)
    valid = {r["seq"]: (r["id"], r["timestamp"], r["value"])
             for r in decode.valid_readings(log).collect()}
    rejects = {r["seq"]: r for r in decode.reading_rejects(log).collect()}
    for i, (payload, expected) in enumerate(READING_CASES):
        if expected is None:
            assert i not in valid, payload
            assert rejects[i]["reason"] and rejects[i]["payload"] == payload
        else:
            assert valid[i] == expected, payload
            assert i not in rejects
    assert len(valid) + len(rejects) == len(READING_CASES)


# Made-up configuration payloads for the test, several deliberately malformed.
SENSOR_CASES = [
    ('{"id":"s1","name":"Küche","enabled":true,"unit":"C"}', ("s1", "Küche", True, "C")),
    ('{"id":"s1","name":"K\\u00fcche  ","enabled":false,"unit":null}', ("s1", "Küche  ", False, None)),
    ('{"unit":"%RH","enabled":true,"name":null,"id":42,"by":"ops"}', ("42", None, True, "%RH")),
    ('{"id":"s1","name":"x","enabled":true}', None),
    ('{"id":"s1","name":"x","unit":"C"}', None),
    ('{"id":"s1","name":"x","enabled":"true","unit":"C"}', None),
    ('{"id":"s1","name":"x","enabled":1,"unit":"C"}', None),
    ('{"id":null,"name":"x","enabled":true,"unit":"C"}', None),
    ('{"id":"s1","name":5,"enabled":true,"unit":"C"}', None),
    ("{'id':'s1','name':'x','enabled':true,'unit':'C'}", None),
    ('{"id":"s1","name":"x",', None),
]


def test_sensor_payloads(spark):
    log = log_frame(spark, [(i, T, p) for i, (p, _) in enumerate(SENSOR_CASES)])
    valid = {r["seq"]: (r["id"], r["name"], r["enabled"], r["unit"])
             for r in decode.valid_sensors(log).collect()}
    for i, (payload, expected) in enumerate(SENSOR_CASES):
        assert valid.get(i) == expected, payload


def test_decode_matches_python_json_on_odd_tables(spark, data_dir):
    import pyarrow.parquet as pq

    import model
    from halfstep.sources import logs
    path = f"{data_dir}/odd/reading_messages.parquet"
    got = {r["seq"]: (r["id"], r["timestamp"], r["value"])
           for r in decode.valid_readings(logs.read_log(spark, path)).collect()}
    expected = {}
    for r in pq.read_table(path).to_pylist():
        d = model.decode_reading(r["payload"])
        if d is not None:
            expected[r["seq"]] = d
    assert got == expected


def test_spread_only_when_fewer_splits_than_cores(spark):
    from halfstep import session
    from halfstep.sources import logs
    cores = session.parallelism(spark)
    one = log_frame(spark, [(i, T, "{}") for i in range(50)]).coalesce(1)
    assert logs.spread(one).rdd.getNumPartitions() == cores
    many = one.repartition(cores + 3)
    assert logs.spread(many).rdd.getNumPartitions() == cores + 3
    assert sorted(r["seq"] for r in logs.spread(one).collect()) == list(range(50))
