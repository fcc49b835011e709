"""Encoded messages decode back to exactly the rows they came from."""

import datetime as dt
import json

from helpers import log_frame
from halfstep.operators import decode
from halfstep.plans import message_reports as msg
from halfstep.plans import sensor_reports as rep


def test_sensor_export_round_trip(spark, data_dir):
    folder = f"{data_dir}/odd"
    exported = msg.encode_sensors(spark, folder)
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # The exported payloads are re-landed as a made-up configuration log.
    rows = [(i, t, r["payload"]) for i, r in enumerate(exported.collect())]
    back = decode.valid_sensors(log_frame(spark, rows))
    assert back.count() == len(rows)
    got = sorted((r["id"], r["name"], r["enabled"], r["unit"]) for r in back.collect())
    latest = sorted((r["id"], r["name"], r["enabled"], r["unit"])
                    for r in msg.latest_sensors(spark, folder).collect())
    assert got == latest


def test_result_messages_carry_every_field(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = {r["seq"]: r for r in rep.labelled_averages_frame(spark, folder).collect()}
    encoded = rep.encode_readings(spark, folder).collect()
    assert len(encoded) == len(rows)
    for e in encoded:
        obj = json.loads(e["payload"])
        assert set(obj) == {"id", "timestamp", "value", "unit", "name"}
        r = rows[e["seq"]]
        assert (obj["id"], obj["timestamp"], obj["value"], obj["unit"], obj["name"]) == (
            r["id"], r["timestamp"], r["value"], r["unit"], r["name"])
        assert isinstance(obj["timestamp"], int)
