"""Made-up log messages for the tests."""

from __future__ import annotations

import datetime as dt
import json

from halfstep import schemas

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def reading(seq, sid, ts, value):
    return (seq, T0 + dt.timedelta(seconds=seq), json.dumps({"id": sid, "timestamp": ts, "value": value}))


def sensor(seq, sid, name, enabled, unit):
    return (seq, T0 + dt.timedelta(seconds=seq),
            json.dumps({"id": sid, "name": name, "enabled": enabled, "unit": unit}))


def log_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.LOG_SCHEMA)
