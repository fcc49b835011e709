"""A plain sequential model of the job, used as the brute-force check.

It decodes payloads with Python's json module under the strict rules and
replays all messages one at a time in seq order, exactly as a single-threaded
consumer would.
"""

from __future__ import annotations

import json
import math

_INT64 = (-(2 ** 63), 2 ** 63 - 1)


def _no_constants(name):
    raise ValueError(f"non-standard constant {name}")


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def strict_object(payload):
    if payload is None:
        return None
    try:
        obj = json.loads(payload, parse_constant=_no_constants, object_pairs_hook=_pairs)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def _id(v):
    if isinstance(v, str):
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return str(v)
    return None


def decode_reading(payload):
    o = strict_object(payload)
    if o is None or not {"id", "timestamp", "value"} <= o.keys():
        return None
    i, ts, v = _id(o["id"]), o["timestamp"], o["value"]
    if i is None:
        return None
    if not (isinstance(ts, int) and not isinstance(ts, bool) and _INT64[0] <= ts <= _INT64[1]):
        return None
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return i, ts, float(v)


def decode_sensor(payload):
    o = strict_object(payload)
    if o is None or not {"id", "name", "enabled", "unit"} <= o.keys():
        return None
    i = _id(o["id"])
    if i is None or not isinstance(o["enabled"], bool):
        return None
    if not all(o[k] is None or isinstance(o[k], str) for k in ("name", "unit")):
        return None
    return i, o["name"], o["enabled"], o["unit"]


def distinct(rows):
    """rows: iterable of (seq, received_at, payload); one per seq."""
    seen = {}
    for r in rows:
        seen.setdefault(r[0], r)
    return seen


def replay(readings, sensors, *, seed_sensors=None, seed_averages=None, after=None,
           key=lambda rid, cfg: rid):
    """Labelled averages. readings/sensors: {seq: (seq, received_at, payload)}."""
    events = []
    for seq, (_, rat, p) in readings.items():
        d = decode_reading(p)
        if d is not None and (after is None or seq > after):
            events.append((seq, "r", d, rat))
    for seq, (_, rat, p) in sensors.items():
        d = decode_sensor(p)
        if d is not None and (after is None or seq > after):
            events.append((seq, "s", d, rat))
    events.sort(key=lambda e: e[0])
    cfg = dict(seed_sensors or {})
    avg = dict(seed_averages or {})
    out = []
    for seq, kind, d, _ in events:
        if kind == "s":
            cfg[d[0]] = (d[1], d[2], d[3])
            continue
        rid, ts, x = d
        c = cfg.get(rid)
        if c is None or not c[1]:
            continue
        k = key(rid, c)
        prev = avg.get(k)
        s = x if prev is None else (x + prev) / 2
        avg[k] = s
        out.append((seq, rid, ts, s, c[2], c[0]))
    return out, cfg, avg


def same_float(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) and math.isnan(b):
        return True
    return a == b
