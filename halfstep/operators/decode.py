"""Decode message logs into typed records and a quarantine of rejects.

Every landed row is classified once: a valid message becomes a typed record,
anything else keeps its ``seq``, original payload and a reason. Valid plus
rejected messages make up all distinct messages of a log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstep.functions import json_codec


def classify_readings(log: DataFrame) -> DataFrame:
    """Every row of a reading log with typed fields and a reject reason (NULL if valid)."""
    return json_codec.classify_readings(log.select("seq", "received_at", "payload"))


def classify_sensors(log: DataFrame) -> DataFrame:
    """Every row of a configuration log with typed fields and a reject reason."""
    return json_codec.classify_sensors(log.select("seq", "received_at", "payload"))


def valid_readings(log: DataFrame, *, distinct: bool = True) -> DataFrame:
    """Valid reading messages: seq, received_at, id, timestamp, value."""
    out = json_codec.rows_where(classify_readings(log), F.col("reason").isNull(),
                                ["seq", "received_at", "id", "timestamp", "value"])
    return out.dropDuplicates(["seq"]) if distinct else out


def valid_sensors(log: DataFrame, *, distinct: bool = True) -> DataFrame:
    """Valid configuration messages: seq, received_at, id, name, enabled, unit."""
    out = json_codec.rows_where(classify_sensors(log), F.col("reason").isNull(),
                                ["seq", "received_at", "id", "name", "enabled", "unit"])
    return out.dropDuplicates(["seq"]) if distinct else out


def _rejects(classified: DataFrame, log_name: str) -> DataFrame:
    return (json_codec.rows_where(classified, F.col("reason").isNotNull(),
                                  ["seq", "payload", "reason"])
            .select(F.lit(log_name).alias("log"), "seq", "payload", "reason")
            .dropDuplicates(["seq"]))


def reading_rejects(log: DataFrame) -> DataFrame:
    """Rejected reading messages, one row per distinct seq."""
    return _rejects(classify_readings(log), "readings")


def sensor_rejects(log: DataFrame) -> DataFrame:
    """Rejected configuration messages, one row per distinct seq."""
    return _rejects(classify_sensors(log), "sensors")


def quarantine(reading_log: DataFrame, sensor_log: DataFrame) -> DataFrame:
    """Side output of both decoders: log, seq, payload, reason."""
    return reading_rejects(reading_log).unionByName(sensor_rejects(sensor_log))


def decode_readings_output(log: DataFrame) -> DataFrame:
    """The decoded reading table as published: seq, id, timestamp, value."""
    return valid_readings(log).select("seq", "id", "timestamp", "value")


def decode_sensors_output(log: DataFrame) -> DataFrame:
    """The decoded configuration table as published: seq, id, name, enabled, unit."""
    return valid_sensors(log).select("seq", "id", "name", "enabled", "unit")


STAGED_COLUMNS = ["log", "seq", "received_at", "id", "timestamp", "value",
                  "name", "enabled", "unit", "reason", "payload"]


def classify_both(reading_log: DataFrame, sensor_log: DataFrame) -> DataFrame:
    """Both logs classified into one table (STAGED_COLUMNS), every landed row kept.

    The payload is kept for rejected rows only: valid bodies can carry kilobytes
    of firmware text nobody reads again.
    """
    def shape(classified: DataFrame, log_name: str, missing: dict) -> DataFrame:
        cols = []
        for c in STAGED_COLUMNS:
            if c == "log":
                cols.append(F.lit(log_name).alias("log"))
            elif c == "payload":
                cols.append(F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"))
            elif c in missing:
                cols.append(F.lit(None).cast(missing[c]).alias(c))
            else:
                cols.append(F.col(c))
        return classified.select(*cols)

    r = shape(classify_readings(reading_log), "readings",
              {"name": "string", "enabled": "boolean", "unit": "string"})
    s = shape(classify_sensors(sensor_log), "sensors",
              {"timestamp": "bigint", "value": "double"})
    return r.unionByName(s)


def staged_valid_readings(staged: DataFrame) -> DataFrame:
    """Valid readings of a staged table (copies kept)."""
    return (staged.filter((F.col("log") == "readings") & F.col("reason").isNull())
            .select("seq", "received_at", "id", "timestamp", "value"))


def staged_valid_sensors(staged: DataFrame) -> DataFrame:
    """Valid configuration messages of a staged table (copies kept)."""
    return (staged.filter((F.col("log") == "sensors") & F.col("reason").isNull())
            .select("seq", "received_at", "id", "name", "enabled", "unit"))


def staged_rejects(staged: DataFrame) -> DataFrame:
    """The quarantine from a staged table: log, seq, payload, reason; one row per seq."""
    return (staged.filter(F.col("reason").isNotNull())
            .select("log", "seq", "payload", "reason").dropDuplicates(["log", "seq"]))
