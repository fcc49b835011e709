"""The merged, seq-ordered event table that the as-of logic runs on.

Readings and configuration messages of one sensor interleave by ``seq``
(the logs never share a value). Saved state can be injected as seed events
placed at a snapshot's source mark, ahead of every later message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstep import schemas

# Ordering of events that share a seq: seeds before messages.
RANK_SEED_SENSOR = 0
RANK_SEED_AVERAGE = 1
RANK_MESSAGE = 2

EVENT_COLUMNS = ["seq", "rank", "kind", "id", "timestamp", "value",
                 "received_at", "name", "enabled", "unit"]


def _null(t: T.DataType):
    return F.lit(None).cast(t)


def reading_events(readings: DataFrame) -> DataFrame:
    """Valid readings as events."""
    return readings.select(
        "seq", F.lit(RANK_MESSAGE).alias("rank"), F.lit(schemas.KIND_READING).alias("kind"),
        "id", "timestamp", "value", "received_at",
        _null(T.StringType()).alias("name"), _null(T.BooleanType()).alias("enabled"),
        _null(T.StringType()).alias("unit"))


def sensor_events(sensors: DataFrame) -> DataFrame:
    """Valid configuration messages as events."""
    return sensors.select(
        "seq", F.lit(RANK_MESSAGE).alias("rank"), F.lit(schemas.KIND_SENSOR).alias("kind"),
        "id", _null(T.LongType()).alias("timestamp"), _null(T.DoubleType()).alias("value"),
        "received_at", "name", "enabled", "unit")


def seed_events(sensors: DataFrame | None, averages: DataFrame | None, mark: int) -> DataFrame | None:
    """Saved state as events at ``mark``: configuration (id, name, enabled, unit)
    and averages (id, value). Either side may be omitted."""
    parts = []
    if sensors is not None:
        parts.append(sensors.select(
            F.lit(mark).cast("bigint").alias("seq"), F.lit(RANK_SEED_SENSOR).alias("rank"),
            F.lit(schemas.KIND_SENSOR).alias("kind"), "id",
            _null(T.LongType()).alias("timestamp"), _null(T.DoubleType()).alias("value"),
            _null(T.TimestampType()).alias("received_at"), "name", "enabled", "unit"))
    if averages is not None:
        parts.append(averages.select(
            F.lit(mark).cast("bigint").alias("seq"), F.lit(RANK_SEED_AVERAGE).alias("rank"),
            F.lit(schemas.KIND_SEED_AVERAGE).alias("kind"), "id",
            _null(T.LongType()).alias("timestamp"), F.col("value").cast("double").alias("value"),
            _null(T.TimestampType()).alias("received_at"),
            _null(T.StringType()).alias("name"), _null(T.BooleanType()).alias("enabled"),
            _null(T.StringType()).alias("unit")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge(readings: DataFrame, sensors: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Union of reading, configuration and seed events (columns EVENT_COLUMNS)."""
    out = reading_events(readings).unionByName(sensor_events(sensors))
    if seeds is not None:
        out = out.unionByName(seeds)
    return out


def merge_streams_output(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """The published event table: one row per valid message of either log."""
    return merge(readings, sensors).select(
        "seq", "kind", "id", "timestamp", "value", "name", "enabled", "unit")
