"""Configuration in force: the as-of lookup of each reading's sensor configuration.

A reading's configuration in force is the valid configuration message of the
same id (exact text) with the greatest seq below the reading's. It is computed
as a running ``last(..., ignorenulls)`` over the seq-ordered event table,
partitioned by ``(id, chunk)``; the configuration carried into a chunk of a hot
id comes from a small per-chunk table. Duplicated messages (same seq) are
dropped in the same window pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstep import schemas
from halfstep.operators import hotkeys

_CFG_FIELDS = ["name", "enabled", "unit", "seq"]


def _config_struct() -> F.Column:
    return F.when(F.col("kind") == schemas.KIND_SENSOR,
                  F.struct(*[F.col(c) for c in _CFG_FIELDS]))


def carried_configuration(events: DataFrame, hot: hotkeys.HotKeys) -> DataFrame | None:
    """Per (hot id, chunk): the configuration in force when the chunk starts."""
    if not hot.any:
        return None
    last_per_chunk = (events.filter(F.col("kind") == schemas.KIND_SENSOR)
                      .join(F.broadcast(hot.table.select("id")), "id")
                      .groupBy("id", "chunk")
                      .agg(F.max_by(_config_struct(), F.col("seq")).alias("cfg")))
    w = (Window.partitionBy("id").orderBy("chunk")
         .rowsBetween(Window.unboundedPreceding, -1))
    return (hotkeys.all_chunks(hot).join(last_per_chunk, ["id", "chunk"], "left")
            .select("id", "chunk", F.last("cfg", ignorenulls=True).over(w).alias("carry_cfg")))


def label_events(spark: SparkSession, events: DataFrame, hot: hotkeys.HotKeys) -> DataFrame:
    """Every distinct event with the configuration in force at its position.

    ``events`` has EVENT_COLUMNS plus ``chunk`` and ``bound``. Adds ``cfg``
    (struct name, enabled, unit, seq; NULL when none is in force). The result
    is hash partitioned by (id, chunk) and sorted by (id, chunk, seq, rank),
    which later per-sensor scans reuse without another shuffle.
    """
    carry = carried_configuration(events, hot)
    if carry is not None:
        ev = events.join(F.broadcast(carry), ["id", "chunk"], "left")
    else:
        ev = events.withColumn("carry_cfg", F.lit(None).cast(
            "struct<name:string,enabled:boolean,unit:string,seq:bigint>"))
    ev = ev.repartition("id", "chunk").sortWithinPartitions("id", "chunk", "seq", "rank")
    order = Window.partitionBy("id", "chunk").orderBy("seq", "rank")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_seq = F.lag("seq").over(order)
    prev_rank = F.lag("rank").over(order)
    return (ev.select(
        "*",
        F.coalesce(F.last(_config_struct(), ignorenulls=True).over(running),
                   F.col("carry_cfg")).alias("cfg"),
        ((prev_seq == F.col("seq")) & (prev_rank == F.col("rank"))).alias("_dup"))
        .filter(~F.coalesce(F.col("_dup"), F.lit(False)))
        .drop("_dup", "carry_cfg"))


def readings_in_force(labelled: DataFrame) -> DataFrame:
    """Reading events with flat configuration columns.

    ``has_config`` tells whether a configuration was in force; ``cfg_enabled``,
    ``cfg_name``, ``cfg_unit``, ``cfg_seq`` describe it.
    """
    return (labelled.filter(F.col("kind") == schemas.KIND_READING)
            .select("seq", "id", "chunk", "bound", "timestamp", "value", "received_at",
                    F.col("cfg").isNotNull().alias("has_config"),
                    F.col("cfg.enabled").alias("cfg_enabled"),
                    F.col("cfg.name").alias("cfg_name"),
                    F.col("cfg.unit").alias("cfg_unit"),
                    F.col("cfg.seq").alias("cfg_seq")))


def accepted(df: DataFrame) -> F.Column:
    """A reading is accepted when a configuration is in force and enabled."""
    return F.col("has_config") & F.coalesce(F.col("cfg_enabled"), F.lit(False))


def latest_configuration(sensors: DataFrame) -> DataFrame:
    """The last valid configuration per id as a whole record, with its message count.

    ``sensors`` are distinct valid configuration messages. ``max_by`` is
    partially aggregated before the shuffle, so a hot id costs one row per
    map task.
    """
    return (sensors.groupBy("id").agg(
        F.max_by(F.struct("name", "enabled", "unit", "seq"), F.col("seq")).alias("c"),
        F.count(F.lit(1)).alias("messages"))
        .select("id", "c.name", "c.enabled", "c.unit", "c.seq", "messages"))


def configuration_as_of(sensors: DataFrame, position) -> DataFrame:
    """Per id, the configuration of the greatest seq at most ``position``."""
    return (sensors.filter(F.col("seq") <= F.lit(position))
            .groupBy("id").agg(F.max_by(F.struct("name", "enabled", "unit", "seq"),
                                        F.col("seq")).alias("c"))
            .select("id", "c.name", "c.enabled", "c.unit", "c.seq"))


def configuration_history(spark: SparkSession, sensors: DataFrame, *,
                          chunk_rows: int | None = None) -> DataFrame:
    """Each distinct valid configuration message with the previous one of its id.

    Adds ``prev`` (struct name, enabled, unit, seq; NULL for an id's first
    message). Hot ids are chunked as for readings; the first message of a
    chunk takes its predecessor from the small carried-configuration table.
    """
    ev = sensors.select("seq", F.lit(2).alias("rank"), F.lit(schemas.KIND_SENSOR).alias("kind"),
                        "id", F.lit(None).cast("double").alias("value"),
                        "name", "enabled", "unit")
    hot = hotkeys.plan(spark, ev, chunk_rows=chunk_rows)
    ev = hotkeys.with_chunks(ev, hot)
    carry = carried_configuration(ev, hot)
    if carry is not None:
        ev = ev.join(F.broadcast(carry), ["id", "chunk"], "left")
    else:
        ev = ev.withColumn("carry_cfg", F.lit(None).cast(
            "struct<name:string,enabled:boolean,unit:string,seq:bigint>"))
    order = Window.partitionBy("id", "chunk").orderBy("seq")
    return ev.select("seq", "id", "name", "enabled", "unit",
                     F.coalesce(F.lag(_config_struct()).over(order), F.col("carry_cfg"))
                     .alias("prev"))
