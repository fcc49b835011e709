"""Reports for those who look after the sensors: silence, outlying readings, mistyped ids."""

from __future__ import annotations

import datetime as dt
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstep import session
from halfstep.operators import asof, decode, hotkeys, order_statistics
from halfstep.plans import averaging_job as job
from halfstep.sources import logs


def _with_next(moments: DataFrame, hot: hotkeys.HotKeys) -> DataFrame:
    """Adds ``next``, the (received_at, kind) of the id's following moment.

    The last moment of a hot id's chunk takes it from a small table of the chunks' first moments.
    """
    moment = F.struct("received_at", "kind")
    following = F.lead(moment).over(Window.partitionBy("id", "chunk").orderBy("seq"))
    if not hot.any:
        return moments.withColumn("next", following)
    first = moments.join(F.broadcast(hot.table.select("id")), "id").groupBy("id", "chunk").agg(F.min_by(moment, "seq").alias("first"))
    later = Window.partitionBy("id").orderBy("chunk").rowsBetween(1, Window.unboundedFollowing)
    beyond = (hotkeys.all_chunks(hot).join(first, ["id", "chunk"], "left")
              .select("id", "chunk", F.first("first", ignorenulls=True).over(later).alias("beyond")))
    return moments.join(F.broadcast(beyond), ["id", "chunk"], "left").withColumn("next", F.coalesce(following, "beyond"))


def silent_periods(spark: SparkSession, tables_dir: str, limit: dt.timedelta = dt.timedelta(hours=24), *, chunk_rows: int | None = None) -> DataFrame:
    """Periods longer than ``limit`` in which an enabled sensor sent nothing.

    A period starts with an accepted reading, or when the sensor is switched on.
    It lasts until the next reading ('reading'), until the sensor is switched off
    ('disabled') or up to the newest message of either log ('open').
    """
    staged = job.stage_tables(spark, tables_dir)
    labelled = job.label(spark, staged, chunk_rows=chunk_rows)
    readings = labelled.readings()
    readings = readings.where(asof.accepted(readings)).select("id", "chunk", "seq", "received_at", F.lit("reading").alias("kind"))
    sensors = decode.staged_valid_sensors(staged).dropDuplicates(["seq"])
    switched = (asof.configuration_history(spark, sensors, chunk_rows=chunk_rows)
                .where(F.col("enabled") != F.coalesce("prev.enabled", F.lit(False)))
                .select("seq", F.when(F.col("enabled"), "enabled").otherwise("disabled").alias("kind"))
                .join(sensors.select("seq", "id", "received_at"), "seq"))
    moments = readings.unionByName(hotkeys.with_chunks(switched, labelled.hot).select(readings.columns))
    if labelled.hot.any:
        moments = session.materialize(moments, spark, "moments")
    newest = staged.agg(F.max("received_at")).first()[0]
    end = F.coalesce("next.received_at", F.lit(newest))
    return (_with_next(moments, labelled.hot).where((F.col("kind") != "disabled") & (end - F.col("received_at") > F.lit(limit)))
            .select("id", F.col("seq").alias("start_seq"), F.col("received_at").alias("start_at"), end.alias("end_at"),
                    F.coalesce("next.kind", F.lit("open")).alias("ended_by")))


def spike_readings(spark: SparkSession, tables_dir: str, times: float = 20.0) -> DataFrame:
    """Accepted readings that lie more than ``times`` the usual spread from their sensor's usual value.

    ``usual`` is the middle value of all accepted readings of the sensor, ``spread``
    the middle distance from it; both are exact. A sensor without spread has no spikes.
    """
    readings = job.label(spark, job.stage_tables(spark, tables_dir)).readings()
    readings = session.materialize(readings.where(asof.accepted(readings)).select("seq", "id", "value"), spark, "accepted")
    values = order_statistics.with_middle(spark, readings.groupBy("id", "value").agg(F.count("*").alias("n")), "value", "usual")
    # Infinity less infinity is not a number.
    distance = F.when(F.col("value") == F.col("usual"), 0.0).otherwise(F.abs(F.col("value") - F.col("usual")))
    values = order_statistics.with_middle(spark, values.withColumn("distance", distance), "distance", "spread")
    spikes = values.where((F.col("spread") > 0) & (F.col("distance") > times * F.col("spread"))).select("id", "value", "usual", "spread")
    return readings.join(spikes, ["id", "value"]).select("seq", "id", "value", "usual", "spread")


def near_miss_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids without configuration that equal a configured one but for outer spaces or the case of A to Z.

    Their readings are dropped, and if the retired list has them, nothing is retired.
    """
    staged = job.stage_tables(spark, tables_dir)
    configured = decode.staged_valid_sensors(staged).select("id").distinct()
    sent = decode.staged_valid_readings(staged).dropDuplicates(["seq"]).groupBy("id").agg(F.count("*").alias("readings"))
    retired = logs.read_retired(spark, tables_dir).select("id").where("id is not null").distinct().withColumn("retired", F.lit(True))
    stray = sent.join(retired, "id", "full_outer").join(configured, "id", "left_anti")
    plain = F.translate(F.trim("id"), ascii_uppercase, ascii_lowercase).alias("plain")
    return (stray.select("*", plain).join(configured.select(F.col("id").alias("configured_id"), plain), "plain")
            .select("id", "configured_id", F.coalesce("readings", F.lit(0)).alias("readings"), F.coalesce("retired", F.lit(False)).alias("retired")))
