"""Jobs over the raw and decoded message logs: decoding, quality and activity reports.

Each public function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
the Parquet tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstep import schemas, session
from halfstep.functions import json_codec
from halfstep.operators import asof, decode, events
from halfstep.sources import logs


def _logs(spark: SparkSession, tables_dir: str, **span) -> tuple[DataFrame, DataFrame]:
    return (logs.spread(logs.read_log(spark, logs.table_path(tables_dir, schemas.READING_LOG), **span)),
            logs.read_log(spark, logs.table_path(tables_dir, schemas.SENSOR_LOG), **span))


def valid_readings(spark: SparkSession, tables_dir: str, **span) -> DataFrame:
    """Distinct valid readings with their receive time; ``span`` is ``after`` or ``upto`` a seq."""
    return decode.valid_readings(_logs(spark, tables_dir, **span)[0])


def valid_sensors(spark: SparkSession, tables_dir: str, **span) -> DataFrame:
    """Distinct valid configuration messages with their receive time; ``span`` as for readings."""
    return decode.valid_sensors(_logs(spark, tables_dir, **span)[1])


def source_readings(spark: SparkSession, tables_dir: str, stream: bool = False) -> DataFrame:
    """The reading log with a fixed schema, one row per distinct message; ``stream`` reads it as one."""
    return logs.source_readings(spark, tables_dir, stream=stream)


def source_sensors(spark: SparkSession, tables_dir: str, stream: bool = False) -> DataFrame:
    """The configuration log with a fixed schema, one row per distinct message; ``stream`` reads it as one."""
    return logs.source_sensors(spark, tables_dir, stream=stream)


def _decoded(spark: SparkSession, classified: DataFrame, columns: list[str], rejects_path: str | None) -> DataFrame:
    """The valid messages of a classified log; rejected ones are written as (seq, payload, reason)."""
    saved = session.materialize(classified, spark, "classified")
    rejected = saved.where("reason is not null").select("seq", "payload", "reason").dropDuplicates(["seq"])
    rejected.write.mode("errorifexists").parquet(rejects_path or session.scratch_path(spark, "rejects"))
    return saved.where("reason is null").select(*columns).dropDuplicates(["seq"])


def decode_readings(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Strictly valid reading messages: seq, id, timestamp, value.

    All others are written to ``rejects_path`` (default: below the checkpoint root).
    """
    return _decoded(spark, decode.classify_readings(_logs(spark, tables_dir)[0]), ["seq", "id", "timestamp", "value"], rejects_path)


def decode_sensors(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Strictly valid configuration messages: seq, id, name, enabled, unit; rejects as in decode_readings."""
    return _decoded(spark, decode.classify_sensors(_logs(spark, tables_dir)[1]), ["seq", "id", "name", "enabled", "unit"], rejects_path)


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message either decoder rejects, with its payload and a reason, written as a table and read back."""
    r, s = _logs(spark, tables_dir)
    return session.materialize(decode.quarantine(r, s), spark, "quarantine")


def decode_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log: landed rows, distinct messages, valid, rejected and redelivered messages."""
    r, s = _logs(spark, tables_dir)
    classified = (decode.classify_readings(r).select(F.lit("readings").alias("log"), "seq", "reason")
                  .unionByName(decode.classify_sensors(s)
                               .select(F.lit("sensors").alias("log"), "seq", "reason")))
    per_message = classified.groupBy("log", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("reason").isNull().cast("int")).alias("valid"))
    return per_message.groupBy("log").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("valid").cast("bigint").alias("valid"),
        F.sum(1 - F.col("valid")).cast("bigint").alias("rejected"),
        F.sum((F.col("copies") > 1).cast("int")).cast("bigint").alias("redelivered"))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that landed more than once under the same seq, in either log."""
    r, s = _logs(spark, tables_dir)
    def per(log: DataFrame, name: str) -> DataFrame:
        return (logs.copies_per_seq(log).filter(F.col("copies") > 1)
                .select(F.lit(name).alias("log"), "seq", "copies", "received_at"))
    return per(r, "readings").unionByName(per(s, "sensors"))


def resend_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings a device sent more than once: same id, timestamp and value under several seq."""
    return (valid_readings(spark, tables_dir)
            .groupBy("id", "timestamp", "value").agg(
                F.count(F.lit(1)).alias("copies"),
                F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .filter(F.col("copies") >= 2))


def sensor_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id: number of valid readings and the seq and receive time of the first and last."""
    return (valid_readings(spark, tables_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.min_by("received_at", "seq").alias("first_received"),
        F.max_by("received_at", "seq").alias("last_received")))


def hot_sensors(spark: SparkSession, tables_dir: str, *, min_share: float = 0.01) -> DataFrame:
    """Ids carrying at least ``min_share`` of valid readings, with counts and shares.

    Counts are exact: a partial aggregation per map task makes a hot id cost
    one row per task before the shuffle, so no sketch is needed.
    """
    readings = valid_readings(spark, tables_dir)
    # One decode: the per-id counts (one row per id) are kept and summed.
    counts = session.materialize(
        readings.groupBy("id").agg(F.count(F.lit(1)).alias("approx_count")), spark, "id_counts")
    total = counts.agg(F.sum("approx_count")).first()[0] or 0
    if total == 0:
        return counts.limit(0).withColumn("share", F.lit(0.0))
    return (counts.filter(F.col("approx_count") >= F.lit(min_share * total))
            .withColumn("share", F.col("approx_count") / F.lit(float(total))))


def utc_day(ts: F.Column) -> F.Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def distinct_sensors_per_day(spark: SparkSession, tables_dir: str, *, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct ids with a valid reading per UTC day of arrival (HyperLogLog++)."""
    return (valid_readings(spark, tables_dir)
            .groupBy(utc_day(F.col("received_at")).alias("day"))
            .agg(F.approx_count_distinct("id", rsd).alias("approx_ids")))


def merge_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings and configuration messages as one seq-ordered event table."""
    r, s = _logs(spark, tables_dir)
    return events.merge_streams_output(decode.valid_readings(r), decode.valid_sensors(s))


def stamp_ingestion_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages of both logs with a wall-clock ingestion stamp, for monitoring only."""
    return merge_streams(spark, tables_dir).select(
        "seq", "kind", "id", F.current_timestamp().alias("ingest_ts"))


def latest_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last valid configuration per id, as a whole record, with its message count."""
    return asof.latest_configuration(valid_sensors(spark, tables_dir))


def encode_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest configuration of every sensor as replayable JSON messages."""
    return latest_sensors(spark, tables_dir).select(
        "id", json_codec.to_json_keep_nulls("id", "name", "enabled", "unit").alias("payload"))


def filter_enabled_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of sensors enabled in their latest configuration (arrival order ignored).

    A hash join on id: a hot id's partition is split by AQE's skew-join handling.
    """
    latest = latest_sensors(spark, tables_dir).filter(F.col("enabled")).select("id")
    return (valid_readings(spark, tables_dir).join(latest, "id", "left_semi")
            .select("seq", "id", "timestamp", "value"))


def enrich_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings labelled with their sensor's latest unit and name (arrival order ignored)."""
    latest = latest_sensors(spark, tables_dir).select("id", "unit", "name")
    return (valid_readings(spark, tables_dir).join(latest, "id", "inner")
            .select("seq", "id", "timestamp", "value", "unit", "name"))
