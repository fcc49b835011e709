"""Jobs built on the as-of configuration and the running average.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
They share one plan: stage (decode once) -> label events with the
configuration in force -> optionally fold the running average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstep import schemas, session
from halfstep.functions import json_codec
from halfstep.operators import asof, decode, snapshots
from halfstep.operators import events as ev_ops
from halfstep.plans import averaging_job as job
from halfstep.plans import message_reports as msg
from halfstep.sources import logs


def _in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = job.stage_tables(spark, tables_dir)
    return job.label(spark, staged).readings()


def filter_enabled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose sensor was known and enabled when they arrived, unchanged."""
    r = _in_force(spark, tables_dir)
    return r.filter(asof.accepted(r)).select("seq", "id", "timestamp", "value")


def enrich_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of known sensors with the unit and name in force at arrival."""
    return (_in_force(spark, tables_dir).filter("has_config")
            .select("seq", "id", "timestamp", "value",
                    F.col("cfg_unit").alias("unit"), F.col("cfg_name").alias("name")))


def reading_disposition_frame(spark: SparkSession, staged: DataFrame) -> DataFrame:
    """Every distinct reading message as rejected, unknown, disabled or accepted."""
    labelled = job.label(spark, staged).readings()
    disposition = (F.when(~F.col("has_config"), F.lit("unknown"))
                   .when(~F.coalesce(F.col("cfg_enabled"), F.lit(False)), F.lit("disabled"))
                   .otherwise(F.lit("accepted")))
    valid = labelled.select("seq", "id", disposition.alias("disposition"))
    rejected = (decode.staged_rejects(staged).filter(F.col("log") == "readings")
                .select("seq", F.lit(None).cast("string").alias("id"),
                        F.lit("rejected").alias("disposition")))
    return valid.unionByName(rejected)


def reading_disposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reading_disposition_frame(spark, job.stage_tables(spark, tables_dir))


def disposition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id: valid readings accepted, dropped as unknown and dropped as disabled."""
    d = reading_disposition(spark, tables_dir).filter(F.col("id").isNotNull())
    def n(kind: str) -> F.Column:
        return F.sum((F.col("disposition") == kind).cast("bigint")).alias(kind)
    return (d.groupBy("id").agg(n("accepted"), n("unknown"), n("disabled"),
                                F.count(F.lit(1)).alias("total")))


def latest_join_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings where the as-of rule and a join with the latest configuration disagree."""
    r = _in_force(spark, tables_dir)
    latest = msg.latest_sensors(spark, tables_dir).select(
        "id", F.col("enabled").alias("l_enabled"), F.col("unit").alias("l_unit"),
        F.col("name").alias("l_name"), F.lit(True).alias("l_has"))
    j = r.join(latest, "id", "left")
    asof_ok = asof.accepted(j)
    latest_ok = F.coalesce(F.col("l_has") & F.col("l_enabled"), F.lit(False))
    labels_differ = (~F.col("cfg_unit").eqNullSafe(F.col("l_unit"))
                     | ~F.col("cfg_name").eqNullSafe(F.col("l_name")))
    return (j.filter((asof_ok != latest_ok) | (asof_ok & latest_ok & labels_differ))
            .select("seq", "id", asof_ok.alias("asof_accepted"),
                    latest_ok.alias("latest_accepted")))


def _lag_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _in_force(spark, tables_dir)
    lag = F.floor(F.unix_micros("received_at") / F.lit(1000)).cast("bigint") - F.col("timestamp")
    return r.filter(asof.accepted(r)).select("id", lag.alias("lag_ms"))


def arrival_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id: count, min, max and exact mean of arrival lag over accepted readings."""
    return _lag_rows(spark, tables_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("lag_ms").alias("min_lag_ms"), F.max("lag_ms").alias("max_lag_ms"),
        (F.sum(F.col("lag_ms").cast("decimal(38,0)")).cast("double") / F.count(F.lit(1)))
        .alias("mean_lag_ms"))


def lag_quantiles(spark: SparkSession, tables_dir: str, *, accuracy: int = 100_000) -> DataFrame:
    """Per id: approximate median and 99th percentile of arrival lag.

    ``percentile_approx`` keeps a bounded sketch per id and returns observed
    values whose rank error is at most n / accuracy.
    """
    return _lag_rows(spark, tables_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("lag_ms", [0.5, 0.99], accuracy).alias("q")).select(
        "id", "readings", F.col("q")[0].alias("p50_lag_ms"), F.col("q")[1].alias("p99_lag_ms"))


def _averaged(spark: SparkSession, tables_dir: str, key_cols=("id",)) -> DataFrame:
    staged = job.stage_tables(spark, tables_dir)
    return job.averages(spark, job.label(spark, staged), key_cols=key_cols)


def labelled_averages_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled running averages of a tables folder, computed without writing."""
    return job.output_rows(_averaged(spark, tables_dir))


def running_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted reading, its sensor's running average after it."""
    return (_averaged(spark, tables_dir).filter(F.col("kind") == schemas.KIND_READING)
            .select("seq", "id", F.col("avg").alias("value")))


def daily_sensor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id and UTC day of arrival: readings accepted and dropped, and the day's running average.

    ``low``, ``high`` and ``close`` are the smallest, greatest and last average
    of the day, ``unit`` and ``name`` the labels of the last accepted reading.
    """
    staged = job.stage_tables(spark, tables_dir)
    day = F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int")
    landed = (decode.staged_valid_readings(staged).select("seq", "id", day.alias("day")).distinct()
              .groupBy("id", "day").agg(F.count("*").alias("n")))
    folded = job.averages(spark, job.label(spark, staged), extra_cols=[day.alias("day")]).where(F.col("kind") == schemas.KIND_READING)
    counted = folded.groupBy("id", "day").agg(
        F.count("*").alias("accepted"), F.min("avg").alias("low"), F.max("avg").alias("high"),
        F.max_by(F.struct(F.col("avg").alias("close"), F.col("cfg_unit").alias("unit"), F.col("cfg_name").alias("name")), "seq").alias("last"))
    accepted = F.coalesce("accepted", F.lit(0))
    return landed.join(counted, ["id", "day"], "left").select(
        "id", F.date_from_unix_date("day").alias("day"), accepted.alias("accepted"), (F.col("n") - accepted).alias("dropped"), "low", "high", "last.*")


def average_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id with an accepted reading: final average, its seq and the number of readings."""
    return (running_average(spark, tables_dir).groupBy("id").agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("readings")))


def running_average_composite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running average keyed by (id, unit in force): units are never mixed."""
    return (_averaged(spark, tables_dir, key_cols=("id", "unit"))
            .filter(F.col("kind") == schemas.KIND_READING)
            .select("seq", "id", "unit", F.col("avg").alias("value")))


def encode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job's results as JSON messages carrying every field, nulls included."""
    return labelled_averages_frame(spark, tables_dir).select(
        "seq", json_codec.to_json_keep_nulls("id", "timestamp", "value", "unit", "name")
        .alias("payload"))


def mixed_unit_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose running average mixed readings labelled with different units.

    Aggregates per (id, unit) first -- a handful of rows per id -- so the
    per-id step never sees the readings themselves.
    """
    out = labelled_averages_frame(spark, tables_dir)
    per_unit = out.groupBy("id", "unit").agg(F.min("seq").alias("first_seq"),
                                             F.count(F.lit(1)).alias("n"))
    per_id = per_unit.groupBy("id").agg(
        F.count(F.lit(1)).alias("units"), F.sum("n").alias("rows"),
        F.min("first_seq").alias("start"),
        F.sort_array(F.collect_list("first_seq")).alias("starts"))
    return (per_id.filter(F.col("units") > 1)
            .select("id", F.col("units").cast("bigint"), F.col("rows").cast("bigint"),
                    F.col("starts")[1].alias("first_mixed_seq")))


def sensors_as_of(spark: SparkSession, tables_dir: str, position: int | None = None) -> DataFrame:
    """The configuration in force at ``position`` (default: the latest complete snapshot mark)."""
    if position is None:
        position = snapshots.latest_complete(spark, tables_dir)["source_mark"]
    return asof.configuration_as_of(msg.valid_sensors(spark, tables_dir, upto=position), position)


def sensor_config_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each configuration's validity interval [seq_from, seq_to) within its id."""
    h = asof.configuration_history(spark, msg.valid_sensors(spark, tables_dir))
    nxt = h.filter(F.col("prev").isNotNull()).select(
        "id", F.col("prev.seq").alias("seq"), F.col("seq").alias("seq_to"))
    return (h.join(nxt, ["id", "seq"], "left")
            .select("id", F.col("seq").alias("seq_from"), "seq_to", "name", "enabled", "unit"))


def config_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id: messages, and consecutive pairs that toggled, renamed or changed unit."""
    h = asof.configuration_history(spark, msg.valid_sensors(spark, tables_dir))
    def changed(field: str) -> F.Column:
        return F.sum((F.col("prev").isNotNull()
                      & ~F.col(field).eqNullSafe(F.col(f"prev.{field}"))).cast("bigint"))
    return h.groupBy("id").agg(F.count(F.lit(1)).alias("messages"),
                               changed("enabled").alias("toggles"),
                               changed("name").alias("renames"),
                               changed("unit").alias("unit_changes"))


def labelled_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job on a tables folder: quarantine and output are written
    below the checkpoint root; returns the output rows read back."""
    base = session.scratch_path(spark, "labelled_averages")
    return job.run(spark, logs.table_path(tables_dir, schemas.READING_LOG),
                   logs.table_path(tables_dir, schemas.SENSOR_LOG),
                   f"{base}/output", f"{base}/rejects")


def arrival_order_frame(spark: SparkSession, staged: DataFrame, *,
                        chunk_rows: int | None = None) -> DataFrame:
    """Labelled averages with messages applied in physical arrival order.

    Every landed row is a delivery of its own and is applied, copies of one
    message included: deliveries follow each other by receive time, ties by
    ``seq``. A global sort (range partitioned, so it spreads like any other
    sort) numbers them once, and the numbered table is saved, since the as-of
    rule and the fold read it several times. Output rows keep their own ``seq``.
    """
    merged = ev_ops.merge(decode.staged_valid_readings(staged), decode.staged_valid_sensors(staged))
    arrival = session.materialize(merged.orderBy("received_at", "seq")
                                  .withColumn("arrival", F.monotonically_increasing_id()), spark, "deliveries")
    ev = arrival.select(F.col("arrival").alias("seq"), *[c for c in ev_ops.EVENT_COLUMNS if c != "seq"],
                        F.col("seq").alias("message_seq"))
    folded = job.averages(spark, job.label_events(spark, ev, chunk_rows=chunk_rows),
                          extra_cols=["message_seq"])
    return (folded.filter(F.col("kind") == schemas.KIND_READING)
            .select(F.col("message_seq").alias("seq"), "id", "timestamp",
                    F.col("avg").alias("value"), F.col("cfg_unit").alias("unit"),
                    F.col("cfg_name").alias("name")))


def arrival_order_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job with both logs applied in physical arrival (receive-time) order."""
    return arrival_order_frame(spark, job.stage_tables(spark, tables_dir))


def hot_key_fold_report(spark: SparkSession, tables_dir: str, chunk_rows: int | None = None) -> DataFrame:
    """Per hot sensor: its chunks, their rows, and the rows that the exact fold had to compute twice.

    A sensor is hot if it has more than ``chunk_rows`` events (by default what one
    core can expect); others aren't split and have no row. The largest chunk near
    ``rows / chunks`` and few recomputed rows show that skew is handled.
    """
    chunks = job.folded(spark, job.label(spark, job.stage_tables(spark, tables_dir), chunk_rows=chunk_rows)).chunks
    if chunks is None:
        return spark.createDataFrame([], "id string, chunks long, rows long, largest_chunk long, recomputed long")
    return chunks.groupBy("id").agg(F.count("*").alias("chunks"), F.sum("rows").alias("rows"), F.max("rows").alias("largest_chunk"),
                                    F.sum("recomputed").alias("recomputed"))
