"""Streaming jobs run to completion over a tables folder, results read back.

Each function starts the streaming query with a fresh checkpoint below the
checkpoint root, processes everything available (``availableNow``), stops,
and returns the sink's content as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstep import schemas, session
from halfstep.operators import decode, snapshots
from halfstep.plans import snapshot_jobs
from halfstep.sources import logs
from halfstep.streaming import averaging_stream as avs
from halfstep.streaming import stamping, upserts


def _paths(tables_dir: str) -> tuple[str, str]:
    return (logs.table_path(tables_dir, schemas.READING_LOG),
            logs.table_path(tables_dir, schemas.SENSOR_LOG))


def labelled_averages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job as one streaming query; returns its sink's rows."""
    run = avs.new_run(spark, "labelled_averages_stream")
    avs.run_to_end(spark, *_paths(tables_dir), run)
    return spark.read.schema(avs.OUTPUT_DDL).parquet(run.output)


def reject_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming quarantine's content after both logs were read."""
    run = avs.new_run(spark, "reject_stream")
    session.use_rocksdb_state(spark)
    avs.quarantined(avs.staged_stream(spark, *_paths(tables_dir)), run).awaitTermination()
    return spark.read.parquet(run.rejects).select("log", "seq", "payload", "reason")


def sink_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output rows written as JSON messages to a folder, read back as (seq, payload)."""
    run = avs.new_run(spark, "sink_output")
    avs.run_to_end(spark, *_paths(tables_dir), run, encode=True)
    return spark.read.schema("seq bigint, payload string").json(run.output)


def _stopped_run(spark: SparkSession, tables_dir: str) -> avs.StreamRun:
    run = avs.new_run(spark, "stopped_run")
    avs.run_to_end(spark, *_paths(tables_dir), run)
    return run


def read_average_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-id averages read from the checkpoint of a stopped streaming run."""
    run = _stopped_run(spark, tables_dir)
    return (avs.read_state(spark, run.checkpoint, "average")
            .filter(F.col("value").isNotNull() | F.col("seq").isNotNull())
            .select("id", "value"))


def read_sensor_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-id configuration read from the checkpoint of a stopped streaming run."""
    run = _stopped_run(spark, tables_dir)
    return avs.read_state(spark, run.checkpoint, "sensor").select("id", "name", "enabled", "unit")


def stopped_state(spark: SparkSession, run: avs.StreamRun, batch: int | None = None) -> DataFrame:
    """The state of a run, read from its checkpoint, in the layout of snapshots.

    A run that hasn't stopped needs the ``batch`` after which to read it.
    """
    configuration = avs.read_state(spark, run.checkpoint, "sensor", batch).withColumnRenamed("seq", "last_seq")
    averages = avs.read_state(spark, run.checkpoint, "average", batch).where("seq is not null").select(
        "id", F.coalesce("value", F.lit(float("nan"))).alias("value"), F.col("seq").alias("last_seq"))
    return snapshots.combine(configuration, averages)


def snapshot_stopped_stream(spark: SparkSession, tables_dir: str, position: int | None = None) -> DataFrame:
    """Run the stream up to ``position``, stop it and save its own state as a new snapshot.

    By default the position is the mark of the latest complete snapshot. The
    logs are not read again for the snapshot. Returns the saved state.
    """
    if position is None:
        position = snapshots.latest_complete(spark, tables_dir)["source_mark"]
    run = avs.new_run(spark, "snapshot_stopped_stream")
    avs.run_to_end(spark, *_paths(tables_dir), run, upto=position)
    store = session.scratch_path(spark, "snapshots")
    row = snapshots.write(spark, store, stopped_state(spark, run), parent_id=None, source_mark=position)
    return snapshots.load(spark, store, row["snapshot_id"])[0]


def save_running(spark: SparkSession, run: avs.StreamRun, store: str) -> dict:
    """Save the state of a running stream as a snapshot; returns its manifest row.

    All state is read after one committed micro-batch. Micro-batches apply whole
    slices of rising ``seq``, so every message up to the greatest applied one is
    in, and nothing above it: that is the snapshot's mark.
    """
    batch = avs.last_batch(spark, run.checkpoint)
    state = session.materialize(stopped_state(spark, run, batch), spark, "running_state")
    applied = avs.read_state(spark, run.checkpoint, "position", batch).select("seq").union(state.select("sensor_seq"))
    return snapshots.write(spark, store, state, parent_id=None, source_mark=applied.agg(F.max("seq")).first()[0])


def _landing(spark: SparkSession) -> list[str]:
    base = session.scratch_path(spark, "landed")
    return [f"{base}/readings", f"{base}/sensors"]


def _land(spark: SparkSession, tables_dir: str, landed: list[str], readings: dict, sensors: dict) -> None:
    """Land the messages of the given spans of seq; folders that a stream watches get whole files only."""
    for source, folder, span in zip(_paths(tables_dir), landed, (readings, sensors)):
        logs.read_log(spark, source, **span).write.mode("append").parquet(folder)


def _middle(spark: SparkSession, tables_dir: str) -> int:
    return logs.read_log(spark, _paths(tables_dir)[0]).agg(F.percentile_approx("seq", 0.5)).first()[0] or 0


def live_handover(spark: SparkSession, tables_dir: str, position: int | None = None) -> DataFrame:
    """Replace a running stream without an outage; the rows of both jobs, ``successor`` telling them apart.

    The old job has read what landed up to ``position`` (by default the middle
    reading) when its state is saved. It runs on while the rest lands and the
    successor, seeded with that state, starts on the messages after its mark.
    What the old job writes beyond the mark is left out.
    """
    position = _middle(spark, tables_dir) if position is None else position
    landed, store = _landing(spark), session.scratch_path(spark, "snapshots")
    old, new = avs.new_run(spark, "old_job"), avs.new_run(spark, "successor")
    _land(spark, tables_dir, landed, {"upto": position}, {"upto": position})
    running = avs.start(spark, *landed, old, available_now=False, patience=0)
    try:
        for query in running[:3]:
            query.processAllAvailable()
        mark = save_running(spark, old, store)["source_mark"]
        _land(spark, tables_dir, landed, {"after": position}, {"after": position})
        state = snapshots.load(spark, store)[0]
        started = avs.start(spark, *landed, new, initial_state=state, after=mark)
    finally:
        for query in running:
            query.stop()
    for query in started:
        query.awaitTermination()
    rows = [spark.read.schema(avs.OUTPUT_DDL).parquet(run.output) for run in (old, new)]
    return rows[0].where(F.col("seq") <= mark).withColumn("successor", F.lit(False)).unionByName(rows[1].withColumn("successor", F.lit(True)))


def config_outage_stream(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Results while the configuration log is silent from the latest snapshot's mark on, for ``days`` after it was taken.

    Readings of that time meet the last known configuration. What was held back
    lands afterwards and applies to later readings only.
    """
    saved = snapshots.latest_complete(spark, tables_dir)
    silent_from, until = saved["source_mark"], F.lit(saved["created_at"]) + F.make_dt_interval(F.lit(days))
    received = [logs.read_log(spark, path).where(F.col("received_at") <= until).select("seq") for path in _paths(tables_dir)]
    silent_to = max(received[0].union(received[1]).agg(F.max("seq")).first()[0] or silent_from, silent_from)
    landed, run = _landing(spark), avs.new_run(spark, "config_outage")
    for readings, sensors in (({"upto": silent_to}, {"upto": silent_from}), ({"after": silent_to}, {"after": silent_from})):
        _land(spark, tables_dir, landed, readings, sensors)
        avs.run_to_end(spark, *landed, run)
    return spark.read.schema(avs.OUTPUT_DDL).parquet(run.output)


def migrate_state_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the saved averages from ids to (id, unit), save them so, and restart the stream on them.

    An average goes to the unit that its sensor was configured with; one without
    configuration is left out.
    """
    source = snapshots.latest_complete(spark, tables_dir)
    sensors = snapshots.saved_sensors(spark, tables_dir, source["snapshot_id"])
    averages = snapshots.saved_averages(spark, tables_dir, source["snapshot_id"]).join(sensors.select("id", "unit"), "id")
    store = session.scratch_path(spark, "snapshots")
    row = snapshots.write_tables(spark, store, sensors, averages, parent_id=source["snapshot_id"], source_mark=source["source_mark"], key_columns=["id", "unit"])
    sensors, averages, saved = snapshots.load_tables(spark, store, row["snapshot_id"], ["id", "unit"])
    state = sensors.select("id", F.lit(True).alias("has_sensor"), "name", "enabled", "unit", F.col("last_seq").alias("sensor_seq")).unionByName(
        averages.select("id", F.lit(True).alias("has_average"), F.col("value").alias("average"), F.col("last_seq").alias("average_seq"), F.col("unit").alias("average_unit")),
        allowMissingColumns=True).fillna(False, ["has_sensor", "has_average"])
    run = avs.new_run(spark, "migrated_stream")
    avs.run_to_end(spark, *_paths(tables_dir), run, initial_state=state, after=saved["source_mark"], by_unit=True)
    return spark.read.schema(avs.OUTPUT_DDL).parquet(run.output).select("seq", "id", "unit", "value")


def restarted(spark: SparkSession, tables_dir: str, store: str, snapshot_id: str | None = None) -> DataFrame:
    """Output of a new streaming query seeded with a snapshot of ``store``, after its mark."""
    state, m = snapshots.load(spark, store, snapshot_id)
    run = avs.new_run(spark, "restarted_stream")
    avs.run_to_end(spark, *_paths(tables_dir), run, initial_state=state, after=m["source_mark"])
    return spark.read.schema(avs.OUTPUT_DDL).parquet(run.output)


def restore_stream_from_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new streaming query seeded with the latest complete snapshot, after its mark."""
    return restarted(spark, tables_dir, tables_dir)


def restart_after_gc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove retired sensors from the latest snapshot and restart the stream from the result."""
    store = session.scratch_path(spark, "snapshots")
    row = snapshot_jobs.run_state_gc(spark, tables_dir, logs.read_retired(spark, tables_dir), store)
    return restarted(spark, tables_dir, store, row["snapshot_id"])


def repair_poisoned_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the latest snapshot without NaN and infinite averages and restart the stream from it.

    Such averages never recover. Their sensors keep their configuration and
    start a fresh average with the next accepted reading.
    """
    source = snapshots.latest_complete(spark, tables_dir)
    averages = snapshots.saved_averages(spark, tables_dir, source["snapshot_id"]).where(F.abs("value") < float("inf"))
    state = snapshots.combine(snapshots.saved_sensors(spark, tables_dir, source["snapshot_id"]), averages)
    store = session.scratch_path(spark, "snapshots")
    row = snapshots.write(spark, store, state, parent_id=source["snapshot_id"], source_mark=source["source_mark"])
    return restarted(spark, tables_dir, store, row["snapshot_id"])


def resume_from_checkpoint(spark: SparkSession, tables_dir: str, position: int | None = None) -> DataFrame:
    """Stop the stream at ``position`` and restart it from its checkpoint; the output of both runs.

    Both logs are landed in two parts, up to the position (by default the middle
    reading) and beyond it, the second only after the stop.
    """
    position = _middle(spark, tables_dir) if position is None else position
    landed, run = _landing(spark), avs.new_run(spark, "resume_from_checkpoint")
    for span in ({"upto": position}, {"after": position}):
        _land(spark, tables_dir, landed, span, span)
        avs.run_to_end(spark, *landed, run)
    return spark.read.schema(avs.OUTPUT_DDL).parquet(run.output)


def upsert_sensor_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live sensor table kept by merging each micro-batch of configuration messages."""
    run = avs.new_run(spark, "upsert_sensor_table")
    stream = logs.read_log(spark, _paths(tables_dir)[1], stream=True)
    valid = decode.valid_sensors(stream, distinct=False).select(
        "id", "name", "enabled", "unit", "seq")
    q = upserts.start_upsert(spark, valid, run.output, run.checkpoint)
    q.awaitTermination()
    return upserts.read_table(spark, run.output).select("id", "name", "enabled", "unit", "seq")


def upsert_latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's newest labelled average, merged per micro-batch into a keyed table."""
    run = avs.new_run(spark, "upsert_latest_readings")
    session.use_rocksdb_state(spark)
    avs.decoded_in_order(spark, *_paths(tables_dir), run)
    ev = avs.stream_events(spark, run)
    out = avs.averaged_stream(ev)
    with session.state_partitions(spark):
        q = upserts.start_upsert(spark, out, run.output, run.checkpoint)
    q.awaitTermination()
    return upserts.read_table(spark, run.output).select(
        "id", "seq", "timestamp", "value", "unit", "name")


def stamped_stream(spark: SparkSession, tables_dir: str, position: int | None = None) -> DataFrame:
    """Valid messages of both logs, stamped with the time at which a stream took them in.

    The stream is stopped once at ``position`` (by default the middle reading) and restarted for the rest.
    """
    position = _middle(spark, tables_dir) if position is None else position
    session.use_rocksdb_state(spark)
    landed, run = _landing(spark), avs.new_run(spark, "stamped_stream")
    for span in ({"upto": position}, {"after": position}):
        _land(spark, tables_dir, landed, span, span)
        stamping.start_stamping(spark, *landed, run).awaitTermination()
    return stamping.stamped(spark, run)
