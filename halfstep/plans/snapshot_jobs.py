"""Jobs over saved state: load, clean, write, compare, and restart from snapshots.

The tables folder doubles as the snapshot store it was saved to. New
snapshots go to a separate store folder (by default a fresh folder below the
checkpoint root), so existing snapshots and tables are never modified.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstep import schemas, session
from halfstep.operators import events, snapshot_chain, snapshots
from halfstep.plans import averaging_job as job
from halfstep.plans import message_reports as msg
from halfstep.sources import logs


def load_snapshot(spark: SparkSession, tables_dir: str, snapshot_id: str | None = None) -> DataFrame:
    """Per-sensor state of a complete snapshot (default: the latest complete one)."""
    return snapshots.load(spark, tables_dir, snapshot_id)[0]


def _latest(spark: SparkSession, tables_dir: str):
    return snapshots.load(spark, tables_dir)


def prune_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved averages of the latest complete snapshot whose id is not retired."""
    m = snapshots.latest_complete(spark, tables_dir)
    return snapshots.live(snapshots.saved_averages(spark, tables_dir, m["snapshot_id"]),
                          logs.read_retired(spark, tables_dir))


def prune_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved configuration of the latest complete snapshot whose id is not retired."""
    m = snapshots.latest_complete(spark, tables_dir)
    return snapshots.live(snapshots.saved_sensors(spark, tables_dir, m["snapshot_id"]),
                          logs.read_retired(spark, tables_dir))


def cleaned_state(spark: SparkSession, store: str, retired: DataFrame,
                  snapshot_id: str | None = None) -> tuple[DataFrame, object]:
    """(state without retired ids, source manifest row) of a loadable snapshot."""
    state, m = snapshots.load(spark, store, snapshot_id)
    return snapshots.live(state, retired), m


def run_state_gc(spark: SparkSession, store: str, retired: DataFrame, out_store: str,
                 snapshot_id: str | None = None) -> dict:
    """Load, remove retired sensors from both states, write a new snapshot; return its row."""
    state, m = cleaned_state(spark, store, retired, snapshot_id)
    return snapshots.write(spark, out_store, state, parent_id=m["snapshot_id"],
                           source_mark=m["source_mark"])


def state_gc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the latest complete snapshot of retired sensors; returns the new snapshot's state."""
    out_store = session.scratch_path(spark, "snapshots")
    row = run_state_gc(spark, tables_dir, logs.read_retired(spark, tables_dir), out_store)
    return snapshots.combine(
        snapshots.read_store_table(spark, out_store, schemas.SAVED_SENSORS)
        .filter(F.col("snapshot_id") == row["snapshot_id"]),
        snapshots.read_store_table(spark, out_store, schemas.SAVED_AVERAGES)
        .filter(F.col("snapshot_id") == row["snapshot_id"]))


def gc_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors state_gc would remove from the latest complete snapshot, and what they hold."""
    state, _ = _latest(spark, tables_dir)
    return snapshots.removed(state, logs.read_retired(spark, tables_dir)).select(
        "id", "has_sensor", "enabled", "has_average", "retired_at")


def snapshot_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot with its state sizes and whether it may be loaded."""
    m = snapshots.manifest(spark, tables_dir)
    def sizes(name: str, col: str) -> DataFrame:
        return (logs.read_table(spark, tables_dir, name)
                .groupBy("snapshot_id").agg(F.count(F.lit(1)).alias(col)))
    return (m.join(sizes(schemas.SAVED_SENSORS, "sensors"), "snapshot_id", "left")
            .join(sizes(schemas.SAVED_AVERAGES, "averages"), "snapshot_id", "left")
            .select("snapshot_id", "parent_id", "status", "source_mark",
                    F.coalesce("sensors", F.lit(0)).cast("bigint").alias("sensors"),
                    F.coalesce("averages", F.lit(0)).cast("bigint").alias("averages"),
                    (F.col("status") == "complete").alias("loadable")))


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor-by-sensor changes between the two newest complete snapshots."""
    rows = snapshots.complete_snapshots(spark, tables_dir)
    if len(rows) < 2:
        raise snapshots.SnapshotError("need two complete snapshots to compare")
    new, _ = snapshots.load(spark, tables_dir, rows[0]["snapshot_id"])
    old, _ = snapshots.load(spark, tables_dir, rows[1]["snapshot_id"])
    return snapshots.diff(old, new)


def write_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the latest complete snapshot as a new one; returns the new manifest row."""
    state, m = _latest(spark, tables_dir)
    out_store = session.scratch_path(spark, "snapshots")
    row = snapshots.write(spark, out_store, state, parent_id=m["snapshot_id"],
                          source_mark=m["source_mark"])
    return (snapshots.read_store_table(spark, out_store, schemas.MANIFEST)
            .filter(F.col("snapshot_id") == row["snapshot_id"])
            .select("snapshot_id", "parent_id", "status", "source_mark",
                    "format_version", "key_columns"))


def state_after(spark: SparkSession, staged: DataFrame, *, upto: int | None = None,
                seeds: DataFrame | None = None, after: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(output rows, state) of a batch run over messages with seq in (after, upto].

    The state is what the streaming job would hold at that point: the last
    configuration per id and the running average after its last accepted
    reading (seed values carry over for ids without new readings).
    """
    st = staged if upto is None else staged.filter(F.col("seq") <= F.lit(upto))
    labelled = job.label(spark, st, seeds=seeds, after=after)
    folded = job.averages(spark, labelled)
    out = job.output_rows(folded)
    cfg = (labelled.events.filter(F.col("kind") == schemas.KIND_SENSOR)
           .groupBy("id").agg(F.max_by(F.struct("name", "enabled", "unit", "seq"),
                                       F.struct("seq", "rank")).alias("c"))
           .select("id", "c.name", "c.enabled", "c.unit", F.col("c.seq").alias("last_seq")))
    avg = (folded.groupBy("id").agg(F.max_by(F.struct("avg", "seq"), F.struct("seq", "rank"))
                                    .alias("a"))
           .select("id", F.col("a.avg").alias("value"), F.col("a.seq").alias("last_seq")))
    return out, snapshots.combine(cfg, avg)


def take_snapshot_state(spark: SparkSession, staged: DataFrame) -> tuple[DataFrame, int]:
    """(state after reading both logs in full, source mark = greatest seq of either log)."""
    _, state = state_after(spark, staged)
    mark = staged.agg(F.max("seq")).first()[0]
    return state, mark


def take_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the job's state after both logs; write it with its manifest row."""
    staged = job.stage_tables(spark, tables_dir)
    state, mark = take_snapshot_state(spark, staged)
    out_store = session.scratch_path(spark, "snapshots")
    row = snapshots.write(spark, out_store, state, parent_id=None, source_mark=mark)
    return snapshots.combine(
        snapshots.read_store_table(spark, out_store, schemas.SAVED_SENSORS)
        .filter(F.col("snapshot_id") == row["snapshot_id"]),
        snapshots.read_store_table(spark, out_store, schemas.SAVED_AVERAGES)
        .filter(F.col("snapshot_id") == row["snapshot_id"]))


def seeds_from_state(state: DataFrame, mark: int, *, sensors: bool = True,
                     averages: bool = True) -> DataFrame | None:
    """Seed events at ``mark`` from a state table's configuration and/or average side."""
    return events.seed_events(snapshots.sensor_side(state) if sensors else None,
                              snapshots.average_side(state) if averages else None, mark)


def restore_frame(spark: SparkSession, staged: DataFrame, state: DataFrame, mark: int, *,
                  sensors: bool = True, averages: bool = True) -> DataFrame:
    """Labelled averages of messages after ``mark``, starting from ``state``."""
    seeds = seeds_from_state(state, mark, sensors=sensors, averages=averages)
    return job.labelled_averages_frame(spark, staged, seeds=seeds, after=mark)


def restore_from_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart from the latest complete snapshot (configuration and averages)."""
    state, m = _latest(spark, tables_dir)
    return restore_frame(spark, job.stage_tables(spark, tables_dir, m["source_mark"]), state, m["source_mark"])


def bootstrap_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart seeded with saved averages only; sensors are unknown until reconfigured."""
    state, m = _latest(spark, tables_dir)
    return restore_frame(spark, job.stage_tables(spark, tables_dir, m["source_mark"]), state, m["source_mark"],
                         sensors=False)


def bootstrap_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart seeded with saved configuration only; averages start fresh."""
    state, m = _latest(spark, tables_dir)
    return restore_frame(spark, job.stage_tables(spark, tables_dir, m["source_mark"]), state, m["source_mark"],
                         averages=False)


def gc_output_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per retired id, the output rows that a restart after the clean-up would lose or change.

    Sensors do not affect each other, so both restarts run over the messages of
    retired ids only. ``lost`` counts rows that the cleaned run lacks,
    ``changed`` those with another value, ``first_seq`` is the first of either.
    """
    state, m = _latest(spark, tables_dir)
    retired = logs.read_retired(spark, tables_dir)
    mark, ids = m["source_mark"], retired.select("id").distinct()
    staged = session.materialize(job.stage_tables(spark, tables_dir, mark).join(ids, "id", "left_semi"), spark, "retired_messages")
    before = restore_frame(spark, staged, state.join(ids, "id", "left_semi"), mark)
    # Nothing of a retired id is left in the cleaned state.
    after = job.labelled_averages_frame(spark, staged, after=mark).select("seq", F.col("value").alias("_value"), F.lit(True).alias("_there"))
    lost = F.col("_there").isNull()
    return (before.join(after, "seq", "left").where(lost | ~F.col("value").eqNullSafe(F.col("_value")))
            .groupBy("id").agg(F.count_if(lost).alias("lost"), F.count_if(~lost).alias("changed"), F.min("seq").alias("first_seq")))


def nan_poisoned_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose average is NaN at the end of a restore, with their output row counts."""
    state, m = _latest(spark, tables_dir)
    out = restore_frame(spark, job.stage_tables(spark, tables_dir, m["source_mark"]), state, m["source_mark"])
    last = out.groupBy("id").agg(F.max_by("value", "seq").alias("last"),
                                 F.count(F.lit(1)).alias("accepted"))
    seeded = snapshots.average_side(state).select("id", F.col("value").alias("seed"))
    j = seeded.join(last, "id", "full_outer")
    final = F.coalesce(F.col("last"), F.col("seed"))
    return (j.filter(F.isnan(final))
            .select("id", F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted")))


def stale_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot sensors that send no valid message after the snapshot's mark."""
    state, m = _latest(spark, tables_dir)
    mark = m["source_mark"]
    # Distinct ids first: partial aggregation collapses a hot id to one row per
    # task before the anti join shuffles them.
    active = (msg.valid_readings(spark, tables_dir, after=mark).select("id")
              .unionByName(msg.valid_sensors(spark, tables_dir, after=mark).select("id"))
              .distinct())
    retired = logs.read_retired(spark, tables_dir).select("id", F.lit(True).alias("_r")).distinct()
    return (state.join(active, "id", "left_anti").join(retired, "id", "left")
            .select("id", "has_sensor", "enabled", "has_average",
                    F.coalesce("_r", F.lit(False)).alias("retired")))


def gc_cycle_frame(spark: SparkSession, staged: DataFrame, retired: DataFrame, position: int,
                   store: str) -> DataFrame:
    """Run to ``position``, snapshot, remove retired sensors, restart, run to the end."""
    first, state = state_after(spark, staged, upto=position)
    row = snapshots.write(spark, store, state, parent_id=None, source_mark=position)
    cleaned_row = run_state_gc(spark, store, retired, store, row["snapshot_id"])
    cleaned, _ = snapshots.load(spark, store, cleaned_row["snapshot_id"])
    second = restore_frame(spark, staged, cleaned, position)
    return first.unionByName(second)


def snapshot_gc_cycle(spark: SparkSession, tables_dir: str, position: int | None = None) -> DataFrame:
    """The operating cycle at ``position`` (default: greatest complete source mark)."""
    if position is None:
        position = snapshots.latest_complete(spark, tables_dir)["source_mark"]
    store = session.scratch_path(spark, "snapshots")
    return gc_cycle_frame(spark, job.stage_tables(spark, tables_dir),
                          logs.read_retired(spark, tables_dir), position, store)


def nights_of(staged: DataFrame) -> list[snapshot_chain.Night]:
    """Every UTC day on which a message was received, with the greatest seq received up to its end."""
    days = staged.groupBy(msg.utc_day(F.col("received_at")).alias("day")).agg(F.max("seq").alias("seq")).orderBy("day").collect()
    return [snapshot_chain.Night(row.day, mark) for row, mark in zip(days, accumulate((row.seq for row in days), max))]


def _first_at_least(ends: list, value: F.Column) -> F.Column:
    """The place of the first of the rising ``ends`` that is at least ``value``, by binary search."""
    halves = [1 << k for k in reversed(range(len(ends).bit_length()))]
    return F.aggregate(F.array(*map(F.lit, halves)), F.lit(0),
                       lambda at, half: F.when(F.get(F.array(*map(F.lit, ends)), at + half - 1) < value, at + half).otherwise(at))


def nightly_changes(spark: SparkSession, staged: DataFrame, retired: DataFrame, nights: list[snapshot_chain.Night]) -> DataFrame:
    """What each night's saved state changes, for a job that runs from the empty state and drops retired sensors every night.

    A retired sensor holds no state after the first night that follows its
    retirement, nor after any later one. Until then each night with a new
    configuration or accepted reading changes the state. So one run over both
    logs gives the changes of all nights. Columns as in ``snapshot_chain.changes``, and ``day``.
    """
    labelled = job.label(spark, staged)
    night = _first_at_least([n.mark for n in nights], F.col("seq"))
    configured = labelled.events.where(F.col("kind") == schemas.KIND_SENSOR).select("id", "seq", F.struct("name", "enabled", "unit", "seq").alias("c"))
    averaged = job.averages(spark, labelled).where(F.col("kind") == schemas.KIND_READING).select("id", "seq", F.struct("avg", "seq").alias("a"))
    held = (configured.unionByName(averaged, allowMissingColumns=True).groupBy("id", night.alias("night"))
            .agg(*(F.max_by(side, F.when(F.col(side).isNotNull(), F.col("seq"))).alias(side) for side in "ca")))

    ends = [dt.datetime.combine(n.day, dt.time.max, dt.timezone.utc) for n in nights]
    gone = retired.groupBy("id").agg(F.min("retired_at").alias("at")).select("id", _first_at_least(ends, F.col("at")).alias("last"))
    held = held.join(gone, "id", "left").where("last is null or night < last").drop("last").withColumn("removed", F.lit(False))
    rows = held.unionByName(gone.select("id", F.col("last").alias("night"), F.lit(True).alias("removed")), allowMissingColumns=True)

    so_far = Window.partitionBy("id").orderBy("night")
    state = rows.select("id", "night", "removed", F.lag("night").over(so_far).alias("before"),
                        *(F.when(~F.col("removed"), F.last(side, ignorenulls=True).over(so_far)).alias(side) for side in "ca"))
    days = F.array(*(F.lit(n.day) for n in nights))
    # An id that had no state has none to lose, and a sensor retired after the last night is still there.
    return (state.where((~F.col("removed") | F.col("before").isNotNull()) & (F.col("night") < len(nights)))
            .select(F.get(days, F.col("night")).alias("day"), "id", "removed", F.col("c").isNotNull().alias("has_sensor"), "c.name", "c.enabled", "c.unit",
                    F.col("c.seq").alias("sensor_seq"), F.col("a").isNotNull().alias("has_average"), F.col("a.avg").alias("average"), F.col("a.seq").alias("average_seq")))


def nightly_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the job's state every night without retired sensors, as changes since the night before; returns these changes.

    The last night's state is then loaded from the chain and saved as a full snapshot.
    """
    staged = job.stage_tables(spark, tables_dir)
    nights, store = nights_of(staged), session.scratch_path(spark, "nightly")
    if not nights:
        return spark.createDataFrame([], schemas.STATE_SCHEMA).select(F.lit(None).cast("date").alias("day"), "id", F.lit(False).alias("removed"), *schemas.STATE_COLUMNS[1:])
    saved = snapshot_chain.append(spark, store, nightly_changes(spark, staged, logs.read_retired(spark, tables_dir), nights), nights)
    snapshot_chain.merge(spark, store, saved[-1])
    return snapshot_chain.history(spark, store)
