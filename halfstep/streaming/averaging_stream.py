"""The job as one streaming query with checkpointed per-sensor state.

Both logs are read as file streams with the fixed log schema and decoded in the
JVM. Files may land in any order, so decoded messages are put in ``seq`` order
before they are applied: they are released in slices, each with greater ``seq``
than the one before. A run over all available files releases everything once all
are decoded, so neither the order of files nor their split into micro-batches
changes the result.

A continuous run keeps a high-water mark for each log and releases a message once
both logs have landed past it. A log that falls silent doesn't hold the other
back for long: messages received ``patience`` before the newest one are released
all the same, under the configuration known by then. Configuration that lands
later applies from its arrival on and never changes rows already written. A late
reading goes to a table of its own.

A ``transformWithStateInPandas`` processor keeps per id the configuration in force
(``sensor``), the running average (``average``, by unit if asked for) and the
greatest seq of its readings (``position``), which also tells copies. Ids are dealt to
groups that share a call and a state record: a call costs as much as hundreds of
readings, and most sensors send only a few in a micro-batch. For the same reason a slice holds
one row for each group, with the messages in arrays: they reach the processor
without a Python object for each row. A micro-batch
holds about one slice, which bounds the rows of one id that a task gathers. Output
rows go to a file sink, which commits each micro-batch exactly once per checkpoint;
rejected messages go to a quarantine sink with their own checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil, inf
from operator import add
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from halfstep import schemas, session
from halfstep.functions import json_codec
from halfstep.operators import decode
from halfstep.sources import logs

SENSOR_STATE = "id array<string>, name array<string>, enabled array<boolean>, unit array<string>, seq array<bigint>"
AVERAGE_STATE = "id array<string>, unit array<string>, value array<double>, seq array<bigint>"
POSITION_STATE = "id array<string>, seq array<bigint>"
#: Groups that the ids are dealt to by hash. Fixed, since saved state is found by group.
ID_GROUPS = 1024
INITIAL_STATE_COLUMNS = ["id", "has_sensor", "name", "enabled", "unit", "sensor_seq",
                         "has_average", "average", "average_seq", "average_unit"]
#: Seconds that a message waits at most, by receive time, for the other log to reach it.
PATIENCE = 60.0
PROGRESS = (T.StructType().add("readings", "long").add("sensors", "long").add("newest", "timestamp")
            .add("released", "long").add("waiting", "long"))
#: The messages of a slice, one row for each group of ids.
PACKED_DDL = ("id_group int, readings array<struct<id: string, seq: bigint, timestamp: bigint, value: double>>, "
              "sensors array<struct<id: string, seq: bigint, name: string, enabled: boolean, unit: string>>")
#: Messages applied in one micro-batch, and files that a slice of them is written to.
SLICE_ROWS, SLICE_FILES = 8_000_000, 16
OUTPUT_DDL = "seq bigint, id string, timestamp bigint, value double, unit string, name string"
# pandas turns NaN into null on the way to Arrow, so NaN travels as a flag.
_PROCESSOR_DDL = OUTPUT_DDL + ", value_is_nan boolean"


class SensorAverager(StatefulProcessor):
    """For each sensor of a group of ids: configuration in force, running average and position.

    Each state variable holds one list per column with an entry for each id, so a call reads
    and saves its group at once, however many sensors are in it. With ``by_unit`` an id
    has one average for each unit it was configured with.
    """

    def __init__(self, by_unit: bool = False) -> None:
        self.by_unit = by_unit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.sensor = handle.getValueState("sensor", SENSOR_STATE)
        self.average = handle.getValueState("average", AVERAGE_STATE)
        self.position = handle.getValueState("position", POSITION_STATE)

    def _key(self, id: str, unit: str | None) -> tuple:
        return id, unit if self.by_unit else None

    @staticmethod
    def _load(state, key_columns: int) -> dict:
        """The entries of a state variable by their leading columns."""
        saved = state.get()
        return {row[:key_columns]: row[key_columns:] for row in zip(*saved)} if saved else {}

    @staticmethod
    def _save(state, entries: dict) -> None:
        state.update(tuple(map(list, zip(*(key + value for key, value in entries.items())))))

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        sensors, averages = self._load(self.sensor, 1), self._load(self.average, 2)
        for row in initialState.to_dict("records"):
            row = {name: None if name != "average" and pd.isna(value) else value for name, value in row.items()}
            if row["has_sensor"]:
                sensors[row["id"],] = (row["name"], bool(row["enabled"]), row["unit"], int(row["sensor_seq"]))
            if row["has_average"]:
                averages[self._key(row["id"], row["average_unit"])] = (float(row["average"]), int(row["average_seq"]))
        if sensors:
            self._save(self.sensor, sensors)
        if averages:
            self._save(self.average, averages)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        packs = pd.concat(list(rows), ignore_index=True)
        if packs.empty:
            return
        sensors, averages, positions = self._load(self.sensor, 1), self._load(self.average, 2), self._load(self.position, 1)
        changes = _in_order(packs, ["sensor_seq", "sensor_id", "name", "enabled", "unit"])
        changes = list(zip(*[column.tolist() for column in changes]))[::-1]
        configured = bool(changes)

        def configure(before: float) -> float:
            """Apply configuration up to a seq; returns the seq of the next one."""
            while changes and changes[-1][0] < before:
                seq, id, name, enabled, unit = changes.pop()
                # Configuration may arrive late; only a newer one replaces what is known.
                if (id,) not in sensors or seq > sensors[id,][3]:
                    sensors[id,] = (name, bool(enabled), unit, seq)
            return changes[-1][0] if changes else inf

        readings = _in_order(packs, ["seq", "id", "timestamp", "value"])
        kept, values, units, names = [], [], [], []
        following = configure(-inf)
        for at, (seq, id, x) in enumerate(zip(*[readings[column].tolist() for column in (0, 1, 3)])):
            if following < seq:
                following = configure(seq)
            own = (id,)
            if own in positions and seq <= positions[own][0]:
                continue
            positions[own] = (seq,)
            cfg = sensors.get(own)
            if cfg is None or not cfg[1]:
                continue
            k = self._key(id, cfg[2])
            last = averages.get(k)
            s = x if last is None else (x + last[0]) / 2
            averages[k] = (s, seq)
            kept.append(at)
            values.append(s)
            units.append(cfg[2])
            names.append(cfg[0])
        configure(inf)
        if configured:
            self._save(self.sensor, sensors)
        if len(readings[0]):
            self._save(self.position, positions)
        if kept:
            self._save(self.average, averages)
            seq, id, timestamp = (column[kept] for column in readings[:3])
            yield pd.DataFrame({"seq": seq, "id": id, "timestamp": timestamp, "value": values, "unit": units, "name": names,
                                "value_is_nan": np.isnan(values)})

    def close(self) -> None:
        pass


def _in_order(packs: pd.DataFrame, columns: list[str]) -> list[np.ndarray]:
    """The messages of packed rows as one array for each column, sorted by the first column."""
    found = [np.concatenate(packs[column].tolist()) for column in columns]
    order = np.argsort(found[0], kind="stable")
    return [column[order] for column in found]


def id_group() -> F.Column:
    """The group that a row's ``id`` is dealt to."""
    return F.pmod(F.xxhash64("id"), F.lit(ID_GROUPS)).cast("int").alias("id_group")


def staged_stream(spark: SparkSession, readings_path: str, sensors_path: str, *,
                  max_files_per_trigger: int | None = None, after: int | None = None, upto: int | None = None) -> DataFrame:
    """Both logs read as streams and classified once (STAGED_SCHEMA rows)."""
    rl, sl = (logs.read_log(spark, path, stream=True, max_files_per_trigger=max_files_per_trigger, after=after, upto=upto)
              for path in (readings_path, sensors_path))
    return decode.classify_both(rl, sl)


def _saved(spark: SparkSession, path: str, schema=schemas.STAGED_SCHEMA) -> DataFrame | None:
    """A table written earlier by this run, or None if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _make_folders(spark: SparkSession, *paths: str) -> None:
    """Folders that a stream watches must be there before the first file."""
    for path in paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def _numbered(spark: SparkSession, folder: str, prefix: str = "") -> list[int]:
    """The numbers in the names of a folder's folders, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(name[len(prefix):]) for name in names if name.startswith(prefix) and name[len(prefix):].lstrip("-").isdigit())


def _applied_slices(spark: SparkSession, run: StreamRun, readings: DataFrame) -> DataFrame | None:
    """The released slices in which ``readings`` would lie; others aren't read."""
    low, high = readings.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        return None
    begins = _numbered(spark, run.ordered_path, "above-")
    first = max([i for i, begin in enumerate(begins) if begin < low], default=0)
    begins = [begin for begin in begins[first:] if begin < high]
    slice_of = F.size(F.filter(F.array(*[F.lit(begin).cast("long") for begin in begins]), lambda begin: begin < F.col("seq")))
    touched = [begins[r[0] - 1] for r in readings.select(slice_of).distinct().collect() if r[0] > 0]
    if not touched:
        return None
    packed = spark.read.schema(PACKED_DDL).parquet(*[f"{run.ordered_path}/above-{begin}" for begin in touched])
    return packed.select(F.explode("readings.seq").alias("seq"))


def write_slice(rows: DataFrame) -> DataFrame:
    """``rows`` packed by group into exactly SLICE_FILES parts, so that a micro-batch reads one slice and no piece of another.

    Each part gets a row of no group, which keeps it from being empty.
    """
    def message(log: str, *fields: str) -> F.Column:
        return F.when(F.col("log") == log, F.struct("id", "seq", *fields))

    marks = rows.sparkSession.range(SLICE_FILES).select(F.col("id").cast("int").alias("_part"))
    messages = rows.select(id_group(), message("readings", "timestamp", "value").alias("reading"), message("sensors", "name", "enabled", "unit").alias("sensor"))
    dealt = messages.withColumn("_part", F.pmod("id_group", F.lit(SLICE_FILES))).unionByName(marks, allowMissingColumns=True).repartitionById(SLICE_FILES, "_part")
    return dealt.groupBy("_part", "id_group").agg(F.collect_list("reading").alias("readings"), F.collect_list("sensor").alias("sensors")).drop("_part")


def release(spark: SparkSession, new: DataFrame, batch: int, run: StreamRun, *, everything: bool, slice_rows: int = SLICE_ROWS,
            patience: float = PATIENCE, since: int | None = None) -> None:
    """Add newly decoded messages to the ordered ones, in slices of rising ``seq``.

    Unless ``everything`` is released, messages wait until both logs have landed
    past them or until they are ``patience`` seconds older than the newest one.
    The state of each call is saved under its ``batch`` number, and ``since`` names the
    call to go on from (by default the one before). A repeated call may write rows
    again, which the averages take for copies. Its cost depends on the rows at
    hand and on the slices that late ones fall into, not on the age of the run.
    """
    since = batch - 1 if since is None else since
    saved = _saved(spark, f"{run.progress_path}/{since}", PROGRESS)
    before = saved.first() if saved is not None else None
    landed = {r["log"]: r for r in new.groupBy("log").agg(F.max("seq").alias("seq"), F.max("received_at").alias("at")).collect()}
    marks = {log: max([r["seq"] for r in (landed.get(log),) if r] + [before[log] for _ in (0,) if before and before[log] is not None], default=None)
             for log in ("readings", "sensors")}
    newest = max([r["at"] for r in landed.values()] + ([before["newest"]] if before and before["newest"] else []), default=None)
    released = before["released"] if before else None
    rows = new.where("reason is null")
    if before and before["waiting"]:
        rows = rows.unionByName(_saved(spark, f"{run.waiting_path}/{since}"))
    reached = [mark for mark in marks.values() if mark is not None]
    held = 0
    if everything:
        mark = max(reached, default=None)
    else:
        old = rows.where(F.col("received_at") <= F.lit(newest) - F.make_dt_interval(secs=F.lit(patience))).agg(F.max("seq")).first()[0]
        mark = max([x for x in (min(reached) if len(reached) == 2 else None, old, released) if x is not None], default=-1)
        waiting = rows.where(F.col("seq") > mark)
        held = waiting.count()
        if held:
            waiting.write.mode("overwrite").parquet(f"{run.waiting_path}/{batch}")
            rows = rows.where(F.col("seq") <= mark)
    # What waited lies beyond all released messages; the late ones of the call it waited in are already saved.
    if released is not None and since != batch:
        behind = rows.where((F.col("log") == "readings") & (F.col("seq") <= released))
        there = _applied_slices(spark, run, behind)
        late = behind if there is None else behind.join(there, "seq", "left_anti")
        late.dropDuplicates(["seq"]).write.mode("overwrite").parquet(f"{run.late_path}/batch={batch}")
        rows = rows.where((F.col("log") == "sensors") | (F.col("seq") > released))
    slices = ceil(rows.count() / slice_rows)
    ends = rows.approxQuantile("seq", [k / slices for k in range(1, slices)], 0.1 / slices) if slices > 1 else []
    ends = sorted({int(end) for end in ends})
    cut = None
    if ends:
        # Saved slice by slice, so that each one reads its own part only.
        slice_of = reduce(add, [(F.col("seq") > end).cast("int") for end in ends])
        rows = rows.select("log", "id", "seq", "timestamp", "value", "name", "enabled", "unit", slice_of.alias("slice"))
        cut = rows = session.materialize(rows, spark, "cut", partition_by=["slice"], rows_per_file=ceil(slice_rows / SLICE_FILES))
    for k, low in enumerate([None, *ends] if slices else []):
        begin = max(x for x in (low, released, -1) if x is not None)
        part = rows.where(F.col("slice") == k) if ends else rows
        write_slice(part).write.mode("append").parquet(f"{run.ordered_path}/above-{begin}")
    if cut is not None:
        session.discard(cut)
    progress = (marks["readings"], marks["sensors"], newest, max([x for x in (mark, released) if x is not None], default=None), held)
    row = [F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(progress, PROGRESS.fields)]
    spark.range(1).coalesce(1).select(*row).write.mode("overwrite").parquet(f"{run.progress_path}/{batch}")


def release_waiting(spark: SparkSession, run: StreamRun, slice_rows: int = SLICE_ROWS) -> None:
    """Release what a stopped continuous run has left waiting."""
    calls = _numbered(spark, run.progress_path)
    if calls and _saved(spark, f"{run.progress_path}/{calls[-1]}", PROGRESS).first()["waiting"]:
        nothing = spark.createDataFrame([], schemas.STAGED_SCHEMA)
        release(spark, nothing, calls[-1], run, everything=True, slice_rows=slice_rows, since=calls[-1])


def decoded_in_order(spark: SparkSession, readings_path: str, sensors_path: str, run: StreamRun, *, available_now: bool = True,
                     max_files_per_trigger: int | None = None, slice_rows: int = SLICE_ROWS, patience: float = PATIENCE,
                     after: int | None = None, upto: int | None = None) -> list:
    """Start decoding both logs and putting their messages in order; returns the query handles.

    With ``available_now`` both have finished on return.
    """
    staged = staged_stream(spark, readings_path, sensors_path, max_files_per_trigger=max_files_per_trigger, after=after, upto=upto)
    decoding = _triggered(staged.writeStream.format("parquet").outputMode("append")
                          .option("checkpointLocation", f"{run.checkpoint}/staging").option("path", run.staged_path), available_now).start()
    if available_now:
        _finish(decoding)
    _make_folders(spark, run.staged_path, run.ordered_path)
    classified = spark.readStream.schema(schemas.STAGED_SCHEMA).parquet(run.staged_path)
    ordering = _triggered(classified.writeStream.option("checkpointLocation", f"{run.checkpoint}/ordering").foreachBatch(
        lambda new, batch: release(new.sparkSession, new, batch, run, everything=available_now, slice_rows=slice_rows, patience=patience)), available_now).start()
    if available_now:
        _finish(ordering)
        release_waiting(spark, run, slice_rows)
    return [decoding, ordering]


def _triggered(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")


def stream_events(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Valid messages of both logs in order, packed by group of ids, about one slice in each micro-batch."""
    ordered = spark.readStream.schema(PACKED_DDL).option("maxFilesPerTrigger", SLICE_FILES).option(
        "recursiveFileLookup", "true").parquet(run.ordered_path)
    return ordered.where("id_group is not null").select(
        "id_group", "readings.id", "readings.seq", "readings.timestamp", "readings.value", F.col("sensors.id").alias("sensor_id"),
        F.col("sensors.seq").alias("sensor_seq"), "sensors.name", "sensors.enabled", "sensors.unit")


def averaged_stream(ev: DataFrame, initial_state: DataFrame | None = None, by_unit: bool = False) -> DataFrame:
    """Labelled averages of a stream of packed messages, kept per id in a stateful processor."""
    init = None
    if initial_state is not None:
        if "average_unit" not in initial_state.columns:
            initial_state = initial_state.withColumn("average_unit", F.lit(None).cast("string"))
        init = initial_state.select(id_group(), *INITIAL_STATE_COLUMNS).groupBy("id_group")
    out = ev.groupBy("id_group").transformWithStateInPandas(
        statefulProcessor=SensorAverager(by_unit), outputStructType=_PROCESSOR_DDL,
        outputMode="Append", timeMode="None", initialState=init)
    value = F.when(F.col("value_is_nan"), F.lit(float("nan"))).otherwise(F.col("value"))
    return out.select("seq", "id", "timestamp", value.alias("value"), "unit", "name")


@dataclass
class StreamRun:
    """Locations of one streaming run.

    ``staged`` holds the classified messages (by default below the checkpoint
    folder); the averaging and quarantine queries read it instead of parsing
    the logs again.
    """
    checkpoint: str
    output: str
    rejects: str
    staged: str | None = None

    @property
    def staged_path(self) -> str:
        return self.staged or f"{self.checkpoint}/staged_messages"

    @property
    def ordered_path(self) -> str:
        return f"{self.checkpoint}/ordered_messages"

    @property
    def waiting_path(self) -> str:
        return f"{self.checkpoint}/waiting_messages"

    @property
    def progress_path(self) -> str:
        return f"{self.checkpoint}/progress"

    @property
    def late_path(self) -> str:
        """Readings that landed behind a slice already applied."""
        return f"{self.checkpoint}/late_messages"


def start(spark: SparkSession, readings_path: str, sensors_path: str, run: StreamRun, *,
          initial_state: DataFrame | None = None, after: int | None = None, upto: int | None = None,
          available_now: bool = True, encode: bool = False,
          max_files_per_trigger: int | None = None, slice_rows: int = SLICE_ROWS,
          patience: float = PATIENCE, by_unit: bool = False):
    """Start decoding, ordering, averaging and quarantine; returns the query handles.

    Decoding parses every landed message once and appends the classified rows
    to ``run.staged_path`` (file sink, exactly once); the other queries read
    those. With ``available_now`` decoding and ordering run to the end of the
    available files first; otherwise all run continuously. ``run.checkpoint``
    is required: the logs of all queries and the averaging state live below it.
    ``after`` and ``upto`` bound the seq of the messages that take part.
    ``encode`` writes output rows as JSON messages (seq, payload).
    ``max_files_per_trigger`` bounds a decoding micro-batch, ``slice_rows`` an
    averaging one. ``patience`` is how long a continuous run waits for the other
    log, ``by_unit`` keeps an average for each unit of a sensor.
    """
    if not run.checkpoint:
        raise ValueError("a checkpoint location is required")
    session.use_rocksdb_state(spark)
    queries = decoded_in_order(spark, readings_path, sensors_path, run, available_now=available_now,
                               max_files_per_trigger=max_files_per_trigger, slice_rows=slice_rows, patience=patience, after=after, upto=upto)
    out = averaged_stream(stream_events(spark, run), initial_state, by_unit)
    fmt = "parquet"
    if encode:
        out = out.select("seq", json_codec.to_json_keep_nulls(
            "id", "timestamp", "value", "unit", "name").alias("payload"))
        fmt = "json"
    with session.state_partitions(spark):
        averaging = _triggered(out.writeStream.format(fmt).outputMode("append")
                               .option("checkpointLocation", f"{run.checkpoint}/averages")
                               .option("path", run.output), available_now).start()
    quarantine = quarantined(spark.readStream.schema(schemas.STAGED_SCHEMA).parquet(run.staged_path), run, available_now)
    return *queries, averaging, quarantine


def quarantined(classified: DataFrame, run: StreamRun, available_now: bool = True):
    """Start moving the rejected messages of a classified stream to ``run.rejects``, each once."""
    rejects = classified.filter(F.col("reason").isNotNull()).select("log", "seq", "payload", "reason").dropDuplicates(["log", "seq"])
    with session.state_partitions(classified.sparkSession):
        return _triggered(rejects.writeStream.format("parquet").outputMode("append")
                          .option("checkpointLocation", f"{run.checkpoint}/rejects").option("path", run.rejects), available_now).start()


def _finish(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_to_end(spark: SparkSession, readings_path: str, sensors_path: str, run: StreamRun, **kw):
    """Run the queries over everything available, then stop them."""
    qs = start(spark, readings_path, sensors_path, run, available_now=True, **kw)
    for q in qs:
        _finish(q)
    return qs


def new_run(spark: SparkSession, name: str) -> StreamRun:
    """Fresh checkpoint and sink folders below the checkpoint root."""
    base = session.scratch_path(spark, name)
    return StreamRun(f"{base}/checkpoint", f"{base}/output", f"{base}/rejects")


def read_state(spark: SparkSession, checkpoint: str, var: str, batch: int | None = None) -> DataFrame:
    """A state variable of an averaging query after ``batch`` (by default its last), flattened to columns."""
    reader = spark.read.format("statestore").option("stateVarName", var)
    raw = (reader if batch is None else reader.option("batchId", batch)).load(f"{checkpoint}/averages")
    columns = raw.schema["value"].dataType.names
    return raw.select(F.inline(F.arrays_zip(*[F.col(f"value.{name}") for name in columns])).alias(*columns))


def last_batch(spark: SparkSession, checkpoint: str) -> int:
    """The newest micro-batch that an averaging query, running or stopped, has committed."""
    return spark.read.format("state-metadata").load(f"{checkpoint}/averages").agg(F.max("maxBatchId")).first()[0]
