"""The streaming job equals the batch job over several micro-batches and a restart."""

import pytest
from pyspark.sql import functions as F

from helpers import log_frame, reading, sensor
from halfstep import session
from halfstep.plans import averaging_job as job
from halfstep.streaming import averaging_stream as avs
from test_averaging import synthetic


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Made-up logs landed as three files per log, split by seq range."""
    readings, sensors = synthetic(3, 300, 30)
    base = tmp_path_factory.mktemp("landing")
    cuts = sorted(r[0] for r in readings + sensors)
    bounds = [cuts[len(cuts) // 3], cuts[2 * len(cuts) // 3]]
    paths = {}
    for name, rows in (("readings", readings), ("sensors", sensors)):
        df = log_frame(spark, rows)
        folder = str(base / name)
        for lo, hi in ((None, bounds[0]), (bounds[0], bounds[1]), (bounds[1], None)):
            part = df
            if lo is not None:
                part = part.filter(part.seq > lo)
            if hi is not None:
                part = part.filter(part.seq <= hi)
            part.coalesce(1).write.mode("append").parquet(folder)
        paths[name] = (folder, df)
    return paths


def test_stream_equals_batch(spark, landed, tmp_path):
    (rdir, rdf), (sdir, sdf) = landed["readings"], landed["sensors"]
    run = avs.StreamRun(str(tmp_path / "cp"), str(tmp_path / "out"), str(tmp_path / "rej"))
    qs = avs.run_to_end(spark, rdir, sdir, run, max_files_per_trigger=1)
    # The three landed files were decoded in three micro-batches.
    assert qs[0].lastProgress is not None and qs[0].lastProgress["batchId"] >= 2
    streamed = sorted(map(tuple, spark.read.schema(avs.OUTPUT_DDL).parquet(run.output).collect()))
    batch = sorted(map(tuple, job.labelled_averages_frame(spark, job.stage(spark, rdf, sdf)).collect()))
    assert streamed == batch
    # A restart over the same files writes nothing new.
    avs.run_to_end(spark, rdir, sdir, run)
    again = sorted(map(tuple, spark.read.schema(avs.OUTPUT_DDL).parquet(run.output).collect()))
    assert again == batch


def test_files_in_any_order_give_the_batch_rows(spark, tmp_path):
    """Made-up logs whose late blocks and copies land in shuffled files, averaged over several micro-batches."""
    readings, sensors = synthetic(5, 400, 30)
    readings.append(reading(10 ** 6, "hot", 9007199254740993, 1.5))
    paths = []
    for name, rows in (("readings", readings), ("sensors", sensors)):
        rows = sorted(rows)
        blocks = [rows[k::4] if k == 3 else rows[k * len(rows) // 3:(k + 1) * len(rows) // 3] for k in (2, 0, 3, 1)]
        for block in blocks:
            log_frame(spark, block).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        paths.append(str(tmp_path / name))
    run = avs.StreamRun(str(tmp_path / "cp"), str(tmp_path / "out"), str(tmp_path / "rej"))
    qs = avs.run_to_end(spark, *paths, run, max_files_per_trigger=1, slice_rows=100)
    assert qs[2].lastProgress["batchId"] >= 2
    streamed = sorted(map(tuple, spark.read.schema(avs.OUTPUT_DDL).parquet(run.output).collect()))
    assert streamed == sorted(map(tuple, job.labelled_averages_frame(spark, job.stage(spark, log_frame(spark, readings), log_frame(spark, sensors))).collect()))
    # A message behind what is already applied is shown, not lost; a copy is neither late nor applied again.
    late = min(readings)[0] - 1
    log_frame(spark, [reading(late, "hot", 1, 1.0), readings[0]]).write.mode("append").parquet(paths[0])
    avs.run_to_end(spark, *paths, run)
    assert [r.seq for r in spark.read.parquet(run.late_path).collect()] == [late]
    assert spark.read.parquet(run.output).count() == len(streamed)


def test_sources_rejects_and_output_messages(spark, data_dir, tmp_path):
    """Streamed sources, quarantine and JSON output hold what the batch jobs give; stamps are present."""
    from halfstep.plans import message_reports as msg
    from halfstep.plans import sensor_reports as rep
    from halfstep.plans import stream_jobs as stream
    folder = f"{data_dir}/sf0.001"
    query = (msg.source_readings(spark, folder, stream=True).writeStream.option("checkpointLocation", str(tmp_path / "cp"))
             .trigger(availableNow=True).start(str(tmp_path / "read")))
    query.awaitTermination()
    read = spark.read.parquet(str(tmp_path / "read"))
    assert sorted(r.seq for r in read.collect()) == sorted(r.seq for r in msg.source_readings(spark, folder).collect())
    assert sorted(map(tuple, stream.reject_stream(spark, folder).collect()), key=str) == sorted(map(tuple, msg.quarantine_rejects(spark, folder).collect()), key=str)
    sent, wanted = (sorted(r.seq for r in f(spark, folder).collect()) for f in (stream.sink_output, rep.encode_readings))
    assert sent == wanted
    assert msg.stamp_ingestion_time(spark, folder).where("ingest_ts is null").count() == 0


def test_marks_reach_the_scan(spark, data_dir):
    from halfstep.plans import message_reports as msg
    plan = msg.valid_readings(spark, f"{data_dir}/sf0.001", after=5)._jdf.queryExecution().toString()
    assert "GreaterThan(seq,5)" in plan


def test_checkpoint_is_required(spark, landed):
    with pytest.raises(ValueError):
        avs.start(spark, landed["readings"][0], landed["sensors"][0], avs.StreamRun("", "o", "r"))


def test_seeded_restart_applies_the_seed_once(spark, landed, tmp_path):
    """A seeded query restarted from its own checkpoint keeps going from its state."""
    (rdir, rdf), (sdir, sdf) = landed["readings"], landed["sensors"]
    seed = spark.createDataFrame(
        [("hot", True, "seeded", True, "C", 0, True, 1000.0, 0)],
        "id string, has_sensor boolean, name string, enabled boolean, unit string, "
        "sensor_seq bigint, has_average boolean, average double, average_seq bigint")
    run = avs.StreamRun(str(tmp_path / "cp"), str(tmp_path / "out"), str(tmp_path / "rej"))
    avs.run_to_end(spark, rdir, sdir, run, initial_state=seed)
    first = sorted(map(tuple, spark.read.schema(avs.OUTPUT_DDL).parquet(run.output).collect()))
    avs.run_to_end(spark, rdir, sdir, run, initial_state=seed)
    again = sorted(map(tuple, spark.read.schema(avs.OUTPUT_DDL).parquet(run.output).collect()))
    assert first == again and first
    from halfstep.operators import events
    seeds = events.seed_events(seed.select("id", "name", "enabled", "unit"),
                               seed.select("id", F.col("average").alias("value")), 0)
    batch = job.labelled_averages_frame(spark, job.stage(spark, rdf, sdf), seeds=seeds, after=0)
    assert first == sorted(map(tuple, batch.collect()))


def test_replayed_upsert_batch_changes_nothing(spark, tmp_path):
    from halfstep.streaming import upserts
    table = str(tmp_path / "t")
    b0 = spark.createDataFrame([("a", "x", 5), ("b", "y", 2), ("a", "z", 3)], "id string, v string, seq bigint")
    b1 = spark.createDataFrame([("a", "old", 4), ("b", "new", 9)], "id string, v string, seq bigint")
    upserts.merge_batch(spark, table, b0, 0)
    upserts.merge_batch(spark, table, b1, 1)
    once = sorted(map(tuple, upserts.read_table(spark, table).collect()))
    upserts.merge_batch(spark, table, b1, 1)
    assert sorted(map(tuple, upserts.read_table(spark, table).collect())) == once
    assert once == [("a", "x", 5), ("b", "new", 9)]


def test_restart_from_a_stopped_streams_snapshot_equals_one_run(spark, landed, tmp_path):
    """A stopped run and a new one, seeded with its saved state, write each row of one run once."""
    from halfstep.operators import snapshots
    from halfstep.plans import stream_jobs as stream
    (rdir, rdf), (sdir, sdf) = landed["readings"], landed["sensors"]
    position = int(rdf.approxQuantile("seq", [0.5], 0.0)[0])
    first, second = (avs.StreamRun(*(str(tmp_path / part / name) for name in ("cp", "out", "rej"))) for part in ("first", "second"))
    avs.run_to_end(spark, rdir, sdir, first, upto=position)
    store = str(tmp_path / "store")
    snapshots.write(spark, store, stream.stopped_state(spark, first), parent_id=None, source_mark=position)
    state, saved = snapshots.load(spark, store)
    avs.run_to_end(spark, rdir, sdir, second, initial_state=state, after=saved["source_mark"])
    parts = [spark.read.schema(avs.OUTPUT_DDL).parquet(run.output).collect() for run in (first, second)]
    assert all(parts)
    batch = job.labelled_averages_frame(spark, job.stage(spark, rdf, sdf)).collect()
    assert sorted(map(tuple, parts[0] + parts[1])) == sorted(map(tuple, batch))


def test_many_sensors_share_a_state_record(spark, tmp_path):
    """Made-up logs: 3,000 sensors with two readings each, in two micro-batches."""
    from helpers import sensor
    ids = [f"s{k}" for k in range(3000)]
    paths = [str(tmp_path / name) for name in ("readings", "sensors")]
    log_frame(spark, [reading(3000 * (n + 1) + k, id, 1, k + 4.0 * n) for n in (0, 1) for k, id in enumerate(ids)]).coalesce(1).write.parquet(paths[0])
    log_frame(spark, [sensor(k, id, None, True, "C") for k, id in enumerate(ids)]).coalesce(1).write.parquet(paths[1])
    run = avs.StreamRun(str(tmp_path / "cp"), str(tmp_path / "out"), str(tmp_path / "rej"))
    avs.run_to_end(spark, *paths, run, slice_rows=4500)
    assert avs.last_batch(spark, run.checkpoint) >= 1
    for name in ("sensor", "average", "position"):
        records = spark.read.format("statestore").option("stateVarName", name).load(f"{run.checkpoint}/averages").count()
        assert 0 < records <= avs.ID_GROUPS
        assert avs.read_state(spark, run.checkpoint, name).select("id").distinct().count() == len(ids)
    averages = {r.id: r.value for r in avs.read_state(spark, run.checkpoint, "average").collect()}
    assert averages == {id: k + 2.0 for k, id in enumerate(ids)}


def test_slices_hold_a_row_for_each_group_of_sensors(spark, tmp_path):
    """Made-up logs: 6,000 readings of 2,000 sensors, each landed twice, cut into three slices of few rows."""
    from helpers import sensor
    ids = [f"s{k % 2000}" for k in range(6000)]
    paths = [str(tmp_path / name) for name in ("readings", "sensors")]
    readings = [reading(2000 + k, id, 2 ** 53 + 1, k / 8) for k, id in enumerate(ids)]
    log_frame(spark, readings[::-1] + readings).write.parquet(paths[0])
    log_frame(spark, [sensor(k, id, None, True, "C") for k, id in enumerate(ids[:2000])]).write.parquet(paths[1])
    run = avs.StreamRun(str(tmp_path / "cp"), str(tmp_path / "out"), str(tmp_path / "rej"))
    avs.run_to_end(spark, *paths, run, slice_rows=5000)
    slices = avs._numbered(spark, run.ordered_path, "above-")
    assert len(slices) == 3
    for begin in slices:
        assert spark.read.parquet(f"{run.ordered_path}/above-{begin}").count() <= avs.ID_GROUPS + avs.SLICE_FILES
    streamed = sorted(map(tuple, spark.read.schema(avs.OUTPUT_DDL).parquet(run.output).collect()))
    batch = job.labelled_averages_frame(spark, job.stage(spark, *[spark.read.parquet(path) for path in paths])).collect()
    assert len(streamed) == 6000 and streamed == sorted(map(tuple, batch))


def test_state_is_split_by_cores_not_by_shuffle_partitions(spark, tmp_path):
    """Made-up logs of one message each, in a session with many shuffle partitions."""
    log_frame(spark, [reading(2, "a", 2, 1.0)]).write.parquet(str(tmp_path / "readings"))
    log_frame(spark, [sensor(1, "a", "x", True, "C")]).write.parquet(str(tmp_path / "sensors"))
    run = avs.StreamRun(*(str(tmp_path / name) for name in ("cp", "out", "rej")))
    before, many = spark.conf.get(session.PARTITIONS), 1000
    spark.conf.set(session.PARTITIONS, str(many))
    try:
        with session.state_partitions(spark):
            parts = int(spark.conf.get(session.PARTITIONS))
        avs.run_to_end(spark, str(tmp_path / "readings"), str(tmp_path / "sensors"), run)
        assert spark.conf.get(session.PARTITIONS) == str(many)
    finally:
        spark.conf.set(session.PARTITIONS, before)
    assert parts == max(16, 2 * session.parallelism(spark)) < many
    for query in ("averages", "rejects"):
        assert {r.numPartitions for r in spark.read.format("state-metadata").load(f"{run.checkpoint}/{query}").collect()} == {parts}
    assert [r.value for r in spark.read.parquet(run.output).collect()] == [1.0]
