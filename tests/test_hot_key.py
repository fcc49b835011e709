"""A sensor carrying 100,000 readings is split into chunks and still folds exactly."""

import model
from helpers import T0, log_frame, sensor
from halfstep import schemas
from halfstep.plans import averaging_job as job
from pyspark.sql import functions as F


def test_hundred_thousand_readings_of_one_sensor(spark):
    n = 100_000
    # Made-up readings: one hot sensor with bursts of outliers, plus a quiet one.
    seq = F.col("id") * 10 + 100
    value = F.when(F.col("id") % 997 == 0, (F.col("id") % 13) * 1e6).otherwise(
        (F.col("id") * 7919 % 1000) / 10.0)
    sid = F.when(F.col("id") % 50 == 0, F.lit("quiet")).otherwise(F.lit("hot"))
    payload = F.format_string('{"id":"%s","timestamp":%d,"value":%s}', sid, F.col("id"),
                              value.cast("string"))
    readings = (spark.range(n).select(seq.alias("seq"), F.lit(T0).cast("timestamp").alias("received_at"),
                                      payload.alias("payload")))
    sensors = log_frame(spark, [sensor(5, "hot", "h", True, "C"), sensor(6, "quiet", "q", True, "F"),
                                sensor(300_005, "hot", "h", False, "C"),
                                sensor(400_005, "hot", "h2", True, "K")])
    staged = job.stage(spark, readings.select(*schemas.LOG_SCHEMA.names), sensors)
    labelled = job.label(spark, staged)
    assert labelled.hot.any and labelled.hot.count >= 1
    got = {r["seq"]: r["value"] for r in job.output_rows(job.averages(spark, labelled)).collect()}
    reading_rows = [(r["seq"], r["received_at"], r["payload"]) for r in readings.collect()]
    expected, _, _ = model.replay(model.distinct(reading_rows),
                                  model.distinct([tuple(r) for r in sensors.collect()]))
    assert len(got) == len(expected)
    assert all(model.same_float(got[e[0]], e[3]) for e in expected)


def test_a_burst_and_infinite_readings_stay_parallel(spark):
    """Made-up readings: nine of ten within a thousandth of the time, and values that never leave an average."""
    seqs = [*range(10, 1000, 10), *range(10 ** 6, 10 ** 6 + 900), *range(2 * 10 ** 6, 3 * 10 ** 6, 10 ** 4)]
    for wild in ({}, {700: "1e999"}, {40: "-1e999", 800: "1e999"}, {0: "1e999"}):
        readings = [(seq, T0, f'{{"id":"hot","timestamp":{i},"value":{wild.get(i, i * 37 % 101)}}}') for i, seq in enumerate(seqs)]
        sensors = [sensor(5, "hot", "h", True, "C"), sensor(2 * 10 ** 6 + 5, "hot", "h", True, "F")]
        staged = job.stage(spark, log_frame(spark, readings), log_frame(spark, sensors))
        folded = job.folded(spark, job.label(spark, staged, chunk_rows=250))
        got = {r["seq"]: r["value"] for r in job.output_rows(folded.rows).collect()}
        expected, _, _ = model.replay(model.distinct(readings), model.distinct(sensors))
        assert len(got) == len(expected) == len(seqs)
        assert all(model.same_float(got[e[0]], e[3]) for e in expected)
        chunks = folded.chunks.collect()
        assert sum(c["rows"] for c in chunks) == len(seqs) and max(c["rows"] for c in chunks) < 1.3 * len(seqs) / len(chunks)
        # About 60 halvings make two averages meet.
        assert max(c["recomputed"] for c in chunks) < 70
