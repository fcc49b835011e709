"""Ingestion times on a stream, for monitoring only."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstep.streaming import averaging_stream as avs

STAMPED_DDL = "seq bigint, kind string, id string, ingest_ts timestamp"


def stamped(spark: SparkSession, run: avs.StreamRun) -> DataFrame:
    """The rows that a stamping stream has written."""
    return spark.read.schema(STAMPED_DDL).parquet(run.output)


def start_stamping(spark: SparkSession, readings_path: str, sensors_path: str, run: avs.StreamRun, *,
                   not_before: dt.datetime | None = None, available_now: bool = True) -> StreamingQuery:
    """Write every valid message of both logs once, with the time at which its micro-batch began.

    Spark saves that time with the micro-batch, so one that is repeated keeps it. A
    restarted stream goes on from the greatest time already written (or
    ``not_before``), even on a machine whose clock is behind.
    """
    try:
        last = stamped(spark, run).agg(F.max("ingest_ts")).first()[0]
    except AnalysisException:
        last = None    # nothing written yet
    staged = avs.staged_stream(spark, readings_path, sensors_path).where("reason is null").dropDuplicates(["seq"])
    now = F.greatest(F.current_timestamp(), F.lit(last).cast("timestamp"), F.lit(not_before).cast("timestamp"))
    rows = staged.select("seq", F.when(F.col("log") == "readings", "reading").otherwise("sensor").alias("kind"), "id", now.alias("ingest_ts"))
    writer = rows.writeStream.format("parquet").option("checkpointLocation", run.checkpoint).option("path", run.output)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
