"""The batch job: from both raw message logs to labelled running averages.

decode both logs (rejects to a quarantine) -> merge into one seq-ordered
event table (materialized once below the checkpoint root) -> plan chunks of
hot ids -> configuration in force per event (one shuffle on (id, chunk)) ->
keep readings of enabled sensors -> fold the running average in the same
partitions -> label with the unit and name in force.

The same plan restarts from saved state: configuration and averages become
seed events at the snapshot's source mark and only later messages are read.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstep import schemas, session
from halfstep.operators import asof, decode, events, fold, hotkeys
from halfstep.sources import logs


@dataclass
class Labelled:
    """Distinct events with their configuration in force, and the chunk plan."""
    events: DataFrame
    hot: hotkeys.HotKeys

    def readings(self) -> DataFrame:
        return asof.readings_in_force(self.events)


def stage(spark: SparkSession, reading_log: DataFrame, sensor_log: DataFrame) -> DataFrame:
    """Decode both logs once and keep the result below the checkpoint root.

    Every later step (events, quarantine, counts) reads this table, so the
    JSON parse runs once per landed row and the lineage is cut here.
    """
    return session.materialize(
        decode.classify_both(logs.spread(reading_log), sensor_log), spark, "staged")


def stage_tables(spark: SparkSession, tables_dir: str, after: int | None = None) -> DataFrame:
    """:func:`stage` for the two logs of a tables folder.

    ``after`` leaves out messages up to that seq before they are parsed, so the
    scan skips row groups that hold nothing later.
    """
    return stage(spark, logs.read_log(spark, logs.table_path(tables_dir, schemas.READING_LOG), after=after),
                 logs.read_log(spark, logs.table_path(tables_dir, schemas.SENSOR_LOG), after=after))


def label_events(spark: SparkSession, ev: DataFrame, *, chunk_rows: int | None = None) -> Labelled:
    """Label an already merged event table (EVENT_COLUMNS plus any extra columns)."""
    hot = hotkeys.plan(spark, ev, chunk_rows=chunk_rows)
    return Labelled(asof.label_events(spark, hotkeys.with_chunks(ev, hot), hot), hot)


def label(spark: SparkSession, staged: DataFrame, *,
          seeds: DataFrame | None = None, after: int | None = None,
          chunk_rows: int | None = None) -> Labelled:
    """Label every distinct valid event with its configuration in force.

    ``staged``: the output of :func:`stage`. ``after``: only messages with a
    greater seq are read (a restart's mark). ``seeds``: seed events (see
    :func:`events.seed_events`) placed at the mark.
    """
    readings = decode.staged_valid_readings(staged)
    sensors = decode.staged_valid_sensors(staged)
    if after is not None:
        readings = readings.filter(F.col("seq") > F.lit(after))
        sensors = sensors.filter(F.col("seq") > F.lit(after))
    ev = events.merge(readings, sensors, seeds)
    hot = hotkeys.plan(spark, ev, chunk_rows=chunk_rows)
    ev = hotkeys.with_chunks(ev, hot)
    return Labelled(asof.label_events(spark, ev, hot), hot)


def averages(spark: SparkSession, labelled: Labelled, *, key_cols=("id",), extra_cols=()) -> DataFrame:
    """Accepted readings with the running average ``avg`` (and seed rows)."""
    return folded(spark, labelled, key_cols=key_cols, extra_cols=extra_cols).rows


def folded(spark: SparkSession, labelled: Labelled, *, key_cols=("id",), extra_cols=()) -> fold.Folded:
    """The rows of :func:`averages`, and how the fold went for each chunk of a hot id.

    Only the columns the fold and the published rows need travel through the
    Python scan: id, chunk, seq, rank, kind, value, bound, hot, timestamp and
    the unit and name in force.
    """
    ev = labelled.events
    is_accepted = ((F.col("kind") == schemas.KIND_READING)
                   & F.coalesce(F.col("cfg.enabled"), F.lit(False)))
    rows = ev.filter(is_accepted | (F.col("kind") == schemas.KIND_SEED_AVERAGE)).select(
        "id", "chunk", "seq", "rank", "kind", "value", "bound", "hot", "timestamp",
        F.col("cfg.unit").alias("cfg_unit"), F.col("cfg.name").alias("cfg_name"),
        *extra_cols)
    if "unit" in key_cols:
        rows = rows.withColumn("unit", F.col("cfg_unit"))
    return fold.running_average(spark, rows, key_cols=key_cols, any_hot=labelled.hot.any)


def output_rows(folded: DataFrame) -> DataFrame:
    """The published result: one row per accepted reading."""
    return (folded.filter(F.col("kind") == schemas.KIND_READING)
            .select("seq", "id", "timestamp", F.col("avg").alias("value"),
                    F.col("cfg_unit").alias("unit"), F.col("cfg_name").alias("name")))


def labelled_averages_frame(spark: SparkSession, staged: DataFrame, **kw) -> DataFrame:
    """Labelled running averages of staged logs, from empty state unless seeded."""
    return output_rows(averages(spark, label(spark, staged, **kw)))


def run(spark: SparkSession, readings_path: str, sensors_path: str, output_path: str,
        rejects_path: str) -> DataFrame:
    """Run the batch job: write the output rows and the quarantine; return the output."""
    for name, value in (("readings_path", readings_path), ("sensors_path", sensors_path),
                        ("output_path", output_path), ("rejects_path", rejects_path)):
        if not value:
            raise ValueError(f"missing argument: {name}")
    staged = stage(spark, logs.read_log(spark, readings_path), logs.read_log(spark, sensors_path))
    decode.staged_rejects(staged).write.mode("errorifexists").parquet(rejects_path)
    out = labelled_averages_frame(spark, staged)
    out.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def main(argv=None) -> None:
    """Command line: --readings --sensors --output --rejects (all required)."""
    p = argparse.ArgumentParser(description="Labelled running averages from two message logs")
    for a in ("--readings", "--sensors", "--output", "--rejects"):
        p.add_argument(a, required=True)
    args = p.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    run(spark, args.readings, args.sensors, args.output, args.rejects)


if __name__ == "__main__":
    main()
