"""Saved state as tables: load, prune, diff and write snapshots.

A snapshot store is a folder with three tables: ``saved_sensors`` (snapshot_id,
id, name, enabled, unit, last_seq), ``saved_averages`` (snapshot_id, id,
value, last_seq) and ``snapshot_manifest`` (snapshot_id, parent_id,
created_at, status, source_mark, format_version, key_columns). A snapshot may
be loaded only when its manifest row exists with status ``complete``; the
manifest row is written after both state tables, so a snapshot whose writer
died part-way is never loaded.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstep import schemas, session
from halfstep.sources import logs

MANIFEST_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("source_mark", T.LongType()),
    T.StructField("format_version", T.IntegerType()),
    T.StructField("key_columns", T.ArrayType(T.StringType())),
])


class SnapshotError(ValueError):
    """Raised for unknown or incomplete snapshots."""


def manifest(spark: SparkSession, store: str) -> DataFrame:
    return logs.read_table(spark, store, schemas.MANIFEST)


def complete_snapshots(spark: SparkSession, store: str) -> list:
    """Complete manifest rows, newest (greatest source_mark) first.

    The manifest holds one row per snapshot ever taken, so it is read on the
    driver.
    """
    rows = (manifest(spark, store).filter(F.col("status") == "complete")
            .select("snapshot_id", "parent_id", "source_mark", "created_at", "key_columns").collect())
    return sorted(rows, key=lambda r: (r["source_mark"] is None, -(r["source_mark"] or 0)))


def latest_complete(spark: SparkSession, store: str):
    """The complete snapshot with the greatest source_mark."""
    rows = complete_snapshots(spark, store)
    if not rows:
        raise SnapshotError(f"no complete snapshot in {store}")
    return rows[0]


def resolve(spark: SparkSession, store: str, snapshot_id: str | None = None):
    """The manifest row of a loadable snapshot; refuses unknown or incomplete ones."""
    if snapshot_id is None:
        return latest_complete(spark, store)
    rows = (manifest(spark, store).filter(F.col("snapshot_id") == snapshot_id)
            .select("snapshot_id", "parent_id", "status", "source_mark", "created_at", "key_columns").collect())
    if not rows:
        raise SnapshotError(f"unknown snapshot {snapshot_id}")
    if rows[0]["status"] != "complete":
        raise SnapshotError(f"snapshot {snapshot_id} is {rows[0]['status']}, not complete")
    return rows[0]


def saved_sensors(spark: SparkSession, store: str, snapshot_id: str) -> DataFrame:
    return (logs.read_table(spark, store, schemas.SAVED_SENSORS)
            .filter(F.col("snapshot_id") == snapshot_id)
            .select("id", "name", "enabled", "unit", "last_seq")
            .dropDuplicates(["id"]))


def saved_averages(spark: SparkSession, store: str, snapshot_id: str) -> DataFrame:
    return (logs.read_table(spark, store, schemas.SAVED_AVERAGES)
            .filter(F.col("snapshot_id") == snapshot_id)
            .select("id", "value", "last_seq")
            .dropDuplicates(["id"]))


def combine(sensors: DataFrame, averages: DataFrame) -> DataFrame:
    """One row per id of either side, in the state layout (STATE_COLUMNS)."""
    s = sensors.select("id", "name", "enabled", "unit",
                       F.col("last_seq").alias("sensor_seq"), F.lit(True).alias("_s"))
    a = averages.select("id", F.col("value").alias("average"),
                        F.col("last_seq").alias("average_seq"), F.lit(True).alias("_a"))
    return (s.join(a, "id", "full_outer")
            .select("id", F.coalesce("_s", F.lit(False)).alias("has_sensor"),
                    "name", "enabled", "unit", "sensor_seq",
                    F.coalesce("_a", F.lit(False)).alias("has_average"),
                    "average", "average_seq"))


def load(spark: SparkSession, store: str, snapshot_id: str | None = None) -> tuple[DataFrame, object]:
    """(state rows, manifest row) of a loadable snapshot, checked before any state is read."""
    m = resolve(spark, store, snapshot_id)
    sid = m["snapshot_id"]
    if list(m["key_columns"]) != ["id"]:
        raise SnapshotError(f"snapshot {sid} has averages by {m['key_columns']}; load_tables reads it")
    return combine(saved_sensors(spark, store, sid), saved_averages(spark, store, sid)), m


def sensor_side(state: DataFrame) -> DataFrame:
    """The configuration rows of a state table: id, name, enabled, unit, last_seq."""
    return state.filter("has_sensor").select(
        "id", "name", "enabled", "unit", F.col("sensor_seq").alias("last_seq"))


def average_side(state: DataFrame) -> DataFrame:
    """The average rows of a state table: id, value, last_seq."""
    return state.filter("has_average").select(
        "id", F.col("average").alias("value"), F.col("average_seq").alias("last_seq"))


def live(rows: DataFrame, retired: DataFrame) -> DataFrame:
    """Rows whose id the retired list does not name (exact text).

    The retired list grows with the number of sensors; Catalyst broadcasts it
    only while its statistics fit the broadcast threshold.
    """
    return rows.join(retired.select("id"), "id", "left_anti")


def removed(rows: DataFrame, retired: DataFrame) -> DataFrame:
    """Rows whose id the retired list names, with the earliest retired_at."""
    first = retired.groupBy("id").agg(F.min("retired_at").alias("retired_at"))
    return rows.join(first, "id", "inner")


def write(spark: SparkSession, store: str, state: DataFrame, *, parent_id: str | None,
          source_mark: int | None, snapshot_id: str | None = None) -> dict:
    """Write ``state`` as a new snapshot in ``store``; see :func:`write_tables`."""
    state = session.materialize(state, spark, "state")
    return write_tables(spark, store, sensor_side(state), average_side(state), parent_id=parent_id,
                        source_mark=source_mark, snapshot_id=snapshot_id)


def write_tables(spark: SparkSession, store: str, sensors: DataFrame, averages: DataFrame, *, parent_id: str | None,
                 source_mark: int | None, snapshot_id: str | None = None, key_columns: Sequence[str] = ("id",)) -> dict:
    """Write both state tables as a new snapshot; the manifest row goes last.

    ``averages`` has one row per ``key_columns``. Refuses to overwrite: every write
    targets a new ``snapshot_id=...`` folder with ``errorifexists``. Returns the new
    manifest row as a dict.
    """
    sid = snapshot_id or str(uuid.uuid4())
    base = store.rstrip("/")
    for name, rows in ((schemas.SAVED_SENSORS, sensors), (schemas.SAVED_AVERAGES, averages)):
        rows.write.mode("errorifexists").parquet(f"{base}/{name}.parquet/snapshot_id={sid}")
    row = {"snapshot_id": sid, "parent_id": parent_id,
           "created_at": dt.datetime.now(dt.timezone.utc), "status": "complete",
           "source_mark": source_mark, "format_version": schemas.FORMAT_VERSION,
           "key_columns": list(key_columns)}
    # The folder name carries snapshot_id, as for the state tables.
    (spark.createDataFrame([row], MANIFEST_SCHEMA).drop("snapshot_id").coalesce(1)
     .write.mode("errorifexists").parquet(f"{base}/{schemas.MANIFEST}.parquet/snapshot_id={sid}"))
    return row


def load_tables(spark: SparkSession, store: str, snapshot_id: str, key_columns: Sequence[str]) -> tuple[DataFrame, DataFrame, object]:
    """(configuration, averages, manifest row) of a loadable snapshot whose averages have these key columns."""
    m = resolve(spark, store, snapshot_id)
    if list(m["key_columns"]) != list(key_columns):
        raise SnapshotError(f"snapshot {snapshot_id} is keyed by {m['key_columns']}, not by {list(key_columns)}")
    averages = (logs.read_table(spark, store, schemas.SAVED_AVERAGES).filter(F.col("snapshot_id") == snapshot_id)
                .select(*key_columns, "value", "last_seq").dropDuplicates(list(key_columns)))
    return saved_sensors(spark, store, snapshot_id), averages, m


def read_store_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A table of a store written by :func:`write` (partitioned by snapshot_id)."""
    return spark.read.option("basePath", f"{store.rstrip('/')}/{name}.parquet").parquet(
        f"{store.rstrip('/')}/{name}.parquet")


def diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per id present in either state: 'added', 'removed' or 'changed'; equal ids omitted.

    Comparisons are null-safe; Spark's equality treats NaN as equal to NaN.
    The seq columns are not compared.
    """
    cols = ["has_sensor", "name", "enabled", "unit", "has_average", "average"]
    o = old.select("id", *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_o"))
    n = new.select("id", *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_n"))
    j = o.join(n, "id", "full_outer")
    same = None
    for c in cols:
        eq = F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
        same = eq if same is None else same & eq
    change = (F.when(F.col("_o").isNull(), F.lit("added"))
              .when(F.col("_n").isNull(), F.lit("removed"))
              .when(~same, F.lit("changed")))
    return j.select("id", change.alias("change")).filter(F.col("change").isNotNull())
