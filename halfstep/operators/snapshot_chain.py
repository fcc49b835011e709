"""Snapshots that hold only what changed since the one before.

A store of such snapshots has two tables. ``state_changes`` (snapshot_id, removed
and the columns of a state) has a row for each id whose saved state differs from
the previous snapshot's. ``change_manifest`` (snapshot_id, parent_id, day,
source_mark, created_at) has a row for each finished snapshot. It is written last,
so the changes of a writer that died part-way belong to no snapshot.

The first snapshot follows the empty state, or a full snapshot of the same store.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstep import schemas, session
from halfstep.operators import snapshots
from halfstep.sources import logs

CHANGES, MANIFEST = "state_changes", "change_manifest"
MANIFEST_DDL = "snapshot_id string, parent_id string, day date, source_mark bigint, created_at timestamp"
_VALUES = [c for c in schemas.STATE_COLUMNS if c != "id"]


class Night(NamedTuple):
    """The end of a day, and the greatest seq received until then."""
    day: dt.date
    mark: int


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids whose state differs, with the new state; ``removed`` if there is none any more. NaN equals NaN."""
    old = before.select("id", F.struct(*_VALUES).alias("old"))
    new = after.select("id", F.struct(*_VALUES).alias("new"))
    removed = F.col("new").isNull()
    kept = [F.coalesce(F.col(f"new.{c}"), F.lit(False)).alias(c) if c.startswith("has_") else F.col(f"new.{c}") for c in _VALUES]
    return old.join(new, "id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).select("id", removed.alias("removed"), *kept)


def append(spark: SparkSession, store: str, changed: DataFrame, nights: Sequence[Night], parent_id: str | None = None) -> list[str]:
    """Save each night's changes as a snapshot of its own, the first one following ``parent_id``; returns their ids.

    ``changed`` has the columns of :func:`changes` and ``day``. Nights without any change get a snapshot too.
    """
    ids = [str(uuid.uuid4()) for _ in nights]
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(i, parent, night.day, night.mark, now) for i, parent, night in zip(ids, [parent_id, *ids], nights)]
    manifest = spark.createDataFrame(rows, MANIFEST_DDL)
    (changed.join(F.broadcast(manifest.select("day", "snapshot_id")), "day").drop("day").hint("rebalance", "snapshot_id")
     .write.mode("append").partitionBy("snapshot_id").parquet(logs.table_path(store, CHANGES)))
    manifest.coalesce(1).write.mode("append").parquet(logs.table_path(store, MANIFEST))
    return ids


def save(spark: SparkSession, store: str, state: DataFrame, night: Night, parent_id: str | None = None) -> str:
    """Save a whole state as the changes since ``parent_id`` (None: since the empty state); returns the snapshot's id."""
    before = spark.createDataFrame([], schemas.STATE_SCHEMA) if parent_id is None else load(spark, store, parent_id)
    changed = session.materialize(changes(before, state).withColumn("day", F.lit(night.day)), spark, "changes")
    return append(spark, store, changed, [night], parent_id)[0]


def _saved_changes(spark: SparkSession, store: str) -> DataFrame:
    schema = spark.createDataFrame([], schemas.STATE_SCHEMA).withColumns({"removed": F.lit(False), "snapshot_id": F.lit("")}).schema
    return spark.read.schema(schema).parquet(logs.table_path(store, CHANGES))


def history(spark: SparkSession, store: str) -> DataFrame:
    """The changes of all finished snapshots with the day that each one closes."""
    finished = logs.read_table(spark, store, MANIFEST).select("snapshot_id", "day")
    return _saved_changes(spark, store).join(F.broadcast(finished), "snapshot_id").select("day", "id", "removed", *_VALUES)


def load(spark: SparkSession, store: str, snapshot_id: str) -> DataFrame:
    """The full state of a snapshot: each id's newest row in the chain that leads to it.

    The manifest has one row for each snapshot, so the chain is followed on the driver.
    """
    parents = {row.snapshot_id: row.parent_id for row in logs.read_table(spark, store, MANIFEST).collect()}
    chain, at = [], snapshot_id
    while at in parents:
        chain.append(at)
        at = parents[at]
    if at is not None:
        full = snapshots.load(spark, store, at)[0].withColumns({"removed": F.lit(False), "age": F.lit(len(chain))})
        if not chain:
            return full.drop("removed", "age")
    ages = spark.createDataFrame(list(zip(chain, range(len(chain)))), "snapshot_id string, age int")
    rows = _saved_changes(spark, store).where(F.col("snapshot_id").isin(chain)).join(F.broadcast(ages), "snapshot_id").drop("snapshot_id")
    if at is not None:
        rows = rows.unionByName(full)
    newest = rows.groupBy("id").agg(F.min_by(F.struct("removed", *_VALUES), "age").alias("s"))
    return newest.where("not s.removed").select("id", *(f"s.{c}" for c in _VALUES))


def merge(spark: SparkSession, store: str, snapshot_id: str) -> dict:
    """Write the state of a snapshot as a full one, from which later changes can go on; returns its manifest row."""
    mark = logs.read_table(spark, store, MANIFEST).where(F.col("snapshot_id") == snapshot_id).first().source_mark
    return snapshots.write(spark, store, load(spark, store, snapshot_id), parent_id=snapshot_id, source_mark=mark)
