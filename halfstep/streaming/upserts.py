"""Keyed upsert tables maintained by streaming queries (``foreachBatch``).

A table is a folder of versions ``v=<batch id>``; version ``b`` is the merge
of the newest version below ``b`` with the winners of micro-batch ``b``
(greatest seq per key). Replaying a batch rebuilds the same version from the
same inputs, so a restart changes nothing. Readers take the newest version.
Rows are never deleted, and a row with a lower seq than the stored one
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _versions(spark: SparkSession, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_per_key(df: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """One row per key: the row with the greatest ``order`` (partially aggregated)."""
    cols = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
            .select(key, "_r.*"))


def merge_batch(spark: SparkSession, table: str, batch: DataFrame, batch_id: int,
                key: str = "id", order: str = "seq") -> None:
    """Merge one micro-batch into the versioned table at ``table``."""
    older = [v for v in _versions(spark, table) if v < batch_id]
    merged = batch
    if older:
        merged = read_version(spark, table, older[-1]).unionByName(batch)
    (latest_per_key(merged, key, order).write.mode("overwrite")
     .parquet(f"{table.rstrip('/')}/v={batch_id}"))


def read_version(spark: SparkSession, table: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{table.rstrip('/')}/v={version}")


def read_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest version of an upsert table (None before the first batch)."""
    versions = _versions(spark, table)
    return read_version(spark, table, versions[-1]) if versions else None


def start_upsert(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str, *,
                 key: str = "id", order: str = "seq", available_now: bool = True):
    """Start a query that merges every micro-batch of ``stream`` into ``table``."""
    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, table, batch, batch_id, key, order)
    w = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()
