"""Session settings the jobs rely on and the shared scratch location.

Intermediate tables are written below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never to a machine-local temporary folder, so that
they survive the loss of an executor and cut long lineages.
"""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

#: Where :func:`materialize` has saved which table.
_saved: WeakKeyDictionary = WeakKeyDictionary()

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PARTITIONS = "spark.sql.shuffle.partitions"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    ``spark.checkpoint.dir`` when the session names one, or the context's
    checkpoint folder. Only a session on one machine may do without: it uses a
    ``_halfstep_scratch`` folder inside its warehouse location.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share; "
                             "intermediate tables and streaming checkpoints go there")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_halfstep_scratch"
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one intermediate."""
    return f"{checkpoint_root(spark)}/halfstep-{uuid.uuid4().hex}/{name}"


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Stateful processors with several state variables need RocksDB state."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, "") != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)
    spark.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
        "true")


@contextmanager
def state_partitions(spark: SparkSession):
    """Queries with keyed state that start in this block split it by cores, never into more parts than a shuffle has.

    Each part costs a store to open and to commit in every micro-batch, and a
    Python worker where the state is kept by one. A checkpoint keeps its number
    of parts, so there are some even where few cores are known yet.
    """
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(min(int(before), max(16, 2 * parallelism(spark)))))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)


def parallelism(spark: SparkSession) -> int:
    """Cores the job can count on, used to size chunks of hot keys."""
    try:
        return max(1, int(spark.sparkContext.defaultParallelism))
    except Exception:
        return 8


def materialize(df, spark: SparkSession, name: str, partition_by: list[str] | None = None, rows_per_file: int = 0):
    """Write ``df`` as Parquet below the checkpoint root and read it back.

    Used where a costly intermediate (decoded messages) feeds several jobs:
    it is computed once, its lineage is cut, and later scans read only the
    columns they need. With ``partition_by`` rows lie in a folder for each value of
    those columns, and ``rows_per_file`` keeps files small enough to be read by several
    tasks (0: no limit). The shuffle files of the write go with it, since nothing
    reads them again.
    """
    path = scratch_path(spark, name)
    before = spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path, partitionBy=partition_by)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    saved = spark.read.parquet(path)
    _saved[saved] = path
    return saved


def discard(saved) -> None:
    """Delete the files of a table that :func:`materialize` returned.

    To be called once everything that was read from it is saved itself, so that no
    lost task needs it again.
    """
    spark, path = saved.sparkSession, _saved.pop(saved)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
