"""Read the two message logs and the saved-state tables with fixed schemas.

A log is any Parquet location holding ``seq BIGINT, received_at TIMESTAMP,
payload STRING``: a single file, a folder of files, or a folder that keeps
receiving files (read as a stream). Redelivered messages repeat a row with
the same ``seq``; they are one message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstep import schemas, session


def table_path(tables_dir: str, name: str) -> str:
    """Location of one named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str, *, stream: bool = False,
             max_files_per_trigger: int | None = None,
             after: int | None = None, upto: int | None = None) -> DataFrame:
    """A message log at ``path`` with the fixed log schema; nothing inferred.

    ``after`` and ``upto`` keep messages beyond the one and up to the other seq.

    In batch the rows are returned as landed (copies included); use
    :func:`distinct_messages` for one row per message. As a stream, each
    micro-batch holds the rows of newly landed files.
    """
    def span(log: DataFrame) -> DataFrame:
        log = log if after is None else log.where(F.col("seq") > after)
        return log if upto is None else log.where(F.col("seq") <= upto)

    if stream:
        reader = spark.readStream.schema(schemas.LOG_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if _is_file(spark, path):
            # A file stream watches a folder: watch the file's folder for that name.
            folder, name = path.rstrip("/").rsplit("/", 1)
            return span(reader.option("pathGlobFilter", name).parquet(folder))
        return span(reader.parquet(path))
    return span(spark.read.schema(schemas.LOG_SCHEMA).parquet(path))


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file, asked of the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.isFile(hpath))


def spread(log: DataFrame) -> DataFrame:
    """Spread a batch log over the cluster's cores when it has fewer splits.

    Parsing is the costly per-row step. A large log arrives in many splits and
    is parsed where it lies; one of fewer than eight splits would be parsed by as
    many tasks, so it is redistributed round-robin first. At most eight splits
    are moved, however large the cluster. Streams are left as they are.
    """
    if log.isStreaming:
        return log
    cores = session.parallelism(log.sparkSession)
    if log.rdd.getNumPartitions() >= min(cores, 8):
        return log
    return log.repartition(cores)


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per distinct ``seq``; copies of a message are identical."""
    return log.dropDuplicates(["seq"])


def source_readings(spark: SparkSession, tables_dir: str, *, stream: bool = False) -> DataFrame:
    """The reading log, one row per distinct message, values unchanged."""
    return distinct_messages(read_log(spark, table_path(tables_dir, schemas.READING_LOG), stream=stream))


def source_sensors(spark: SparkSession, tables_dir: str, *, stream: bool = False) -> DataFrame:
    """The configuration log, one row per distinct message, values unchanged."""
    return distinct_messages(read_log(spark, table_path(tables_dir, schemas.SENSOR_LOG), stream=stream))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_retired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outside list of retired sensor ids (may repeat ids)."""
    return read_table(spark, tables_dir, schemas.RETIRED).select("id", "retired_at", "note")


def copies_per_seq(log: DataFrame) -> DataFrame:
    """Per ``seq``: how many rows landed and their (shared) receive time."""
    return log.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"),
                                  F.min("received_at").alias("received_at"))
