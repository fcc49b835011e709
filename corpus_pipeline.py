"""From raw documents to training shards, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept; benchmark items and labels come from the tables folder.
Stages hand on the columns they get, and the last adds ``shard``. They treat
nulls, empty texts, repeated rows and empty tables as their operators do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstep.llm import decontaminate, mix_sources, near_duplicates, quality_model, shards
from halfstep.llm.tables import small_or_shuffled
from halfstep.session import materialize


def without(spark: SparkSession, docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``ids``."""
    gone = small_or_shuffled(materialize(ids.select(F.col("doc_id").alias("_gone")).distinct(), spark, "removed"))
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality network does not reject."""
    return quality_model.good_documents(docs, quality_model.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near-duplicates: the one with the smallest doc_id."""
    return without(spark, docs, near_duplicates.near_duplicates(spark, docs).where("not kept"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = decontaminate.contamination(spark, docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return without(spark, docs, found.where("n_hit > 0"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of sources: each document as often as the mix takes it."""
    return mix_sources.mixed_documents(spark, docs)


def in_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with the shard that holds them."""
    return shards.sharded(spark, docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed),
    ("sharding", in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each result saved before the next begins."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), spark, name.replace(" ", "_"))
    return docs
