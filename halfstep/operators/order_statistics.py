"""Exact middle values per id, however many rows one id has.

Values are counted first, then sorted over all tasks by (id, value). From the
number of rows that each task holds of an id follows the task, and in it the
row, where the middle value lies. No task holds more than its range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstep import session


def with_middle(spark: SparkSession, counted: DataFrame, value: str, name: str) -> DataFrame:
    """Rows (id, ``value``, n, ...) with ``name``, the k-th smallest value of their id.

    Each row stands for n equal values; k is half the number of the id's values, rounded up.
    """
    ranged = session.materialize(counted.repartitionByRange("id", value).withColumn("part", F.spark_partition_id()), spark, "ranged")
    whole = Window.partitionBy("id")
    parts = (ranged.groupBy("id", "part").agg(F.sum("n").alias("size"))
             .select("id", "part", "size", F.sum("size").over(whole.orderBy("part")).alias("upto"), F.ceil(F.sum("size").over(whole) / 2).alias("k")))
    holding = parts.where("k > upto - size and k <= upto").select("id", "part", (F.col("k") - F.col("upto") + F.col("size")).alias("k"))
    within = F.sum("n").over(Window.partitionBy("id", "part").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = (ranged.join(holding, ["id", "part"]).select("id", "k", "n", F.col(value).alias(name), within.alias("upto"))
              .where("k > upto - n and k <= upto").select("id", name))
    # By (id, part), so that an id with very many values is joined in many tasks.
    return ranged.join(parts.select("id", "part").join(middle, "id"), ["id", "part"]).drop("part")
