"""Repair quarantined readings and correct the published results that they change."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstep import schemas, session
from halfstep.operators import decode
from halfstep.plans import averaging_job as job

_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


class Replayed(NamedTuple):
    """Corrections (output rows and ``change``), the whole corrected output, and what stays in quarantine."""
    corrections: DataFrame
    output: DataFrame
    rejects: DataFrame


def repaired_readings(staged: DataFrame) -> DataFrame:
    """Rejected readings that become valid once numbers sent as text are numbers and timestamps lose their fraction.

    A timestamp with an exponent is not repaired, nor is one of more than 38 digits.
    """
    body = F.try_parse_json("payload")

    def sent(field: str) -> tuple[F.Column, F.Column]:
        found = F.try_variant_get(body, f"$.{field}", "variant")
        return F.schema_of_variant(found).alias(f"{field}_type"), F.try_variant_get(body, f"$.{field}", "string").alias(f"{field}_text")

    # Other reasons mean that the message is no single object or has no usable id.
    broken = staged.where((F.col("log") == "readings") & (F.col("reason").startswith("timestamp is") | F.col("reason").startswith("value is")))
    rows = broken.dropDuplicates(["seq"]).select("seq", "received_at", "id", "value", *sent("timestamp"), *sent("value"))
    kind, text = F.col("timestamp_type"), F.col("timestamp_text")
    plain = text.rlike(_JSON_NUMBER) & ~text.rlike("[eE]")
    whole = (F.when(kind.startswith("DECIMAL") & text.contains("E"), "0")    # how decimals near zero are written
             .when((kind == "BIGINT") | kind.startswith("DECIMAL") | ((kind == "STRING") & plain), F.substring_index(text, ".", 1)))
    kind, text = F.col("value_type"), F.col("value_text")
    number = (F.when(kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"), F.col("value"))
              .when((kind == "STRING") & text.rlike(_JSON_NUMBER), text.try_cast("double")))
    fixed = rows.select("seq", "received_at", "id", whole.try_cast("bigint").alias("timestamp"), number.alias("value"))
    return fixed.where("timestamp is not null and value is not null")


def merged(published: DataFrame, corrections: DataFrame) -> DataFrame:
    """Published output with the corrected rows in place; merging the same ones again changes nothing."""
    return published.join(corrections.select("seq"), "seq", "left_anti").unionByName(corrections.select(schemas.OUTPUT_COLUMNS))


def replayed(spark: SparkSession, staged: DataFrame, published: DataFrame) -> Replayed:
    """Puts repaired readings at their place in history. Only the sensors that sent them are computed anew."""
    repaired = session.materialize(repaired_readings(staged), spark, "repaired")
    ids = repaired.select("id").distinct()
    history = staged.where("reason is null").join(ids, "id", "left_semi")
    history = session.materialize(history.unionByName(repaired.withColumn("log", F.lit("readings")), allowMissingColumns=True), spark, "history")
    before = published.select("seq", F.col("value").alias("before"), F.lit(True).alias("there"))
    both = job.labelled_averages_frame(spark, history).join(before, "seq", "left")
    changed = both.where(F.col("there").isNull() | ~F.col("value").eqNullSafe(F.col("before")))
    corrections = session.materialize(changed.select(*schemas.OUTPUT_COLUMNS, F.when(F.col("there"), "changed").otherwise("added").alias("change")), spark, "corrections")
    left = decode.staged_rejects(staged).join(repaired.select("seq", F.lit("readings").alias("log")), ["log", "seq"], "left_anti")
    return Replayed(corrections, merged(published, corrections), left)


def replay_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair quarantined readings; returns the results that this adds or changes.

    The corrected output and what is left of the quarantine are written below the checkpoint root.
    """
    staged = job.stage_tables(spark, tables_dir)
    published = session.materialize(job.labelled_averages_frame(spark, staged), spark, "published")
    done = replayed(spark, staged, published)
    session.materialize(done.output, spark, "corrected")
    session.materialize(done.rejects.select(schemas.REJECT_COLUMNS), spark, "quarantine")
    return done.corrections
