"""Finding benchmark passages in documents with a distributed positional index.

The index stores where each term of the benchmark stands in the documents. A
term is a word with its successor, so that even common words make short lists.
Every posting of an item's term says where the item would begin. Places on
which enough postings agree are those where an item may lie over a document;
there the words are compared.
Everything is a DataFrame operation.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstep.llm.tables import small_or_shuffled
from halfstep.session import materialize

WINDOW = 10


def words(text: Column) -> Column:
    """Words of digits, letters and whatever lies beyond ASCII, with A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def terms(found: Column) -> Column:
    """A 64-bit hash of every word with its successor; a lone word is a term by itself."""
    return F.when(F.size(found) < 2, F.transform(found, lambda a: F.xxhash64(a))).otherwise(
        F.zip_with(F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0))), F.slice(found, 2, F.greatest(F.size(found) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b)))


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def postings(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(key, term, place) for every place in ``docs`` of a term in ``vocabulary``."""
    tokens = docs.select(_key().alias("key"), words(F.col("text")).alias("words")).select("key", F.posexplode(terms(F.col("words"))).alias("place", "term"))
    return tokens.join(small_or_shuffled(vocabulary), "term")


def lone_words(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The same for terms that are single words."""
    tokens = docs.select(_key().alias("key"), F.posexplode(words(F.col("text"))).alias("place", "word"))
    return tokens.select("key", "place", F.xxhash64("word").alias("term")).join(small_or_shuffled(vocabulary), "term")


def alignments(index: DataFrame, items: DataFrame, near: int) -> DataFrame:
    """(key, item, shift): word 0 of the item would stand at word ``shift`` of the document.

    The shift is negative where a document begins inside an item. At least
    ``near`` terms fit there, or as many as a window has if those are fewer.
    """
    least = F.greatest(F.least(F.size("terms"), F.lit(WINDOW - 1), F.lit(near)), F.lit(1))
    places = materialize(items.select("item", least.alias("least"), F.posexplode("terms").alias("at", "term")), items.sparkSession, "places")
    # Dealt by document first, so that the postings' many shifts are counted where they arise.
    return (index.repartition("key").join(small_or_shuffled(places), "term")
            .groupBy("key", "item", (F.col("place") - F.col("at")).alias("shift"), "least").agg(F.count("*").alias("n"))
            .where("n >= least").select("key", "item", "shift"))


def contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, near: int = 8) -> DataFrame:
    """For each row of ``docs``: n_words, words hit, and the benchmark items found.

    A window is ten consecutive words of an item, or all words of a shorter
    one. A word inside any occurrence of a window is hit. ``n_near`` counts
    items that stand close by without a full window: at one place at least
    ``near`` of their terms fit. Null and empty texts have no words; items
    without words are never found. Repeated rows give repeated results, and
    items with equal ids count as one. Only doc_id, text and item_id are read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    items = materialize(items.select(F.xxhash64("item_id", "words").alias("item"), "item_id", F.size("words").alias("length"), terms(F.col("words")).alias("terms")), spark, "items")
    longer = items.where("length > 1")
    index = postings(docs, longer.select(F.explode("terms").alias("term")).distinct())
    lone = items.where("length = 1")
    if lone.count():
        index = index.unionByName(lone_words(docs, lone.select(F.explode("terms").alias("term")).distinct()))
    index = materialize(index, spark, "postings")
    found = alignments(index, items, near).join(small_or_shuffled(items), "item").groupBy("key").agg(
        F.collect_list(F.struct("item_id", "shift", "length", "terms")).alias("found"))
    found = small_or_shuffled(materialize(found, spark, "alignments"), 20_000)

    def checked(place: Column) -> Column:
        """An item over a document: starts of windows that fit, their length, and how many terms fit."""
        own = terms(F.transform(F.sequence(F.lit(0), place["length"] - 1), lambda k: F.get("words", place["shift"] + k)))
        fits = F.zip_with(place["terms"], own, lambda a, b: F.coalesce(a == b, F.lit(False)))
        size = F.least(place["length"], F.lit(WINDOW))
        starts = F.filter(F.sequence(F.lit(0), place["length"] - size), lambda s: F.forall(F.slice(fits, s + 1, F.greatest(size - 1, F.lit(1))), lambda x: x))
        return F.struct(place["item_id"].alias("item_id"), F.transform(starts, lambda s: place["shift"] + s).alias("starts"), size.alias("size"),
                        F.size(F.filter(fits, lambda x: x)).alias("n_fit"))

    hit = F.filter("checked", lambda c: F.size(c["starts"]) > 0)
    places = F.flatten(F.transform(hit, lambda c: F.flatten(F.transform(c["starts"], lambda s: F.sequence(s, s + c["size"] - 1)))))
    names = F.array_sort(F.array_distinct(F.transform(hit, lambda c: c["item_id"])))
    close = F.array_distinct(F.transform(F.filter("checked", lambda c: (F.size(c["starts"]) == 0) & (c["n_fit"] >= near)), lambda c: c["item_id"]))
    # Words pass through a generator, or a later selection of columns could make Spark split the text anew for every word compared.
    joined = (docs.withColumn("key", _key()).join(found, "key", "left").select("doc_id", "found", F.explode(F.array(words(F.col("text")))).alias("words"))
              .select("doc_id", F.size("words").cast("long").alias("n_words"), F.transform("found", checked).alias("checked"))
              .select("doc_id", "n_words", F.coalesce(F.size(F.array_distinct(places)), F.lit(0)).alias("n_hit"),
                      F.coalesce(names, F.array().cast("array<string>")).alias("items"), F.coalesce(F.size(close), F.lit(0)).alias("n_near")))
    return joined.select("doc_id", "n_words", F.greatest("n_hit", F.lit(0)).cast("long").alias("n_hit"), "items", F.greatest("n_near", F.lit(0)).cast("long").alias("n_near"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents, the items found as a digest of their ids."""
    found = contamination(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near")
