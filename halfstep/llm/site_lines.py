"""Dropping lines that a site repeats on most of its pages.

Pages are grouped by host. A line is boilerplate if more than a given part of
its host's pages contain it. A host has few such lines: their number is at most
the lines of an average page divided by that part, however many pages it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HIDDEN = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>"
_BREAKS = r"(?i)<(?:/?(?:p|div|li|ul|ol|h[1-6]|tr|table|title|nav|article|section|header|footer|head|body|html)\b[^>]*|br\s*/?)>"


def host_of(url: Column) -> Column:
    """The host name of an address, in lower case; null if it has none."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def visible_lines(html: Column) -> Column:
    """The lines that a page shows: one for each block of markup, white space closed up, none empty."""
    plain = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, _HIDDEN, ""), _BREAKS, "\n"), r"<[^>]*>", "")
    lines = F.transform(F.split(plain, "\n"), lambda line: F.trim(F.regexp_replace(line, r"\s+", " ")))
    return F.filter(lines, lambda line: line != "")


def without_boilerplate(pages: DataFrame, ratio: float = 0.1, least_pages: int = 3) -> DataFrame:
    """page_id, host, n_lines, n_dropped and the remaining text of every page.

    A line goes if it stands on more than ``ratio`` of its host's pages and on
    ``least_pages`` at least. All places of a line in a page count once. A page
    without a host is compared with none and keeps all lines; a page without
    html has no lines and an empty text. Repeated rows count as pages. Other
    columns are not read.
    """
    shown = pages.select("page_id", host_of(F.col("url")).alias("host"), F.coalesce(visible_lines(F.col("html")), F.array().cast("array<string>")).alias("lines"))
    totals = shown.where("host is not null").groupBy("host").agg(F.count("*").alias("pages"))
    counts = (shown.where("host is not null").select("host", F.explode(F.array_distinct(F.transform("lines", F.md5))).alias("line"))
              .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages))
    common = (counts.join(totals, "host").where(F.col("n") > ratio * F.col("pages"))
              .groupBy("host").agg(F.collect_list("line").alias("common")))
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("common", F.md5(line))))
    return (shown.join(common, "host", "left").withColumn("kept", kept)
            .select("page_id", "host", F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_dropped"),
                    F.array_join("kept", "\n").alias("text")))


def page_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All web pages without the lines that stand on over a tenth of their site's pages."""
    return without_boilerplate(spark.read.parquet(f"{tables_dir}/pages.parquet"))
