"""Strict JSON decoding and null-keeping JSON encoding as Spark expressions.

Decoding runs entirely in the JVM. Each payload is parsed once with
``try_parse_json`` into a VARIANT, which rejects single quotes, NaN and
Infinity, leading zeros and duplicate keys. The payload is parsed as the first
element of an array whose second is a hash of the payload. A payload that ends
the array early, or brings further values, leaves something else in second
place and is rejected. Field
types come from ``schema_of_variant``, which keeps JSON integers (BIGINT),
decimals (DECIMAL) and exponent forms (DOUBLE) apart.

The decoders are staged projections (parse, then field types, then the
verdict) so that each parse and each field extraction is evaluated once per
row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON whitespace allowed around the object.
_JSON_SPACE = " \t\n\r"


def _type_of(obj: Column, field: str) -> Column:
    """Variant type name of ``obj.field``: NULL when the key is absent, VOID for JSON null."""
    return F.schema_of_variant(F.variant_get(obj, f"$.{field}", "variant"))


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


# The canonical reading layout, which needs no parser: keys in the usual order,
# a string id without escapes or control characters, an integer timestamp that
# fits in 64 bits, and a plain decimal value. Anything else takes the parser.
CANONICAL_READING = (r'^\{"id":"[^"\\\x00-\x1f]*","timestamp":-?(0|[1-9][0-9]{0,17}),'
                     r'"value":-?(0|[1-9][0-9]*)(\.[0-9]+)?\}\z')


def _between(text: Column, start: str, end: str) -> Column:
    return F.substring_index(F.substring_index(text, start, -1), end, 1)


def _parse(df: DataFrame, fields: list[str], fast: Column | None = None) -> DataFrame:
    """Stage 1-2: the parsed object and the type name of each wanted field.

    Rows where ``fast`` holds skip the parser (their fields come from the text).
    """
    seal = F.xxhash64("payload").cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(',"'), seal, F.lit('"]')))
    if fast is not None:
        df = df.select("*", fast.alias("_fast"))
        wrapped = F.when(~F.col("_fast"), wrapped)
    staged = df.select("*", wrapped.alias("_w"))
    staged = staged.select(
        "*",
        F.variant_get(F.col("_w"), "$[0]", "variant").alias("_o"),
        F.coalesce(F.try_variant_get(F.col("_w"), "$[1]", "string") != seal, F.lit(True)).alias("_extra"),
        F.substring(F.rtrim(F.col("payload"), F.lit(_JSON_SPACE)), -1, 1).alias("_last"))
    return staged.select("*", *[_type_of(F.col("_o"), f).alias(f"_t_{f}") for f in fields])


def _structural_reason() -> Column:
    p = F.col("payload")
    return (F.when(p.isNull(), F.lit("null payload"))
            .when(F.trim(p, F.lit(_JSON_SPACE)) == "", F.lit("empty payload"))
            .when(F.col("_w").isNull(), F.lit("not strict JSON"))
            .when(F.col("_extra") | (F.col("_last") != "}"), F.lit("not exactly one JSON object")))


def _id_reason() -> Column:
    t = F.col("_t_id")
    return (F.when(t.isNull(), F.lit("missing id or not an object"))
            .when(t == "VOID", F.lit("null id"))
            .when(~t.isin("STRING", "BIGINT") & _long_id().isNull(), F.lit("id is not a string or integer")))


# Either a JSON string or an integer of 19 digits and more that is no part of another number.
_STRING_OR_LONG_INTEGER = r'("(?:[^"\\]++|\\.)*+")|(?<![0-9.eE+-])(-?[1-9][0-9]{18,}+)(?![0-9.eE])'


def _long_id() -> Column:
    """The decimal text of an integer id beyond 64 bits, else null.

    The parser holds such numbers as decimals or doubles and forgets how they
    were written. The payload is parsed again with long integers turned into
    strings; strings stay as they are. No valid payload holds a raw U+0000, so it
    can mark the places.
    """
    marked = F.regexp_replace("payload", _STRING_OR_LONG_INTEGER, "$1\u0000$2\u0000")
    quoted = F.translate(F.replace(marked, F.lit("\u0000\u0000"), F.lit("")), "\u0000", '"')
    is_long = _is_number(F.col("_t_id")) & (F.col("_t_id") != "BIGINT")
    again = F.when(is_long, F.variant_get(F.try_parse_json(quoted), "$.id", "variant"))
    return F.when(F.schema_of_variant(again) == "STRING", F.try_variant_get(again, "$", "string"))


def _id_text() -> Column:
    return F.coalesce(_long_id(), F.try_variant_get(F.col("_o"), "$.id", "string"))


def _drop_stage(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def classify_readings(log: DataFrame) -> DataFrame:
    """Rows of a reading log plus id, timestamp, value and ``reason`` (NULL when valid)."""
    p = F.col("payload")
    st = _parse(log, ["id", "timestamp", "value"],
                fast=F.coalesce(p.rlike(CANONICAL_READING), F.lit(False)))
    t_ts, t_val = F.col("_t_timestamp"), F.col("_t_value")
    fast = F.col("_fast")
    reason = F.when(~fast, F.coalesce(
        _structural_reason(),
        _id_reason(),
        F.when(t_ts.isNull(), F.lit("missing timestamp"))
        .when(t_ts != "BIGINT", F.lit("timestamp is not a 64-bit integer")),
        F.when(t_val.isNull(), F.lit("missing value"))
        .when(t_val == "VOID", F.lit("null value"))
        .when(~_is_number(t_val), F.lit("value is not a number"))))
    o = F.col("_o")
    return _drop_stage(st.select(
        "*",
        F.when(fast, _between(p, '{"id":"', '","timestamp":'))
        .otherwise(_id_text()).alias("id"),
        F.when(fast, _between(p, '"timestamp":', ',"value":').cast("bigint"))
        .otherwise(F.try_variant_get(o, "$.timestamp", "bigint")).alias("timestamp"),
        F.when(fast, F.substring_index(F.substring_index(p, '"value":', -1), "}", 1)
               .cast("double"))
        .otherwise(F.try_variant_get(o, "$.value", "double")).alias("value"),
        reason.alias("reason")))


def classify_sensors(log: DataFrame) -> DataFrame:
    """Rows of a configuration log plus id, name, enabled, unit and ``reason``."""
    st = _parse(log, ["id", "name", "enabled", "unit"])

    def text_or_null(key: str) -> Column:
        t = F.col(f"_t_{key}")
        return (F.when(t.isNull(), F.lit(f"missing {key}"))
                .when(~t.isin("STRING", "VOID"), F.lit(f"{key} is not a string or null")))

    t_en = F.col("_t_enabled")
    reason = F.coalesce(
        _structural_reason(),
        _id_reason(),
        text_or_null("name"),
        F.when(t_en.isNull(), F.lit("missing enabled"))
        .when(t_en != "BOOLEAN", F.lit("enabled is not a boolean")),
        text_or_null("unit"))
    o = F.col("_o")
    return _drop_stage(st.select(
        "*",
        _id_text().alias("id"),
        F.try_variant_get(o, "$.name", "string").alias("name"),
        F.try_variant_get(o, "$.enabled", "boolean").alias("enabled"),
        F.try_variant_get(o, "$.unit", "string").alias("unit"),
        reason.alias("reason")))


def to_json_keep_nulls(*cols: str) -> Column:
    """A JSON object of the named columns, writing NULL fields as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def rows_where(df: DataFrame, cond: Column, cols: list[str]) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, projected to ``cols``.

    A plain ``filter`` on a decoded column is pushed below the projection that
    computes it, which inlines and re-runs the whole JSON parse for the
    predicate. Emitting the kept rows through ``explode`` of a zero- or
    one-element array keeps one evaluation per row inside the same
    whole-stage-codegen span.
    """
    kept = F.explode(F.when(cond, F.array(F.struct(*[F.col(c) for c in cols]))))
    return df.select(kept.alias("_r")).select("_r.*")
