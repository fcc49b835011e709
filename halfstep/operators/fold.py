"""The per-sensor running average: s1 = x1, then sn = (xn + sn-1) / 2.

The fold is evaluated in exactly that form, in double precision, in seq
order, so it is sequential per key and cannot be regrouped. It runs as a
sorted scan over Arrow batches (``mapInArrow``) of the (id, chunk)
partitions produced by the as-of pass, with bounded memory per task.

Chunks of hot ids run in parallel although each needs the state left by the
previous chunk. The step ``f(s) = fl((x + s) / 2)`` is monotone in ``s``, and
a finite carried state lies in ``[-B, B]`` where ``B`` bounds every finite |value| of
the id. A chunk therefore folds two trajectories, from ``-B`` and from ``+B``;
once they meet, the true trajectory equals them from that row on, whatever
was carried in. Rows before that point are marked unresolved and recomputed
in a small fix-up pass that starts from the exact state at the end of the
previous chunk. Values stay exact, and the fix-up touches only the few rows
per chunk before the trajectories meet.

Infinite and NaN values never leave an average again: it is their sum so far
(infinities of both signs make NaN). So each row also gets ``wild``, the sum of such
values in its chunk; with the sums of earlier chunks it gives the average wherever
a chunk starts from a state that isn't finite.
"""

from __future__ import annotations

from math import isfinite
from typing import Iterator, NamedTuple, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstep import schemas, session


class Folded(NamedTuple):
    """Rows with their average ``avg``; for hot ids also one row per key and chunk (None without any).

    Chunks have ``rows`` and ``recomputed``, the number of rows the fix-up had to fold again.
    """
    rows: DataFrame
    chunks: DataFrame | None


def _fold_partition(batches: Iterator[pa.RecordBatch], key_cols: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Fold sorted rows of one partition; append ``avg``, ``resolved`` and ``wild``.

    Rows arrive sorted by (id, chunk, seq, rank). Per (key, chunk) segment the
    state is exact (chunk 0 starts empty), bounded (two trajectories) or unknown (a
    later chunk without a usable bound).
    """
    segment = None
    states: dict = {}
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        cols = {name: batch.column(name).to_pylist() for name in ["id", "chunk", "kind", "value", "bound", *key_cols]}
        keys = list(zip(*[cols[k] for k in key_cols])) if len(key_cols) > 1 else cols[key_cols[0]]
        ids, chunks, kinds, xs, bounds = (cols["id"], cols["chunk"], cols["kind"],
                                          cols["value"], cols["bound"])
        out_avg = [None] * n
        out_ok = [False] * n
        out_wild = [0.0] * n
        for i in range(n):
            seg = (ids[i], chunks[i])
            if seg != segment:
                segment = seg
                states = {}
            key = keys[i]
            st = states.get(key)
            if st is None:
                if chunks[i] == 0:
                    st = ["exact", None, None, 0.0]
                elif bounds[i] is not None:
                    st = ["bounded", -bounds[i], bounds[i], 0.0]
                else:
                    st = ["unknown", None, None, 0.0]
                states[key] = st
            x = xs[i]
            if not isfinite(x):
                st[3] += x
            out_wild[i] = st[3]
            mode = st[0]
            if kinds[i] == schemas.KIND_SEED_AVERAGE:
                st[0], st[1] = "exact", x
                out_avg[i], out_ok[i] = x, True
            elif mode == "exact":
                s = x if st[1] is None else (x + st[1]) / 2
                st[1] = s
                out_avg[i], out_ok[i] = s, True
            elif mode == "bounded":
                lo = (x + st[1]) / 2
                hi = (x + st[2]) / 2
                if lo == hi or (lo != lo and hi != hi):
                    st[0], st[1] = "exact", lo
                    out_avg[i], out_ok[i] = lo, True
                else:
                    st[1], st[2] = lo, hi
        yield pa.RecordBatch.from_arrays(
            list(batch.columns) + [pa.array(out_avg, pa.float64()), pa.array(out_ok, pa.bool_()), pa.array(out_wild, pa.float64())],
            names=list(batch.schema.names) + ["avg", "resolved", "wild"])


def _fixup_group(table: pa.Table, out_names: list[str]) -> pa.Table:
    """Sequential fold of one chain of unresolved rows from its exact start state.

    Arrow in and out keeps NaN distinct from null.
    """
    import pyarrow.compute as pc

    order = pc.sort_indices(table, sort_keys=[("seq", "ascending"), ("rank", "ascending")])
    table = table.take(order)
    start_known = bool(table.column("init_has")[0].as_py())
    s = table.column("init_value")[0].as_py() if start_known else None
    out = []
    for x in table.column("value").to_pylist():
        s = x if s is None else (x + s) / 2
        out.append(s)
    cols = []
    for name in out_names:
        if name == "avg":
            cols.append(pa.array(out, pa.float64()))
        elif name == "resolved":
            cols.append(pa.array([True] * len(out), pa.bool_()))
        else:
            cols.append(table.column(name))
    return pa.Table.from_arrays(cols, names=out_names)


def running_average(spark: SparkSession, rows: DataFrame, *, key_cols: Sequence[str] = ("id",),
                    any_hot: bool = False) -> Folded:
    """Append the running average ``avg`` to each row.

    ``rows`` are the accepted readings and seed-average events of the as-of
    pass (still partitioned by (id, chunk) and sorted by seq), with columns
    ``id``, ``chunk``, ``seq``, ``rank``, ``kind``, ``value``, ``bound``
    and ``hot``; other columns pass through.
    The average is keyed by ``key_cols`` (``id``, or e.g. ``id`` and a unit).
    """
    key_cols = list(key_cols)
    # Timestamps are not needed here, and Arrow's zone label for them can differ
    # from the session's spelling of the same zone.
    rows = rows.drop(*[f.name for f in rows.schema.fields
                       if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))])
    schema = T.StructType(list(rows.schema.fields) + [
        T.StructField("avg", T.DoubleType()), T.StructField("resolved", T.BooleanType()), T.StructField("wild", T.DoubleType())])
    sorted_rows = rows.sortWithinPartitions("id", "chunk", "seq", "rank")
    folded = sorted_rows.mapInArrow(lambda it: _fold_partition(it, key_cols), schema)
    if not any_hot:
        return Folded(folded.drop("resolved", "wild"), None)
    return _fix_up(spark, session.materialize(folded, spark, "folded"), key_cols)


def _fix_up(spark: SparkSession, folded: DataFrame, key_cols: list[str]) -> Folded:
    """Recompute unresolved rows of later chunks from the exact carried state."""
    # Per (key, chunk): the state after the chunk's last row, if known.
    # Only hot ids have later chunks; the rest never need a carried state.
    # Chunk tables hold one row per chunk of a hot id: bounded by the hot-key plan.
    ends = (folded.filter(F.col("hot"))
            .groupBy(*key_cols, "chunk")
            .agg(F.max_by(F.struct("resolved", "avg", "wild"), F.struct("seq", "rank")).alias("e"),
                 F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("resolved")).alias("unresolved")))
    before = Window.partitionBy(*key_cols).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    # Zero while the carried state is finite, else that state.
    ends = session.materialize(ends.withColumn("carried", F.coalesce(F.sum("e.wild").over(before), F.lit(0.0))), spark, "chunk_ends")
    wild_rows = ends.filter("carried != 0")
    wild = wild_rows.select(*key_cols, "chunk", "carried")
    ends = ends.filter("carried = 0")
    folded = folded.alias("f").join(F.broadcast(wild.alias("c")), on=[
        *[F.col(f"f.{k}").eqNullSafe(F.col(f"c.{k}")) for k in key_cols], F.col("f.chunk") == F.col("c.chunk")], how="left").select(
        *[F.col(f"f.{name}") for name in folded.columns if name not in ("avg", "resolved", "wild")],
        F.when(F.col("c.carried").isNull(), F.col("f.avg")).otherwise(F.col("c.carried") + F.col("f.wild")).alias("avg"),
        (F.col("f.resolved") | F.col("c.carried").isNotNull()).alias("resolved"))
    w = Window.partitionBy(*key_cols).orderBy("chunk")
    prev = F.lag("e").over(w)
    # A chain starts where the carried state is exactly known (or empty).
    starts = ends.select(
        *key_cols, "chunk", "rows", "unresolved", "e",
        (prev.isNull() | prev.getField("resolved")).alias("is_start"),
        prev.isNotNull().alias("init_has"),
        prev.getField("avg").alias("init_value"))
    chains = (starts.withColumn(
        "grp", F.max(F.when(F.col("is_start"), F.col("chunk"))).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    inits = chains.filter(F.col("is_start")).select(
        *key_cols, F.col("chunk").alias("grp"), "init_has", "init_value")
    chunk_groups = chains.filter("unresolved > 0").select(*key_cols, "chunk", "grp")
    cond_keys = [F.col(f"u.{k}").eqNullSafe(F.col(f"g.{k}")) for k in key_cols]
    unresolved = folded.filter(~F.col("resolved")).alias("u")
    joined = unresolved.join(
        F.broadcast(chunk_groups.alias("g")),
        on=[*cond_keys, F.col("u.chunk") == F.col("g.chunk")]).select("u.*", "g.grp")
    inits_a = inits.alias("i")
    joined = joined.alias("j").join(
        F.broadcast(inits_a),
        on=[*[F.col(f"j.{k}").eqNullSafe(F.col(f"i.{k}")) for k in key_cols],
            F.col("j.grp") == F.col("i.grp")]).select("j.*", "i.init_has", "i.init_value")
    out_schema = folded.schema
    names = list(out_schema.names)
    fixed = (joined.groupBy(*key_cols, "grp")
             .applyInArrow(lambda t: _fixup_group(t, names), out_schema))
    chunks = ends.select(*key_cols, "chunk", "rows", F.col("unresolved").alias("recomputed")).unionByName(
        wild_rows.select(*key_cols, "chunk", "rows", F.lit(0).cast("long").alias("recomputed")))
    return Folded(folded.filter(F.col("resolved")).unionByName(fixed).drop("resolved"), chunks)
