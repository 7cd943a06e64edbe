"""Per-key scans over events in (time, seq) order that stay parallel under skew.

A plain ``Window.partitionBy(key)`` puts all of a key's rows in one task,
so a single bot or hot item holding a large share of the log would run on
one core. These scans cut each key's timeline into chunks (by default one
hour of event time) and work in two levels:

1. inside a chunk, an ordinary window over ``(key, chunk)``;
2. across chunks, a window over one summary row per ``(key, chunk)``,
   whose length is bounded by the time span divided by the chunk length,
   not by the number of events;

then join the chunk summaries back on ``(key, chunk)``. Results equal a
single window over the whole key. Copies of a row (equal in every order
column) may be numbered in either order, and they are identical.

Keys must be non-null; the callers filter or guarantee that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import HOUR, floor_div

CHUNK = "_chunk"


def _with_chunk(df: DataFrame, time_col: str, chunk_len: int) -> DataFrame:
    return df.withColumn(CHUNK, floor_div(time_col, chunk_len))


def _order(order_cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order_cols])


def previous_row(df: DataFrame, keys: list[str], order_cols: list[str], values: list[str], out: str = "prev",
                 chunk_len: int = HOUR) -> DataFrame:
    """Add ``out``: a struct of ``values`` from the previous row of the key, null for the first.

    ``order_cols[0]`` is the integer event-time column the chunks are cut on.
    """
    return _neighbour(df, keys, order_cols, values, out, chunk_len, forward=False)


def next_row(df: DataFrame, keys: list[str], order_cols: list[str], values: list[str], out: str = "next",
             chunk_len: int = HOUR) -> DataFrame:
    """Add ``out``: a struct of ``values`` from the next row of the key, null for the last."""
    return _neighbour(df, keys, order_cols, values, out, chunk_len, forward=True)


def _neighbour(df, keys, order_cols, values, out, chunk_len, forward):
    d = _with_chunk(df, order_cols[0], chunk_len)
    payload = F.struct(*[F.col(v) for v in values])
    edge = (F.min_by if forward else F.max_by)(payload, _order(order_cols))
    chunks = d.groupBy(*keys, CHUNK).agg(edge.alias("_edge"))
    cw = Window.partitionBy(*keys).orderBy(CHUNK)
    across = (F.lead if forward else F.lag)("_edge").over(cw)
    chunks = chunks.select(*keys, CHUNK, across.alias("_across"))
    lw = Window.partitionBy(*keys, CHUNK).orderBy(*order_cols)
    local = (F.lead if forward else F.lag)(payload).over(lw)
    return (d.join(chunks, [*keys, CHUNK])
            .withColumn(out, F.coalesce(local, F.col("_across")))
            .drop("_across", CHUNK))


def neighbours(df: DataFrame, keys: list[str], order_cols: list[str], values: list[str], prev_out: str = "prev",
               next_out: str = "next", chunk_len: int = HOUR) -> DataFrame:
    """Add both ``prev_out`` and ``next_out`` in one two-level pass."""
    d = _with_chunk(df, order_cols[0], chunk_len)
    payload = F.struct(*[F.col(v) for v in values])
    chunks = d.groupBy(*keys, CHUNK).agg(F.max_by(payload, _order(order_cols)).alias("_last"),
                                         F.min_by(payload, _order(order_cols)).alias("_first"))
    cw = Window.partitionBy(*keys).orderBy(CHUNK)
    chunks = chunks.select(*keys, CHUNK, F.lag("_last").over(cw).alias("_before"),
                           F.lead("_first").over(cw).alias("_after"))
    lw = Window.partitionBy(*keys, CHUNK).orderBy(*order_cols)
    return (d.join(chunks, [*keys, CHUNK])
            .withColumn(prev_out, F.coalesce(F.lag(payload).over(lw), F.col("_before")))
            .withColumn(next_out, F.coalesce(F.lead(payload).over(lw), F.col("_after")))
            .drop("_before", "_after", CHUNK))


def next_matching(df: DataFrame, keys: list[str], order_cols: list[str], predicate: Column, values: list[str],
                  out: str = "next_match", chunk_len: int = HOUR) -> DataFrame:
    """Add ``out``: ``values`` of the first later row of the key for which ``predicate`` holds."""
    d = _with_chunk(df, order_cols[0], chunk_len).withColumn("_hit", predicate)
    payload = F.when(F.col("_hit"), F.struct(*[F.col(v) for v in values]))
    chunks = d.groupBy(*keys, CHUNK).agg(
        F.min_by(payload, F.when(F.col("_hit"), _order(order_cols))).alias("_first"))
    cw = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(1, Window.unboundedFollowing)
    chunks = chunks.select(*keys, CHUNK, F.first("_first", ignorenulls=True).over(cw).alias("_later"))
    lw = Window.partitionBy(*keys, CHUNK).orderBy(*order_cols).rowsBetween(1, Window.unboundedFollowing)
    local = F.first(payload, ignorenulls=True).over(lw)
    return (d.join(chunks, [*keys, CHUNK])
            .withColumn(out, F.coalesce(local, F.col("_later")))
            .drop("_later", "_hit", CHUNK))


def last_value(df: DataFrame, keys: list[str], order_cols: list[str], value: Column, out: str,
               chunk_len: int = HOUR) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row of the key."""
    d = _with_chunk(df, order_cols[0], chunk_len).withColumn("_v", value)
    chunks = d.groupBy(*keys, CHUNK).agg(
        F.max_by(F.col("_v"), F.when(F.col("_v").isNotNull(), _order(order_cols))).alias("_last"))
    cw = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(*keys, CHUNK, F.last("_last", ignorenulls=True).over(cw).alias("_before"))
    lw = Window.partitionBy(*keys, CHUNK).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = F.last(F.col("_v"), ignorenulls=True).over(lw)
    return (d.join(chunks, [*keys, CHUNK])
            .withColumn(out, F.coalesce(local, F.col("_before")))
            .drop("_before", "_v", CHUNK))


def ordinal(df: DataFrame, keys: list[str], order_cols: list[str], out: str = "ordinal",
            chunk_len: int = HOUR) -> DataFrame:
    """Add ``out`` (bigint): the row's position 1, 2, 3 within its key in order."""
    d = _with_chunk(df, order_cols[0], chunk_len)
    chunks = d.groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    cw = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(*keys, CHUNK, F.coalesce(F.sum("_n").over(cw), F.lit(0)).alias("_offset"))
    lw = Window.partitionBy(*keys, CHUNK).orderBy(*order_cols)
    return (d.join(chunks, [*keys, CHUNK])
            .withColumn(out, (F.col("_offset") + F.row_number().over(lw)).cast("long"))
            .drop("_offset", CHUNK))


def runs(df: DataFrame, keys: list[str], order_cols: list[str], values: list[str], linked: Callable[[Column, Column], Column],
         out: str = "run", chunk_len: int = HOUR) -> DataFrame:
    """Cut each key's rows into runs, and add ``out``: the order columns of the run's first row, and ``position`` in it.

    ``linked(previous, current)`` says of two neighbours, as structs of
    ``order_cols`` and ``values``, whether they belong to the same run.
    """
    row = F.struct(*order_cols, *values)
    here = Window.partitionBy(*keys, CHUNK).orderBy(*order_cols)
    begins = lambda before, current: before.isNull() | ~F.coalesce(linked(before, current), F.lit(False))
    start = lambda at, first: F.struct(at.cast("long").alias("at"), *[first[c].alias(c) for c in order_cols])

    d = (_with_chunk(df, order_cols[0], chunk_len).withColumn("_row", row)
         .withColumn("_at", F.row_number().over(here)).withColumn("_before", F.lag("_row").over(here)))
    # Whether a chunk's first row begins a run is only known from the chunk before.
    d = d.withColumn("_start", F.when((F.col("_at") > 1) & begins(F.col("_before"), F.col("_row")),
                                      start(F.col("_at"), F.col("_row"))))
    chunks = d.groupBy(*keys, CHUNK).agg(F.count("*").alias("_n"), F.min_by("_row", "_at").alias("_first"),
                                         F.max_by("_row", "_at").alias("_last"), F.max("_start").alias("_inner"))
    in_order = Window.partitionBy(*keys).orderBy(CHUNK)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    chunks = (chunks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .withColumn("_head", F.when(begins(F.lag("_last").over(in_order), F.col("_first")),
                                          start(F.col("_offset") + 1, F.col("_first"))))
              .withColumn("_tail", F.when(F.col("_inner").isNotNull(),
                                          start(F.col("_offset") + F.col("_inner.at"), F.col("_inner"))).otherwise(F.col("_head")))
              .select(*keys, CHUNK, "_offset",
                      F.coalesce("_head", F.last("_tail", ignorenulls=True).over(earlier)).alias("_open")))
    so_far = here.rowsBetween(Window.unboundedPreceding, 0)
    inner = F.last("_start", ignorenulls=True).over(so_far)
    return (d.withColumn("_inner", inner).join(chunks, [*keys, CHUNK])
            .withColumn("_from", F.when(F.col("_inner").isNotNull(),
                                        start(F.col("_offset") + F.col("_inner.at"), F.col("_inner"))).otherwise(F.col("_open")))
            .withColumn(out, F.struct(*[F.col("_from")[c].alias(c) for c in order_cols],
                                      (F.col("_offset") + F.col("_at") - F.col("_from.at") + 1).alias("position")))
            .drop(CHUNK, "_row", "_at", "_before", "_start", "_inner", "_offset", "_open", "_from"))
