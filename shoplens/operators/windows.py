"""Counting in tumbling and sliding event-time windows.

Sliding windows ``[end - size, end)`` with ends on multiples of ``slide``
are computed from panes (Li et al., "No Pane, No Gain", SIGMOD Record
2005): rows are first counted per slide-sized pane, with partial
aggregation before the shuffle, so later steps see one row per key and
pane however many raw rows there were. ``F.window`` instead copies every
raw row into all size/slide windows, 360 copies for an hour sliding by
ten seconds.

Window counts follow from the pane counts by a difference array. Each pane
count adds ``+cnt`` at its first window end and ``-cnt`` after its last; a
running sum per key in time order gives the count at every change, and
each constant stretch is expanded to its window ends. Work is proportional
to pane rows plus output rows, not to rows times windows per row.

An optional per-row first window end, leaves a late row out of windows that had already closed when it arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import floor_div

def _check(size: int, slide: int) -> int:
    if size <= 0 or slide <= 0 or size % slide:
        raise ValueError("window size must be a positive multiple of the slide")
    return size // slide


def pane_counts(df: DataFrame, keys: list[str], time_col: str | Column, slide: int,
                first_end: Column | None = None) -> DataFrame:
    """Rows per key and pane: ``pane_end`` is the index of the pane's end (end / slide).

    ``first_end`` (a window-end index) optionally excludes a row from
    windows ending before it.
    """
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    pane_end = floor_div(t, slide) + F.lit(1)
    cols = [*keys, pane_end.alias("pane_end")]
    group = [*keys, "pane_end"]
    if first_end is not None:
        cols.append(F.greatest(pane_end, first_end).alias("first_end"))
        group.append("first_end")
    return df.select(*cols).groupBy(*group).agg(F.count(F.lit(1)).alias("cnt"))


def sliding_counts(df: DataFrame, keys: list[str], time_col: str | Column, size: int, slide: int,
                   first_end: Column | None = None) -> DataFrame:
    """Rows per key in every sliding window holding at least one row.

    ``time_col`` is an integer epoch (seconds, milliseconds, ...); ``size``
    and ``slide`` use the same unit. Returns ``keys..., window_end, cnt``
    with ``window_end`` in that unit.
    """
    k = _check(size, slide)
    panes = pane_counts(df, keys, time_col, slide, first_end)
    start = F.col("first_end") if first_end is not None else F.col("pane_end")
    last = F.col("pane_end") + F.lit(k - 1)
    if k == 1:  # a pane is a window
        counted = panes.filter(start <= last).groupBy(*keys, F.col("pane_end").alias("end_idx")).agg(F.sum("cnt").alias("cnt"))
    else:
        counted = delta_plan(panes, keys, start, last)
    return counted.select(*keys, (F.col("end_idx") * F.lit(slide)).alias("window_end"),
                          F.col("cnt").cast("long").alias("cnt"))


def delta_plan(panes: DataFrame, keys: list[str], start: Column, last: Column) -> DataFrame:
    """Window counts from ``+cnt`` at ``start`` and ``-cnt`` after ``last``, per key.

    A range frame sums all steps at or before each step's time (peers
    included), so steps need no aggregation by time first; the last step of
    each time then opens a stretch up to the next time.
    """
    steps = (panes.filter(start <= last)
             .select(*keys, F.inline(F.array(
                 F.struct(start.alias("t"), F.col("cnt").alias("d")),
                 F.struct((last + F.lit(1)).alias("t"), (-F.col("cnt")).alias("d"))))))
    # Per key, the rows are bounded by the time span over the slide, not by data volume.
    w = Window.partitionBy(*keys).orderBy("t")
    level = (steps.select(*keys, "t",
                          F.sum("d").over(w.rangeBetween(Window.unboundedPreceding, 0)).alias("cnt"),
                          F.lead("t").over(w).alias("next_t"))
             .filter((F.col("cnt") != 0) & (F.col("next_t") > F.col("t"))))
    return level.select(*keys, F.explode(F.sequence(F.col("t"), F.col("next_t") - F.lit(1))).alias("end_idx"), "cnt")


def counts_over_slices(steps: DataFrame, key: str, slide: int) -> DataFrame:
    """A key's count in each window after every slice that changes it: ``key, slice, window_end, cnt``.

    ``steps`` has a change ``cnt`` of the windows from index ``start`` to ``last``, per key and slice.
    All of a key's rows meet in one task, where they are few: its changes, not the log's rows.
    """
    changes = delta_plan(steps.repartition(key), [key, "slice"], F.col("start"), F.col("last"))
    so_far = F.sum("cnt").over(Window.partitionBy(key, "end_idx").orderBy("slice"))
    return changes.select(key, "slice", (F.col("end_idx") * F.lit(slide)).alias("window_end"), so_far.cast("long").alias("cnt"))


def tumbling_counts(df: DataFrame, keys: list[str], time_col: str | Column, size: int) -> DataFrame:
    """Rows per key per aligned bucket ``[end - size, end)``; ``window_end`` in the time unit."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    end = (floor_div(t, size) + F.lit(1)) * F.lit(size)
    return (df.select(*keys, end.alias("window_end"))
            .groupBy("window_end", *keys).agg(F.count(F.lit(1)).alias("cnt")))
