"""Counts of closed windows as each slice of a log leaves them, whatever order its files come in.

A row counts in a window unless the window had closed when it arrived, judged by the
rows of smaller ``seq``. Those may come in a later file, and then take the row out of
windows that it counted in. So a slice changes counts by the rows it brings and by
those it takes out. Rows are judged in blocks of neighbouring ``seq``, each by itself:
of all blocks before it, only the newest time after each slice matters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import floor_div
from .follow import SEQ_BLOCK

NEVER = np.iinfo(np.int64).min
BLOCK_TIMES = pa.schema([("block", pa.int64()), ("slice", pa.int64()), ("newest", pa.int64())])


def newest_before(blocks: pa.Table) -> pa.Table:
    """For each block, the newest time of all blocks before it, after each slice that raises it."""
    blocks = blocks.sort_by([("block", "ascending"), ("slice", "ascending")])
    rows = list(zip(*(blocks[name].to_pylist() for name in BLOCK_TIMES.names)))
    records, found, at = [], [], 0
    while at < len(rows):
        block, first = rows[at][:2]
        # Of the slices up to the block's first one, only the last record matters.
        start = max(sum(number <= first for number, _ in records) - 1, 0)
        found += [(block, *record) for record in records[start:]]
        own = []
        while at < len(rows) and rows[at][0] == block:
            own.append(rows[at][1:])
            at += 1
        merged, records = sorted(records + own), []
        for number, newest in merged:
            if not records or newest > records[-1][1]:
                if records and records[-1][0] == number:
                    records.pop()
                records.append((number, newest))
    return pa.table(list(zip(*found)), schema=BLOCK_TIMES) if found else BLOCK_TIMES.empty_table()


def closed_window_steps(rows: DataFrame, key: str, size: int, slide: int, disorder: int, lateness: int) -> DataFrame:
    """How each slice changes the counts of closed windows, from rows with ``key``, ``t``, ``seq`` and ``slice``.

    A window closes with the slice that brings a time ``disorder`` past its end; what changed
    before belongs to that slice. Late rows count up to ``lateness`` after that.
    Returns ``cnt`` by key, slice and the window indexes from ``start`` to ``last`` that it is added to;
    ``shrinks`` marks rows taken out of windows that had closed before.
    """
    panes, allowance = size // slide, disorder + lateness
    seen = sorted(rows.groupBy("slice").agg(F.max("t")).collect())  # one number per slice
    numbers = np.array([number for number, _ in seen], np.int64)
    # The last window that each slice finds closed.
    closed = (np.maximum.accumulate(np.array([newest for _, newest in seen], np.int64)) - disorder) // slide
    kind = rows.schema[key].dataType.simpleString()
    fields = pa.schema([(key, pa.string() if kind == "string" else pa.int64()), ("slice", pa.int64()), ("start", pa.int64()),
                        ("last", pa.int64()), ("shrinks", pa.bool_()), ("cnt", pa.int64())])

    def judge(rows: pa.Table, before: pa.Table) -> pa.Table:
        if not len(rows):
            return fields.empty_table()
        rows = rows.sort_by("seq")
        seq, t, arrived = (rows[name].to_numpy() for name in ("seq", "t", "slice"))
        smaller = np.searchsorted(seq, seq)
        ahead = dict(zip(before["slice"].to_pylist(), before["newest"].to_pylist()))
        pane = t // slide + 1
        end = pane + panes
        first, mark, parts = end.copy(), np.full(len(t), NEVER), []
        for number in sorted({*np.unique(arrived).tolist(), *ahead}):
            new = arrived == number
            running = np.maximum.accumulate(np.where(new, t, NEVER))
            mark = np.maximum(mark, np.concatenate([[NEVER], running])[smaller])
            mark = np.maximum(mark, ahead.get(number, NEVER))
            open_from = np.where(mark == NEVER, pane, (np.maximum(mark, NEVER + allowance) - allowance) // slide + 1)
            now = np.minimum(np.maximum(pane, open_from), end)
            lost = (arrived < number) & (now > first)
            for which, start, stop, sign in ((new, now, end, 1), (lost, first, now, -1)):
                at = np.flatnonzero(which & (start < stop))
                parts.append((at, np.full(len(at), number), start[at], stop[at], np.full(len(at), sign)))
            first = np.where(new | lost, now, first)
        at, number, start, stop, sign = map(np.concatenate, zip(*parts))

        steps = []
        while len(at):  # a step is cut where its windows close with different slices
            closes = np.searchsorted(closed, start)
            at, number, start, stop, sign, closes = (x[closes < len(closed)] for x in (at, number, start, stop, sign, closes))
            place = np.maximum(closes, np.searchsorted(numbers, number))
            until = np.minimum(stop, closed[place] + 1)
            steps.append((at, numbers[place], start, until - 1, (sign < 0) & (numbers[closes] < number), sign))
            more = until < stop
            at, number, start, stop, sign = (x[more] for x in (at, number, until, stop, sign))
        if not steps:
            return fields.empty_table()
        at, *columns = map(np.concatenate, zip(*steps))
        table = pa.table([rows[key].take(pa.array(at)), *columns], names=fields.names)
        return table.group_by(fields.names[:-1]).aggregate([("cnt", "sum")]).rename_columns(fields.names).cast(fields)

    rows = rows.select(key, "t", "seq", "slice", floor_div("seq", SEQ_BLOCK).alias("block"))
    # One row per block and slice, so they fit one task.
    blocks = rows.groupBy("block", "slice").agg(F.max("t").alias("newest"))
    before = blocks.withColumn("log", F.lit(0)).groupBy("log").applyInArrow(newest_before, "block long, slice long, newest long")
    return rows.groupBy("block").cogroup(before.groupBy("block")).applyInArrow(
        judge, f"{key} {kind}, slice long, start long, last long, shrinks boolean, cnt long")
