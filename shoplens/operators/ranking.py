"""Ranking within groups: top-N leaderboards and full rankings.

Ranks are ``row_number`` over the group, ordered by the count descending
and then by the key ascending, so they run 1, 2, 3 without gaps or ties
and do not depend on row order. With a rank limit Spark plans a
``WindowGroupLimit`` that keeps only the top rows of each group before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import nsmallest
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import HOUR, floor_div


def rank_within(df: DataFrame, group_cols: list[str], value_col: str, key_cols: list[str],
                n: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Add ``rank`` (int) by value descending then keys ascending; keep ranks <= n if given."""
    order = [F.col(value_col).desc(), *[F.col(k).asc() for k in key_cols]]
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if n is not None:
        ranked = ranked.filter(F.col(rank_col) <= F.lit(n))
    return ranked


def full_rank(df: DataFrame, group_col: str, value_col: str, key_col: str, rank_col: str = "rank",
              key_chunk: int = 1 << 20) -> DataFrame:
    """Rank every row of each group (value descending, then integer key ascending) without a per-group sort.

    Rows are cut into parts of equal value and neighbouring keys. A row's rank
    is the number of rows in the parts before its own, from one row per part,
    plus its position in it. So even the largest tie (usually count 1) is
    spread over many tasks.
    """
    part = [group_col, value_col, "_part"]
    d = df.withColumn("_part", floor_div(key_col, key_chunk))
    before = Window.partitionBy(group_col).orderBy(F.col(value_col).desc(), "_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (d.groupBy(*part).agg(F.count("*").alias("_n"))
             .select(*part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_above")))
    position = F.row_number().over(Window.partitionBy(*part).orderBy(key_col))
    return d.join(parts, part).withColumn(rank_col, (F.col("_above") + position).cast("int")).drop("_above", "_part")


#: A window's ranking: rank, key and count of each row.
Board = list[tuple[int, object, int]]


def boards_over_slices(counts: DataFrame, key: str, n: int, report: Callable[[Board, Board], Iterator[tuple[bool, tuple]]],
                       shrinking: DataFrame | None = None) -> DataFrame:
    """What ``report`` says of every window's top ``n`` before and after each slice that changes its counts.

    ``counts`` has a key's new count (``cnt``) per ``window_end`` and ``slice`` that
    changes it. Where counts only grow, a key that enters the ranking is among the
    first ``n`` of those that its slice changes, so only these are compared. Of
    windows in ``shrinking`` (``window_end``), all are.
    Returns slice, is_add, window_end, rank, key and cnt.
    """
    first = rank_within(counts, ["window_end", "slice"], "cnt", [key], n).drop("rank").withColumn("every", F.lit(False))
    if shrinking is not None:
        first = (first.join(shrinking, "window_end", "left_anti")
                 .unionByName(counts.join(shrinking, "window_end", "left_semi").withColumn("every", F.lit(True))))
    kind = counts.schema[key].dataType.simpleString()
    fields = pa.schema([("slice", pa.int64()), ("is_add", pa.bool_()), ("window_end", pa.int64()), ("rank", pa.int32()),
                        (key, pa.string() if kind == "string" else pa.int64()), ("cnt", pa.int64())])

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("window_end", "ascending"), ("slice", "ascending")])
        columns = (rows[name].to_pylist() for name in ("window_end", "slice", key, "cnt", "every"))
        found = []
        for window, changes in groupby(zip(*columns), itemgetter(0)):
            held, before = {}, []
            for number, changed in groupby(changes, itemgetter(1)):
                for _, _, name, cnt, every in changed:
                    held[name] = cnt
                top = nsmallest(n, ((-cnt, name) for name, cnt in held.items() if cnt > 0))
                now = [(rank, name, -cnt) for rank, (cnt, name) in enumerate(top, 1)]
                found += [(number, is_add, window, *row) for is_add, row in report(before, now)]
                before = now
                if not every:
                    held = {name: cnt for _, name, cnt in now}
        return pa.table([pa.array(x, f.type) for x, f in zip(zip(*found), fields)], schema=fields) if found else fields.empty_table()

    columns = first.select("window_end", "slice", key, "cnt", "every", floor_div("window_end", HOUR).alias("hour"))
    return columns.groupBy("hour").applyInArrow(compare, f"slice long, is_add boolean, window_end long, rank int, {key} {kind}, cnt long")


def changed_rows(before: Board, now: Board) -> Iterator[tuple[bool, tuple]]:
    """Rows that left a ranking, then those that entered it."""
    yield from ((False, row) for row in before if row not in now)
    yield from ((True, row) for row in now if row not in before)


def revised_board(before: Board, now: Board) -> Iterator[tuple[bool, tuple]]:
    """The whole ranking if it has a new row."""
    if any(row not in before for row in now):
        yield from ((True, row) for row in now)


def leaderboard_text(top: DataFrame, key_col: str, time_col: str = "window_end",
                     rank_col: str = "rank", value_col: str = "cnt", rule_width: int = 29) -> DataFrame:
    """One text block per window: a time header, a line per rank, a rule.

    The header shows the window end minus one millisecond, the last instant
    inside the window, as ``yyyy-MM-dd HH:mm:ss.SSS``. Each rank line reads
    ``No.<rank>: <key>=<key value> count=<count>``.
    """
    rows = F.array_sort(F.collect_list(F.struct(
        F.col(rank_col).alias("rank"), F.col(key_col).alias("key"), F.col(value_col).alias("value"))))
    header = F.concat(F.lit("time: "), F.date_format(F.col(time_col) - F.expr("INTERVAL 0.001 SECOND"),
                                                     "yyyy-MM-dd HH:mm:ss.SSS"))
    return (top.groupBy(time_col).agg(rows.alias("rows"))
            .select(time_col, F.concat_ws("\n", header,
                                          F.array_join(F.transform("rows", lambda r: F.format_string(
                                              f"No.%d: {key_col}=%s count=%d", r["rank"], r["key"].cast("string"),
                                              r["value"])), "\n"),
                                          F.lit("-" * rule_width)).alias("board")))
