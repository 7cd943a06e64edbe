"""Approximate leaderboards and distinct counts with small memory per window.

``approx_top_n`` ranks items per sliding window with an additive error of at
most ``N / error_den`` per count, where ``N`` is the window's row count.
Per pane it keeps only the items holding more than ``1 / error_den`` of the
pane (at most ``error_den`` of them) plus the few smallest item ids as
fillers, so the window stage handles a bounded number of rows per pane
however large the catalogue is. For an item kept in some panes the
estimate adds, for every pane where it was not kept, the largest count it
could have had there (``floor(n_p / error_den)``). Hence the estimate never
undercounts, overcounts by at most ``N / error_den``, every item above the
exact fifth count plus the error is returned, and every returned item is
within the error of the fifth count.

``approx_distinct`` uses mergeable theta sketches of a fixed size. They count
exactly up to ``2 ** lg_k`` values and estimate beyond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import rank_within
from .windows import _check, pane_counts


def approx_top_n(df: DataFrame, key: str, time_col: str | Column, size: int, slide: int, n: int = 5,
                 error_den: int = 1000) -> DataFrame:
    """Approximate top-n keys per sliding window: ``window_end, rank, key, est``."""
    k = _check(size, slide)
    panes = pane_counts(df, [key], time_col, slide)
    # Pane totals by partial aggregation (one row per pane), joined back; the fillers come from
    # a limited rank, which Spark cuts to n rows per pane before the shuffle. No task ever holds
    # all items of a pane.
    totals = panes.groupBy("pane_end").agg(F.sum("cnt").alias("n_p"))
    slack = F.floor(F.col("n_p") / F.lit(error_den)).cast("long")
    with_tot = panes.join(totals, "pane_end")
    cand = (with_tot.filter(F.col("cnt") * F.lit(error_den) > F.col("n_p"))
            .select(key, "pane_end", (F.col("cnt") - slack).alias("delta")))
    fill = (rank_within(panes.withColumn("one", F.lit(1)), ["pane_end"], "one", [key], n, "fill_rank")
            .select(key, "pane_end"))

    def to_windows(frame: DataFrame, *cols: str) -> DataFrame:
        return frame.select(*cols, F.explode(F.sequence(F.col("pane_end"), F.col("pane_end") + F.lit(k - 1)))
                            .alias("end_idx"))

    base = (to_windows(totals.select("pane_end", slack.alias("slack")), "slack")
            .groupBy("end_idx").agg(F.sum("slack").alias("base")))
    cand_w = to_windows(cand, key, "delta").groupBy("end_idx", key).agg(F.sum("delta").alias("extra"))
    fill_w = rank_within(to_windows(fill, key).distinct().withColumn("one", F.lit(1)), ["end_idx"], "one", [key],
                         n, "fill_rank").select("end_idx", key, F.lit(0).cast("long").alias("extra"))
    est = (cand_w.unionByName(fill_w).groupBy("end_idx", key).agg(F.max("extra").alias("extra"))
           .join(base, "end_idx")
           .select("end_idx", key, (F.col("base") + F.col("extra")).cast("long").alias("est")))
    ranked = rank_within(est, ["end_idx"], "est", [key], n)
    return ranked.select((F.col("end_idx") * F.lit(slide)).alias("window_end"), "rank", key, "est")


def approx_distinct(df: DataFrame, group_col: str, value_col: str, lg_k: int = 14) -> DataFrame:
    """Distinct ``value_col`` per group; with ``lg_k = 14`` the relative standard error is about 0.8 %."""
    sketches = df.groupBy(group_col).agg(F.theta_sketch_agg(value_col, lg_k).alias("sketch"))
    return sketches.select(group_col, F.theta_sketch_estimate("sketch").cast("long").alias("uv_est"))
