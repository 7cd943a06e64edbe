"""Click-fraud quota: each (user, ad) may pass ``limit`` clicks per UTC day.

Clicks of a (user, ad, day) group are numbered in (time, seq) order; a
click passes when its ordinal is at most ``limit``. Only that pair is
limited; the same user's clicks on other ads are counted apart. The first
click beyond the quota raises one blacklist warning for the group.

Numbering every click uses the chunked scan, so a bot holding a large share
of all clicks is still spread over many tasks. Counts that do not need the order
(daily summaries) are plain aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import HOUR, utc_day
from . import sequences

DAILY_LIMIT = 100
GROUP = ["user_id", "ad_id", "day"]


def with_day(clicks: DataFrame, time_col: str = "epoch_s") -> DataFrame:
    return clicks.withColumn("day", utc_day(time_col))


def mark_quota(clicks: DataFrame, limit: int = DAILY_LIMIT, time_col: str = "epoch_s", seq_col: str = "seq",
               chunk_len: int = HOUR) -> DataFrame:
    """Every click with ``day``, ``ordinal`` and ``passed``."""
    numbered = sequences.ordinal(with_day(clicks, time_col), GROUP, [time_col, seq_col], "ordinal", chunk_len)
    return numbered.withColumn("passed", F.col("ordinal") <= F.lit(limit))


def first_clicks(clicks: DataFrame, n: int = DAILY_LIMIT, time_col: str = "epoch_s", seq_col: str = "seq") -> DataFrame:
    """The first ``n`` clicks of every group with ``day`` and ``ordinal``; Spark cuts each group before it shuffles."""
    order = Window.partitionBy(*GROUP).orderBy(time_col, seq_col)
    return with_day(clicks, time_col).withColumn("ordinal", F.row_number().over(order)).filter(F.col("ordinal") <= F.lit(n))


def blacklist(clicks: DataFrame, limit: int = DAILY_LIMIT, time_col: str = "epoch_s", seq_col: str = "seq") -> DataFrame:
    """The click with ordinal ``limit + 1`` of every group that exceeds the quota."""
    return first_clicks(clicks, limit + 1, time_col, seq_col).filter(F.col("ordinal") == F.lit(limit + 1))


def daily_summary(clicks: DataFrame, limit: int = DAILY_LIMIT, time_col: str = "epoch_s") -> DataFrame:
    """Per day: clicks, passed, dropped and the number of (user, ad) pairs over the quota."""
    groups = with_day(clicks, time_col).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"))
    return groups.groupBy("day").agg(
        F.sum("n").cast("long").alias("clicks"),
        F.sum(F.least(F.col("n"), F.lit(limit))).cast("long").alias("passed"),
        F.sum(F.greatest(F.col("n") - F.lit(limit), F.lit(0))).cast("long").alias("dropped"),
        F.count_if(F.col("n") > F.lit(limit)).cast("long").alias("blocked_pairs"))
