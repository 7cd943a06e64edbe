"""How late rows arrive in each log: what a stream must wait for, and what it loses if it doesn't."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_utc
from ..sources.schemas import LOGS
from ..sources.tables import read_log
from ..streaming.follow import arrival_marks
from .access import PARSED_LINES_SQL, access_events


def row_times(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    """``seq`` and event time ``t`` in milliseconds of every row that has one."""
    if log == "access_log":
        return access_events(spark, data_dir).select("seq", (F.unix_seconds("ts") * 1000).alias("t"))
    rows = read_log(spark, data_dir, log)
    return rows.select("seq", (F.col("epoch_ms") if "epoch_ms" in rows.columns else F.col("epoch_s") * 1000).alias("t"))


def watermark_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log: rows, late rows, the greatest lateness, and the waits that lose at most 1 % and 0.1 % of all rows.

    A row's lateness is how far it is behind the newest row that arrived before it.
    Copies of a row count once. Rows are counted by lateness first, so what is put in order are distinct values.
    """
    ensure_utc(spark)
    late = F.greatest(F.coalesce(F.col("m") - F.col("t"), F.lit(0)), F.lit(0)).alias("late")
    logs = (arrival_marks(row_times(spark, data_dir, log), "t", once=True).select(F.lit(log).alias("log"), late) for log in LOGS)
    counts = reduce(DataFrame.unionByName, (rows.groupBy("log", "late").agg(F.count("*").alias("n")) for rows in logs))
    so_far = F.sum("n").over(Window.partitionBy("log").orderBy("late"))
    counts = counts.withColumns({"so_far": so_far, "all": F.sum("n").over(Window.partitionBy("log"))})
    wait = lambda share: F.min(F.when(F.col("so_far") * 1000 >= F.col("all") * share, F.col("late")))
    return counts.groupBy("log").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("late") > 0, F.col("n"))), F.lit(0)).alias("late_rows"),
        F.max("late").alias("max_late_ms"), wait(990).alias("wait_99_ms"), wait(999).alias("wait_999_ms"))


# Reference SQL (DuckDB dialect): lateness behind the newest row of smaller seq, by log.
LATENESS_BY_LOG_SQL = PARSED_LINES_SQL + """
, r AS (SELECT DISTINCT 'access_log' AS log, seq, epoch(ts)::BIGINT * 1000 AS t FROM e WHERE ts IS NOT NULL
           UNION ALL SELECT DISTINCT 'user_behavior', seq, epoch_s * 1000 FROM user_behavior
           UNION ALL SELECT DISTINCT 'app_events', seq, epoch_ms FROM app_events
           UNION ALL SELECT DISTINCT 'ad_click_log', seq, epoch_s * 1000 FROM ad_click_log
           UNION ALL SELECT DISTINCT 'login_log', seq, epoch_s * 1000 FROM login_log
           UNION ALL SELECT DISTINCT 'order_log', seq, epoch_s * 1000 FROM order_log
           UNION ALL SELECT DISTINCT 'receipt_log', seq, epoch_s * 1000 FROM receipt_log),
l AS (SELECT log, greatest(0, coalesce(max(t) OVER (PARTITION BY log ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0)) AS late
      FROM r),
n AS (SELECT log, late, count(*) OVER (PARTITION BY log ORDER BY late) AS so_far, count(*) OVER (PARTITION BY log) AS every FROM l)
SELECT log, count(*) AS rows, count(*) FILTER (WHERE late > 0) AS late_rows, max(late) AS max_late_ms,
       min(late) FILTER (WHERE so_far * 100 >= every * 99) AS wait_99_ms,
       min(late) FILTER (WHERE so_far * 1000 >= every * 999) AS wait_999_ms
FROM n GROUP BY log
"""
