"""Order checkout jobs: payment verdicts and the create-then-pay pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import event_ts
from ..operators import orders as ops
from ..session import ensure_utc
from ..sources.tables import read_log
from .loading import loaded


def order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_log(spark, data_dir, "order_log")


def _verdict_columns(df: DataFrame) -> DataFrame:
    return df.select("order_id", "status", event_ts("c").alias("create_ts"), event_ts("p").alias("pay_ts"))


def order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: paid within 15 minutes, timed out, or paid without a create."""
    return _verdict_columns(ops.status(order_log(spark, data_dir)))


def order_status_at_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per created order: paid by the 15-minute deadline (inclusive) or timed out."""
    return _verdict_columns(ops.status_at_deadline(order_log(spark, data_dir)))


def order_pay_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every create row followed by the order's next pay within 15 minutes, or timed out."""
    out = ops.pay_pattern(order_log(spark, data_dir))
    return out.select("order_id", event_ts("c").alias("create_ts"), "create_seq", "status",
                      event_ts("p").alias("pay_ts"))


def order_outcomes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per UTC hour of their first event, counted by verdict."""
    hourly = ops.outcomes_hourly(ops.status(order_log(spark, data_dir)))
    return hourly.select(event_ts("hour_end").alias("window_end"), "paid", "timeout", "pay_without_create")


def split_by_status(verdicts: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write verdicts with one folder per status: the main output and the side outputs."""
    verdicts.write.mode(mode).partitionBy("status").parquet(path)


def ingest_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order events with ``ts``; empty transaction ids become null."""
    return loaded(spark, data_dir, "order_log")


# Reference SQL (DuckDB dialect) stating what the jobs return.

# Earliest create and pay per order, and the early verdict.
ORDER_VERDICTS_SQL = """
WITH cp AS (SELECT order_id, min(epoch_s) FILTER (WHERE event_type = 'create') AS c,
                   min(epoch_s) FILTER (WHERE event_type = 'pay') AS p
            FROM order_log WHERE event_type IN ('create', 'pay') GROUP BY order_id),
s AS (SELECT order_id, c, p,
             CASE WHEN p IS NOT NULL AND (c IS NULL OR p < c) THEN 'pay_without_create'
                  WHEN p IS NOT NULL AND p < c + 900 THEN 'paid' ELSE 'timeout' END AS status FROM cp)
SELECT order_id, status, make_timestamp(c * 1000000) AS create_ts,
       CASE WHEN status <> 'timeout' THEN make_timestamp(p * 1000000) END AS pay_ts
FROM s
"""

# Verdict at the inclusive 15-minute deadline for orders created before any pay.
DEADLINE_VERDICTS_SQL = """
WITH cp AS (SELECT order_id, min(epoch_s) FILTER (WHERE event_type = 'create') AS c,
                   min(epoch_s) FILTER (WHERE event_type = 'pay') AS p
            FROM order_log WHERE event_type IN ('create', 'pay') GROUP BY order_id)
SELECT order_id, CASE WHEN p IS NOT NULL AND p <= c + 900 THEN 'paid' ELSE 'timeout' END AS status,
       make_timestamp(c * 1000000) AS create_ts,
       CASE WHEN p IS NOT NULL AND p <= c + 900 THEN make_timestamp(p * 1000000) END AS pay_ts
FROM cp WHERE c IS NOT NULL AND (p IS NULL OR p >= c)
"""

# Each create row with the order's next pay in (time, seq) order.
CREATE_FOLLOWED_BY_PAY_SQL = """
WITH e AS (SELECT order_id, event_type, epoch_s, seq,
                  first_value(CASE WHEN event_type = 'pay' THEN epoch_s END IGNORE NULLS) OVER (
                    PARTITION BY order_id ORDER BY epoch_s, seq
                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS np
           FROM order_log WHERE event_type IN ('create', 'pay'))
SELECT order_id, make_timestamp(epoch_s * 1000000) AS create_ts, seq AS create_seq,
       CASE WHEN np IS NOT NULL AND np - epoch_s < 900 THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN np IS NOT NULL AND np - epoch_s < 900 THEN make_timestamp(np * 1000000) END AS pay_ts
FROM e WHERE event_type = 'create'
"""

# Orders per UTC hour of their first event, by early verdict.
HOURLY_ORDER_OUTCOMES_SQL = """
WITH cp AS (SELECT order_id, min(epoch_s) FILTER (WHERE event_type = 'create') AS c,
                   min(epoch_s) FILTER (WHERE event_type = 'pay') AS p
            FROM order_log WHERE event_type IN ('create', 'pay') GROUP BY order_id),
s AS (SELECT least(c, p) AS t,
             CASE WHEN p IS NOT NULL AND (c IS NULL OR p < c) THEN 'pay_without_create'
                  WHEN p IS NOT NULL AND p < c + 900 THEN 'paid' ELSE 'timeout' END AS status FROM cp)
SELECT make_timestamp((floor(t / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end,
       count(*) FILTER (WHERE status = 'paid') AS paid, count(*) FILTER (WHERE status = 'timeout') AS timeout,
       count(*) FILTER (WHERE status = 'pay_without_create') AS pay_without_create
FROM s GROUP BY 1
"""

# Order events with id, type and time present; empty transaction id as null.
VALID_ORDER_EVENTS_SQL = """
SELECT order_id, event_type, nullif(tx_id, '') AS tx_id, epoch_s, seq, make_timestamp(epoch_s * 1000000) AS ts
FROM order_log WHERE order_id IS NOT NULL AND event_type IS NOT NULL AND epoch_s IS NOT NULL
"""
