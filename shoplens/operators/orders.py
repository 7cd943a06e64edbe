"""Order verdicts: was each order paid within the timeout of its creation?

A create is an event ``create``, a pay an event ``pay``; other events are
ignored. Per order, ``c`` is the earliest create time and ``p`` the earliest
pay time; these are order-independent aggregates, so repeated rows change
nothing and partial aggregation keeps the shuffle small.

* ``status``: decided as early as possible. ``pay_without_create`` when
  there is a pay but no create or the pay comes first, ``paid`` when
  ``p < c + timeout``, else ``timeout``.
* ``status_at_deadline``: decided at the deadline, inclusive, for orders
  whose create precedes any pay.
* ``pay_pattern``: every create row is followed by the next pay of the
  order in (time, seq) order; ``paid`` when it comes within the timeout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import HOUR, bucket_end
from . import sequences

TIMEOUT_S = 15 * 60
PAID, TIMEOUT, PAY_WITHOUT_CREATE = "paid", "timeout", "pay_without_create"


def first_create_and_pay(orders: DataFrame, time_col: str = "epoch_s") -> DataFrame:
    is_create = F.col("event_type") == "create"
    is_pay = F.col("event_type") == "pay"
    return (orders.filter(is_create | is_pay)
            .groupBy("order_id")
            .agg(F.min(F.when(is_create, F.col(time_col))).alias("c"),
                 F.min(F.when(is_pay, F.col(time_col))).alias("p")))


def status(orders: DataFrame, timeout: int = TIMEOUT_S, time_col: str = "epoch_s") -> DataFrame:
    """``order_id, status, c, p`` with ``p`` kept for paid and pay_without_create only."""
    cp = first_create_and_pay(orders, time_col)
    c, p = F.col("c"), F.col("p")
    verdict = (F.when(p.isNotNull() & (c.isNull() | (p < c)), F.lit(PAY_WITHOUT_CREATE))
               .when(p.isNotNull() & (p < c + F.lit(timeout)), F.lit(PAID))
               .otherwise(F.lit(TIMEOUT)))
    return cp.select("order_id", verdict.alias("status"), c, F.when(verdict != TIMEOUT, p).alias("p"))


def status_at_deadline(orders: DataFrame, timeout: int = TIMEOUT_S, time_col: str = "epoch_s") -> DataFrame:
    """``order_id, status, c, p`` for orders with a create and no earlier pay."""
    cp = first_create_and_pay(orders, time_col)
    c, p = F.col("c"), F.col("p")
    paid = p.isNotNull() & (p <= c + F.lit(timeout))
    return (cp.filter(c.isNotNull() & (p.isNull() | (p >= c)))
            .select("order_id", F.when(paid, F.lit(PAID)).otherwise(F.lit(TIMEOUT)).alias("status"), c,
                    F.when(paid, p).alias("p")))


def pay_pattern(orders: DataFrame, timeout: int = TIMEOUT_S, time_col: str = "epoch_s", seq_col: str = "seq",
                chunk_len: int = HOUR) -> DataFrame:
    """One row per create: ``order_id, c, create_seq, status, p`` (``p`` only when paid)."""
    rows = orders.filter(F.col("event_type").isin("create", "pay")).select(
        "order_id", time_col, seq_col, (F.col("event_type") == "create").alias("_create"))
    nxt = sequences.next_matching(rows, ["order_id"], [time_col, seq_col], ~F.col("_create"), [time_col],
                                  "_pay", chunk_len)
    pay_t = F.col("_pay")[time_col]
    paid = pay_t.isNotNull() & (pay_t - F.col(time_col) < F.lit(timeout))
    return (nxt.filter("_create")
            .select("order_id", F.col(time_col).alias("c"), F.col(seq_col).alias("create_seq"),
                    F.when(paid, F.lit(PAID)).otherwise(F.lit(TIMEOUT)).alias("status"),
                    F.when(paid, pay_t).alias("p")))


def outcomes_hourly(verdicts: DataFrame, hour: int = HOUR) -> DataFrame:
    """Orders per hour of their first event (earlier of c and p), by status."""
    first = F.least(F.col("c"), F.col("p"))
    return (verdicts.select(bucket_end(first, hour).alias("hour_end"), "status")
            .groupBy("hour_end").agg(
                F.count_if(F.col("status") == PAID).cast("long").alias(PAID),
                F.count_if(F.col("status") == TIMEOUT).cast("long").alias(TIMEOUT),
                F.count_if(F.col("status") == PAY_WITHOUT_CREATE).cast("long").alias(PAY_WITHOUT_CREATE)))
