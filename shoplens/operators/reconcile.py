"""Matching payments with provider receipts.

``interval_join`` pairs every left row with every right row of the same key
whose time lies in ``[left + lower, left + upper]``, bounds included. It is
an equi-join on ``(key, time bucket)``: each right row has one bucket and
each left row lists the (one or two) buckets its range touches, so a hot
key is spread over many join tasks and every pair is produced exactly once.

``reconcile`` keeps the first row per side and key by (time, seq), with an
aggregate rather than a sort, then full-outer joins the two sides; keys are
unique on both sides after that, so the join has no skew. A key with both
sides matches when the times differ by at most ``tolerance``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import floor_div

MATCHED, LONE_PAYMENT, LONE_RECEIPT = "matched", "lone_payment", "lone_receipt"


def interval_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                  lower: int, upper: int, bucket: int | None = None) -> DataFrame:
    """All (left, right) pairs with equal key and right time in the inclusive range.

    Column names other than ``key`` must differ between the sides.
    """
    width = bucket or max(upper - lower, 1)
    lt, rt = F.col(left_time), F.col(right_time)
    lb = left.withColumn("_bucket", F.explode(F.sequence(floor_div(lt + F.lit(lower), width),
                                                         floor_div(lt + F.lit(upper), width))))
    rb = right.withColumn("_bucket", floor_div(rt, width))
    return (lb.join(rb, [key, "_bucket"])
            .filter((rt >= lt + F.lit(lower)) & (rt <= lt + F.lit(upper)))
            .drop("_bucket"))


def first_per_key(df: DataFrame, key: str, order_cols: list[str], cols: list[str], name: str) -> DataFrame:
    """``key, name``: a struct of ``cols`` from the key's first row in order."""
    return df.groupBy(key).agg(F.min_by(F.struct(*cols), F.struct(*order_cols)).alias(name))


def reconcile_pairs(payments: DataFrame, receipts: DataFrame, key: str = "tx_id",
                    tolerance: int = 5) -> DataFrame:
    """``key, pay, rec, matched``: first payment and first receipt per key, full outer.

    ``payments`` need ``order_id, epoch_s, seq``; ``receipts`` need
    ``pay_channel, epoch_s, seq``.
    """
    pays = first_per_key(payments, key, ["epoch_s", "seq"], ["order_id", "epoch_s"], "pay")
    recs = first_per_key(receipts, key, ["epoch_s", "seq"], ["pay_channel", "epoch_s"], "rec")
    joined = pays.join(recs, key, "full_outer")
    both = F.col("pay").isNotNull() & F.col("rec").isNotNull()
    close = F.abs(F.col("rec.epoch_s") - F.col("pay.epoch_s")) <= F.lit(tolerance)
    return joined.withColumn("matched", F.coalesce(both & close, F.lit(False)))


def reconcile(payments: DataFrame, receipts: DataFrame, key: str = "tx_id", tolerance: int = 5) -> DataFrame:
    """One row per matched key, else one row per present side:
    ``key, status, order_id, pay_t, receipt_t, pay_channel``."""
    pairs = reconcile_pairs(payments, receipts, key, tolerance)
    pay, rec, matched = F.col("pay"), F.col("rec"), F.col("matched")
    null_l, null_s = F.lit(None).cast("long"), F.lit(None).cast("string")

    def row(status, order_id, pay_t, rec_t, channel):
        return F.struct(F.lit(status).alias("status"), order_id.alias("order_id"), pay_t.alias("pay_t"),
                        rec_t.alias("receipt_t"), channel.alias("pay_channel"))

    options = F.array(
        F.when(matched, row(MATCHED, pay["order_id"], pay["epoch_s"], rec["epoch_s"], rec["pay_channel"])),
        F.when(~matched & pay.isNotNull(), row(LONE_PAYMENT, pay["order_id"], pay["epoch_s"], null_l, null_s)),
        F.when(~matched & rec.isNotNull(), row(LONE_RECEIPT, null_l, null_l, rec["epoch_s"], rec["pay_channel"])))
    return pairs.select(key, F.inline(F.filter(options, lambda r: r.isNotNull())))
