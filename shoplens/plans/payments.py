"""Payment reconciliation between order payments and provider receipts.

Payments are order events ``pay`` with a non-empty transaction id;
receipts are receipt rows. Transaction ids are compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import HOUR, MINUTE, bucket_end, event_ts
from ..operators import reconcile as rec
from ..session import ensure_utc, shared_dir
from ..sources.tables import read_log
from .loading import loaded

TOLERANCE_S = 5
PAY_WITHIN_S = 15 * MINUTE


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    orders = read_log(spark, data_dir, "order_log")
    return orders.filter((F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_log(spark, data_dir, "receipt_log")


def payment_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment paired with every receipt of its transaction within 5 s either way."""
    pays = payments(spark, data_dir).select("tx_id", "order_id", F.col("epoch_s").alias("pay_t"),
                                            F.col("seq").alias("pay_seq"))
    recs = receipts(spark, data_dir).select("tx_id", F.col("epoch_s").alias("receipt_t"),
                                            F.col("seq").alias("receipt_seq"), "pay_channel")
    pairs = rec.interval_join(pays, recs, "tx_id", "pay_t", "receipt_t", -TOLERANCE_S, TOLERANCE_S)
    return pairs.select("tx_id", "order_id", event_ts("pay_t").alias("pay_ts"), "pay_seq",
                        event_ts("receipt_t").alias("receipt_ts"), "receipt_seq", "pay_channel")


def payment_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per matched transaction, else one per present side (lone payment or receipt)."""
    out = rec.reconcile(payments(spark, data_dir), receipts(spark, data_dir), "tx_id", TOLERANCE_S)
    return out.select("tx_id", "status", "order_id", event_ts("pay_t").alias("pay_ts"),
                      event_ts("receipt_t").alias("receipt_ts"), "pay_channel")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.reconcile_pairs(payments(spark, data_dir), receipts(spark, data_dir), "tx_id", TOLERANCE_S)


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose transaction has no receipt within 5 s."""
    pairs = _pairs(spark, data_dir)
    return (pairs.filter(F.col("pay").isNotNull() & ~F.col("matched"))
            .select("tx_id", F.col("pay.order_id").alias("order_id"), event_ts("pay.epoch_s").alias("pay_ts"),
                    F.col("rec").isNotNull().alias("has_receipt")))


def unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts whose transaction has no payment within 5 s."""
    pairs = _pairs(spark, data_dir)
    return (pairs.filter(F.col("rec").isNotNull() & ~F.col("matched"))
            .select("tx_id", event_ts("rec.epoch_s").alias("receipt_ts"),
                    F.col("rec.pay_channel").alias("pay_channel"), F.col("pay").isNotNull().alias("has_payment")))


def payment_match_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour and pay channel: first receipts, how many matched, how many stayed alone."""
    pairs = _pairs(spark, data_dir).filter(F.col("rec").isNotNull())
    return (pairs.select(bucket_end("rec.epoch_s", HOUR).alias("hour_end"),
                         F.col("rec.pay_channel").alias("pay_channel"), "matched")
            .groupBy("hour_end", "pay_channel")
            .agg(F.count(F.lit(1)).alias("receipts"), F.count_if("matched").cast("long").alias("matched"))
            .select(event_ts("hour_end").alias("window_end"), "pay_channel", "receipts", "matched",
                    (F.col("receipts") - F.col("matched")).alias("lone")))


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order from creation through payment to the provider's receipts.

    ``payments`` counts an order's transactions, ``confirmed`` those with a receipt within 5 s of the payment.
    """
    ensure_utc(spark)
    log = read_log(spark, data_dir, "order_log").filter(F.col("event_type").isin("create", "pay"))
    is_pay = F.col("event_type") == "pay"
    orders = log.groupBy("order_id").agg(
        F.min(F.when(~is_pay, F.col("epoch_s"))).alias("c"), F.min(F.when(is_pay, F.col("epoch_s"))).alias("p"),
        F.count_distinct(F.when(is_pay & (F.col("tx_id") != ""), F.col("tx_id"))).alias("payments"))
    pays = payments(spark, data_dir).select("order_id", "tx_id", F.col("epoch_s").alias("pay_t")).distinct()
    recs = receipts(spark, data_dir).select("tx_id", F.col("epoch_s").alias("receipt_t")).distinct()
    confirmed = (rec.interval_join(pays, recs, "tx_id", "pay_t", "receipt_t", -TOLERANCE_S, TOLERANCE_S)
                 .groupBy("order_id").agg(F.count_distinct("tx_id").alias("confirmed")))
    c, p = F.col("c"), F.col("p")
    status = (F.when(p.isNotNull() & (c.isNull() | (c > p)), "pay_without_create")
              .when(p - c < PAY_WITHIN_S, "paid").otherwise("timeout"))
    return orders.join(confirmed, "order_id", "left").select(
        "order_id", status.alias("status"), event_ts("c").alias("create_ts"), event_ts("p").alias("pay_ts"), "payments",
        F.coalesce("confirmed", F.lit(0)).cast("long").alias("confirmed"))


def write_settlement(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the settlement of all orders and, to tables of their own, what needs a follow-up. Returns the settlement.

    Tables in ``out_dir``: ``orders``, ``timed_out_orders``, ``lone_payments``, ``lone_receipts``.
    """
    order_settlement(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/orders")
    settled = spark.read.parquet(f"{out_dir}/orders")
    follow_up = {"timed_out_orders": settled.filter(F.col("status") == "timeout"),
                 "lone_payments": unmatched_payments(spark, data_dir), "lone_receipts": unmatched_receipts(spark, data_dir)}
    for name, rows in follow_up.items():
        rows.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return settled


def settle_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """``write_settlement`` into a fresh shared folder."""
    return write_settlement(spark, data_dir, shared_dir(spark, "settlement"))


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid receipts with ``ts``; rows without a transaction id or time are quarantined."""
    return loaded(spark, data_dir, "receipt_log")


# Reference SQL (DuckDB dialect) stating what the jobs return.

# Every payment-receipt pair of a transaction within 5 s.
PAYMENT_RECEIPT_PAIRS_SQL = """
SELECT p.tx_id, p.order_id, make_timestamp(p.epoch_s * 1000000) AS pay_ts, p.seq AS pay_seq,
       make_timestamp(r.epoch_s * 1000000) AS receipt_ts, r.seq AS receipt_seq, r.pay_channel
FROM order_log p JOIN receipt_log r ON p.tx_id = r.tx_id
 AND r.epoch_s BETWEEN p.epoch_s - 5 AND p.epoch_s + 5
WHERE p.event_type = 'pay' AND p.tx_id <> ''
"""

_FIRST_SIDES = """
WITH p AS (SELECT tx_id, order_id, epoch_s FROM order_log WHERE event_type = 'pay' AND tx_id <> ''
           QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) = 1),
r AS (SELECT tx_id, pay_channel, epoch_s FROM receipt_log
      QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) = 1),
j AS (SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.epoch_s AS pt, r.epoch_s AS rt, r.pay_channel,
             p.tx_id IS NOT NULL AS has_p, r.tx_id IS NOT NULL AS has_r,
             coalesce(abs(r.epoch_s - p.epoch_s) <= 5, false) AS matched
      FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id)
"""

# First payment and first receipt per transaction, matched within 5 s or reported alone.
RECONCILED_TRANSACTIONS_SQL = _FIRST_SIDES + """
SELECT tx_id, 'matched' AS status, order_id, make_timestamp(pt * 1000000) AS pay_ts,
       make_timestamp(rt * 1000000) AS receipt_ts, pay_channel FROM j WHERE matched
UNION ALL
SELECT tx_id, 'lone_payment', order_id, make_timestamp(pt * 1000000), NULL, NULL FROM j WHERE has_p AND NOT matched
UNION ALL
SELECT tx_id, 'lone_receipt', NULL, NULL, make_timestamp(rt * 1000000), pay_channel FROM j
WHERE has_r AND NOT matched
"""

# Payments without a receipt within 5 s.
LONE_PAYMENTS_SQL = _FIRST_SIDES + """
SELECT tx_id, order_id, make_timestamp(pt * 1000000) AS pay_ts, has_r AS has_receipt FROM j
WHERE has_p AND NOT matched
"""

# Receipts without a payment within 5 s.
LONE_RECEIPTS_SQL = _FIRST_SIDES + """
SELECT tx_id, make_timestamp(rt * 1000000) AS receipt_ts, pay_channel, has_p AS has_payment FROM j
WHERE has_r AND NOT matched
"""

# First receipts per UTC hour and channel, and how many matched.
HOURLY_CHANNEL_MATCHES_SQL = _FIRST_SIDES + """
SELECT make_timestamp((floor(rt / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end, pay_channel,
       count(*) AS receipts, count(*) FILTER (WHERE matched) AS matched,
       count(*) FILTER (WHERE NOT matched) AS lone
FROM j WHERE has_r GROUP BY 1, 2
"""

# Receipts with a transaction id and time.
VALID_RECEIPTS_SQL = """
SELECT tx_id, pay_channel, epoch_s, seq, make_timestamp(epoch_s * 1000000) AS ts
FROM receipt_log WHERE tx_id IS NOT NULL AND tx_id <> '' AND epoch_s IS NOT NULL
"""

# Orders with their first create and pay, their transactions, and those with a receipt within 5 s.
SETTLED_ORDERS_SQL = """
WITH o AS (SELECT order_id, min(epoch_s) FILTER (WHERE event_type = 'create') AS c,
                  min(epoch_s) FILTER (WHERE event_type = 'pay') AS p,
                  count(DISTINCT nullif(tx_id, '')) FILTER (WHERE event_type = 'pay') AS payments
           FROM order_log WHERE event_type IN ('create', 'pay') GROUP BY order_id),
r AS (SELECT l.order_id, count(DISTINCT l.tx_id) AS confirmed
      FROM order_log l JOIN receipt_log r ON l.tx_id = r.tx_id AND abs(l.epoch_s - r.epoch_s) <= 5
      WHERE l.event_type = 'pay' AND l.tx_id <> '' GROUP BY l.order_id)
SELECT order_id, CASE WHEN p IS NOT NULL AND (c IS NULL OR c > p) THEN 'pay_without_create'
                      WHEN p - c < 900 THEN 'paid' ELSE 'timeout' END AS status,
       make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts, payments,
       coalesce(confirmed, 0) AS confirmed
FROM o LEFT JOIN r USING (order_id)
"""
