"""One feed of everything the shop must act on.

Alerts come from the order, receipt and ad click logs, each once it is certain by
event time. They are appended to a table. If a row that comes late disproves an alert, a
further record withdraws it, so whoever reads the feed in order always knows what stands.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import event_ts
from ..operators import quota, reconcile
from ..operators.orders import TIMEOUT_S
from ..session import ensure_utc, shared_dir
from ..streaming.closing import complete_parts
from ..streaming.follow import follow

TOLERANCE_S = 5
KEY = ["kind", "seq"]
IDS = ["order_id", "tx_id", "user_id", "ad_id"]


def _alerts(rows: DataFrame, kind: str, due: Column) -> DataFrame:
    ids = [F.col(name) if name in rows.columns else F.lit(None).cast("string" if name == "tx_id" else "long").alias(name) for name in IDS]
    return rows.select(F.lit(kind).alias("kind"), "seq", due.alias("due"), *ids)


def find_alerts(orders: DataFrame, receipts: DataFrame, clicks: DataFrame) -> DataFrame:
    """kind, seq, due (epoch seconds) and ids of every alert that the logs give rise to. Rows equal in ``seq`` are one event."""
    orders, receipts, clicks = (rows.drop("batch").distinct() for rows in (orders, receipts, clicks))
    event, at = F.struct("epoch_s", "seq", "tx_id"), F.struct("epoch_s", "seq")
    first = lambda what: F.min_by(F.when(F.col("event_type") == what, event), F.when(F.col("event_type") == what, at)).alias(what)
    per_order = orders.filter(F.col("event_type").isin("create", "pay")).groupBy("order_id").agg(first("create"), first("pay"))
    create, pay = F.col("create.epoch_s"), F.col("pay.epoch_s")
    of = lambda which: per_order.select("order_id", "create", "pay", f"{which}.*")
    unpaid = of("create").filter(create.isNotNull() & (pay.isNull() | (pay >= create + TIMEOUT_S)))
    unlogged = of("pay").filter(pay.isNotNull() & (create.isNull() | (create > pay)))

    pays = orders.filter("event_type = 'pay' AND tx_id <> ''")
    sides = (rows.select("tx_id", F.col("epoch_s").alias(f"{name}_t"), F.col("seq").alias(f"{name}_seq")) for name, rows in (("pay", pays), ("rec", receipts)))
    pairs = reconcile.interval_join(*sides, "tx_id", "pay_t", "rec_t", -TOLERANCE_S, TOLERANCE_S)
    alone = lambda rows, side: rows.join(pairs.select(F.col(f"{side}_seq").alias("seq")).distinct(), "seq", "left_anti")

    time = F.col("epoch_s")
    nth = F.row_number().over(Window.partitionBy(*quota.GROUP).orderBy("seq"))
    over = (quota.with_day(clicks).withColumn("nth", nth).filter(F.col("nth") <= quota.DAILY_LIMIT + 1)  # Spark cuts groups here
            .filter(F.col("nth") == quota.DAILY_LIMIT + 1))
    return reduce(DataFrame.unionByName, [
        _alerts(unpaid, "unpaid_order", time + TIMEOUT_S), _alerts(unlogged, "pay_without_create", time),
        _alerts(alone(pays, "pay"), "lone_payment", time + TOLERANCE_S), _alerts(alone(receipts, "rec"), "lone_receipt", time + TOLERANCE_S),
        _alerts(over, "click_quota", time)])


def alert_feed(spark: SparkSession, data_dir: str, root: str | None = None, ended: bool = True) -> DataFrame:
    """The alerts that stand, after taking what is new in the logs.

    ``root``/alerts holds the feed: one folder a run, with ``withdrawn`` records for
    alerts that no longer stand. While the input goes on (``ended=False``), an alert
    waits until every log has reached its due time.
    """
    ensure_utc(spark)
    root = root or shared_dir(spark, "alert-feed")
    feed = f"{root}/alerts"
    logs = [follow(spark, data_dir, log, root) for log in ("order_log", "receipt_log", "ad_click_log")]
    current = find_alerts(*logs)
    if not ended:
        newest = [rows.agg(F.max("epoch_s")).first()[0] for rows in logs]
        current = current.filter(F.col("due") <= (min(newest) if None not in newest else None))

    def standing(runs: dict[int, str]) -> DataFrame:
        records = spark.read.option("basePath", feed).parquet(*runs.values())
        latest = F.max_by(F.struct("withdrawn", "due", *IDS), "run").alias("latest")
        return records.groupBy(*KEY).agg(latest).select(*KEY, "latest.*").filter("NOT withdrawn").drop("withdrawn")

    runs = complete_parts(spark, feed, "run")
    known = standing(runs) if runs else current.limit(0)
    added = current.join(known, KEY, "left_anti").withColumn("withdrawn", F.lit(False))
    gone = known.join(current, KEY, "left_anti").withColumn("withdrawn", F.lit(True))
    added.unionByName(gone).write.mode("overwrite").parquet(f"{feed}/run={max(runs, default=-1) + 1}")
    return standing(complete_parts(spark, feed, "run")).select(*KEY, event_ts("due").alias("due_ts"), *IDS)


# Reference SQL (DuckDB dialect): the alerts that stand after all input.
STANDING_ALERTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_log), r AS (SELECT DISTINCT * FROM receipt_log), k AS (SELECT DISTINCT * FROM ad_click_log),
c AS (SELECT * FROM o WHERE event_type = 'create' QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY epoch_s, seq) = 1),
p AS (SELECT * FROM o WHERE event_type = 'pay' QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY epoch_s, seq) = 1),
t AS (SELECT * FROM o WHERE event_type = 'pay' AND tx_id <> ''),
a AS (
  SELECT 'unpaid_order' AS kind, seq, epoch_s + 900 AS due, order_id, tx_id, NULL::BIGINT AS user_id, NULL::BIGINT AS ad_id FROM c
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.order_id = c.order_id AND p.epoch_s < c.epoch_s + 900)
  UNION ALL SELECT 'pay_without_create', seq, epoch_s, order_id, tx_id, NULL, NULL FROM p
  WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.order_id = p.order_id AND c.epoch_s <= p.epoch_s)
  UNION ALL SELECT 'lone_payment', seq, epoch_s + 5, order_id, tx_id, NULL, NULL FROM t
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.tx_id = t.tx_id AND abs(r.epoch_s - t.epoch_s) <= 5)
  UNION ALL SELECT 'lone_receipt', seq, epoch_s + 5, NULL, tx_id, NULL, NULL FROM r
  WHERE NOT EXISTS (SELECT 1 FROM t WHERE r.tx_id = t.tx_id AND abs(r.epoch_s - t.epoch_s) <= 5)
  UNION ALL SELECT 'click_quota', seq, epoch_s, NULL, NULL, user_id, ad_id FROM
    (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, floor(epoch_s / 86400) ORDER BY seq) AS nth FROM k) WHERE nth = 101)
SELECT kind, seq, make_timestamp(due * 1000000) AS due_ts, order_id, tx_id, user_id, ad_id FROM a
"""
