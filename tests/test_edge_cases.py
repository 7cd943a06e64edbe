"""Small hand-built inputs for the boundary rules of each operator."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators import orders, quota, reconcile, windows
from shoplens.operators.ranking import rank_within


def test_one_row_lies_in_twelve_windows(spark):
    df = spark.createDataFrame([(1, 3600)], "item_id long, epoch_s long")
    ends = sorted(r.window_end for r in windows.sliding_counts(df, ["item_id"], "epoch_s", 3600, 300).collect())
    assert ends == list(range(3900, 7201, 300))


def test_sliding_counts_equal_spark_window(spark):
    rows = [(k, t) for k in range(3) for t in range(0, 5000, 37 * (k + 1))] + [(1, 17), (1, 17), (2, 4999)]
    df = spark.createDataFrame(rows, "k long, t long")
    got = {(r.k, r.window_end, r.cnt) for r in windows.sliding_counts(df, ["k"], "t", 600, 50).collect()}
    ref = (df.withColumn("ts", F.timestamp_seconds("t")).groupBy("k", F.window("ts", "600 seconds", "50 seconds"))
           .count().select("k", F.unix_seconds("window.end").alias("e"), "count"))
    assert got == {(r.k, r.e, r["count"]) for r in ref.collect()}


def test_late_rows_leave_closed_windows(spark):
    # The row at 1000 arrived when windows up to the one ending at 1020 had closed.
    df = spark.createDataFrame([(1, 1000, 103), (1, 1010, 0)], "k long, t long, first long")
    got = {(r.window_end, r.cnt) for r in windows.sliding_counts(df, ["k"], "t", 100, 10, first_end=F.col("first")).collect()}
    assert got == {(e, 2) for e in range(1030, 1101, 10)} | {(1020, 1), (1110, 1)}


def test_equal_counts_rank_by_smallest_key(spark):
    df = spark.createDataFrame([(0, k, 3) for k in [9, 4, 7, 1, 8, 2]], "w long, item long, cnt long")
    got = [r.item for r in rank_within(df, ["w"], "cnt", ["item"], 5).orderBy("rank").collect()]
    assert got == [1, 2, 4, 7, 8]


def _clicks(spark, times):
    rows = [(7, 30, "north", "alpha", t, i + 1) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "user_id long, ad_id long, province string, city string, "
                                       "epoch_s long, seq long")


def test_hundred_clicks_pass_without_warning(spark):
    clicks = _clicks(spark, [10 * i for i in range(100)])
    assert quota.mark_quota(clicks).filter("passed").count() == 100
    assert quota.blacklist(clicks).count() == 0


def test_quota_resets_next_day(spark):
    clicks = _clicks(spark, [i for i in range(102)] + [86400 + 5])
    marked = quota.mark_quota(clicks)
    assert marked.filter("passed").count() == 101
    warnings = quota.blacklist(clicks).collect()
    assert len(warnings) == 1 and warnings[0].seq == 101
    summary = {r.day.isoformat(): (r.clicks, r.passed, r.dropped, r.blocked_pairs)
               for r in quota.daily_summary(clicks).collect()}
    assert summary == {"1970-01-01": (102, 100, 2, 1), "1970-01-02": (1, 1, 0, 0)}


def _orders(spark, events):
    rows = [(90, kind, ("t90" if kind == "pay" else None), t, i + 1) for i, (kind, t) in enumerate(events)]
    return spark.createDataFrame(rows, "order_id long, event_type string, tx_id string, epoch_s long, seq long")


ORDER_CASES = [
    ("pay at 899", [("create", 0), ("pay", 899)], ["paid"], ["paid"], ["paid"]),
    ("pay at 900", [("create", 0), ("pay", 900)], ["timeout"], ["paid"], ["timeout"]),
    ("pay only", [("pay", 0)], ["pay_without_create"], [], []),
    ("pay before create", [("pay", 0), ("create", 10)], ["pay_without_create"], [], ["timeout"]),
    ("two creates", [("create", 0), ("create", 10), ("pay", 20)], ["paid"], ["paid"], ["paid", "paid"]),
]


@pytest.mark.parametrize("name,events,early,deadline,pattern", ORDER_CASES, ids=[c[0] for c in ORDER_CASES])
def test_order_verdicts(spark, name, events, early, deadline, pattern):
    df = _orders(spark, events)
    assert [r.status for r in orders.status(df).collect()] == early
    assert [r.status for r in orders.status_at_deadline(df).collect()] == deadline
    assert sorted(r.status for r in orders.pay_pattern(df).collect()) == pattern


def _pays_and_receipts(spark, pay_t, receipt_ts):
    pays = spark.createDataFrame([("t1", 90, pay_t, 1)], "tx_id string, order_id long, epoch_s long, seq long")
    recs = spark.createDataFrame([("t1", "card", t, i + 1) for i, t in enumerate(receipt_ts)],
                                 "tx_id string, pay_channel string, epoch_s long, seq long")
    return pays, recs


@pytest.mark.parametrize("gap,matched", [(-5, True), (5, True), (6, False), (-6, False)])
def test_receipt_tolerance(spark, gap, matched):
    pays, recs = _pays_and_receipts(spark, 100, [100 + gap])
    pairs = reconcile.interval_join(pays.withColumnRenamed("epoch_s", "pt").withColumnRenamed("seq", "ps"),
                                    recs.withColumnRenamed("epoch_s", "rt").withColumnRenamed("seq", "rs"),
                                    "tx_id", "pt", "rt", -5, 5)
    assert pairs.count() == (1 if matched else 0)
    statuses = sorted(r.status for r in reconcile.reconcile(pays, recs).collect())
    assert statuses == (["matched"] if matched else ["lone_payment", "lone_receipt"])


def test_two_receipts_in_range(spark):
    pays, recs = _pays_and_receipts(spark, 100, [98, 103])
    pairs = reconcile.interval_join(pays.withColumnRenamed("epoch_s", "pt").withColumnRenamed("seq", "ps"),
                                    recs.withColumnRenamed("epoch_s", "rt").withColumnRenamed("seq", "rs"),
                                    "tx_id", "pt", "rt", -5, 5)
    assert pairs.count() == 2
    out = reconcile.reconcile(pays, recs).collect()
    assert [(r.status, r.receipt_t) for r in out] == [("matched", 98)]
