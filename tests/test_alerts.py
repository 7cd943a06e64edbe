"""The alert feed file by file: nothing too early, and what late rows disprove is withdrawn."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from shoplens.plans import alerts
from shoplens.sources.schemas import LOGS


def add(folder, log, part, rows):
    fields = [(f.name, pa.string() if f.dataType.typeName() == "string" else pa.int64()) for f in LOGS[log].fields]
    os.makedirs(folder / f"{log}.parquet", exist_ok=True)
    table = pa.Table.from_pylist([dict(zip([name for name, _ in fields], row)) for row in rows], pa.schema(fields))
    pq.write_table(table, folder / f"{log}.parquet" / f"{part}.parquet")


def test_alerts_wait_and_are_withdrawn(spark, tmp_path):
    data, root = tmp_path / "data", str(tmp_path / "root")
    clock = lambda t, seq: [(1, 1, "p", None, t, seq)]  # a click that only moves the time on
    run = lambda ended=False: {(r.kind, r.seq) for r in alerts.alert_feed(spark, str(data), root, ended).collect()}
    add(data, "order_log", 0, [(1, "create", None, 1000, 1), (2, "pay", "a", 1100, 2), (3, "create", None, 1200, 3)])
    add(data, "receipt_log", 0, [("b", "card", 1100, 1)])
    add(data, "ad_click_log", 0, clock(1100, 1))
    assert run() == {("pay_without_create", 2)}
    add(data, "order_log", 1, [(4, "create", None, 2000, 4)])
    add(data, "receipt_log", 1, [("c", "card", 2000, 2)])
    add(data, "ad_click_log", 1, clock(2000, 2))
    assert run() == {("pay_without_create", 2), ("lone_payment", 2), ("lone_receipt", 1), ("unpaid_order", 1)}
    # Late rows: order 1 was paid after all, and the receipt of payment a turns up.
    add(data, "order_log", 2, [(1, "pay", "", 1500, 5)])
    add(data, "receipt_log", 2, [("a", "card", 1101, 3)])
    assert run() == {("pay_without_create", 2), ("lone_receipt", 1)}
    assert run(ended=True) == {("pay_without_create", 2), ("lone_receipt", 1), ("lone_receipt", 2), ("unpaid_order", 3), ("unpaid_order", 4)}
    feed = spark.read.parquet(f"{root}/alerts")
    assert {(r.kind, r.seq) for r in feed.filter("withdrawn").collect()} == {("lone_payment", 2), ("unpaid_order", 1)}
