"""Side outputs: orders by verdict, settlement's follow-up tables, and results on the console."""

from collections import Counter

from shoplens.plans import orders, payments
from shoplens.sources.sinks import console

from .helpers import duck_rows, spark_rows


def test_orders_are_split_by_verdict(spark, duck, sf_dir, tmp_path):
    orders.split_by_status(orders.order_status(spark, sf_dir), str(tmp_path / "orders"))
    want = duck_rows(duck, orders.ORDER_VERDICTS_SQL)
    for status in ("paid", "timeout", "pay_without_create"):
        found = spark.read.parquet(str(tmp_path / "orders" / f"status={status}"))
        assert spark_rows(found) == Counter({(row[0], *row[2:]): n for row, n in want.items() if row[1] == status}) and found.count()


def test_settlement_writes_what_needs_a_follow_up(spark, duck, sf_dir, tmp_path):
    settled = payments.write_settlement(spark, sf_dir, str(tmp_path))
    read = lambda name: spark_rows(spark.read.parquet(str(tmp_path / name)))
    assert spark_rows(settled) == read("orders") == duck_rows(duck, payments.SETTLED_ORDERS_SQL)
    assert read("timed_out_orders") == Counter({row: n for row, n in read("orders").items() if row[1] == "timeout"})
    assert read("lone_payments") == duck_rows(duck, payments.LONE_PAYMENTS_SQL)
    assert read("lone_receipts") == duck_rows(duck, payments.LONE_RECEIPTS_SQL)


def test_console_shows_labelled_rows(spark, capfd):
    assert console(spark.createDataFrame([(1, "tea")], "n int, what string"), "orders") is None
    shown = capfd.readouterr().out
    assert "|label |n  |what|" in shown and "|orders|1  |tea |" in shown


def test_console_shows_a_stream(spark, tmp_path, capfd):
    spark.range(3).write.parquet(str(tmp_path / "in"))
    rows = spark.readStream.schema("id long").parquet(str(tmp_path / "in"))
    query = console(rows, "stream", checkpoint=str(tmp_path / "checkpoint"))
    query.processAllAvailable()
    query.stop()
    assert query.lastProgress is not None and query.exception() is None
