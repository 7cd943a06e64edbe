"""Loads keep every row: valid ones typed, rejected ones whole, both adding up to the input."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.plans import loading
from shoplens.sources import ingest

from .conftest import duck_for
from .helpers import diff, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejected_rows_of_all_logs(spark, tmp_path, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(data):
        pytest.skip("no such tables next to the scale folders")
    rejected = loading.load_logs(spark, data, str(tmp_path))
    assert rejected.filter(F.col("reason").isNull()).count() == 0
    got = spark_rows(rejected.filter("log <> 'access_log'").select("log", "seq"))
    want = duck_rows(duck_for(data), loading.ROWS_LACKING_A_COLUMN_SQL)
    assert got == want, diff(got, want)
    whole = spark.read.parquet(f"{tmp_path}/user_behavior-rejected")
    assert whole.columns == ["user_id", "item_id", "category_id", "behavior", "epoch_s", "seq", "reason"]


def test_a_load_that_loses_rows_fails(spark, tmp_path):
    rows = spark.createDataFrame([(1, 10, 1), (None, 10, 2)], "user_id long, epoch_s long, seq long")
    split = ingest.logins(rows, on_error=ingest.QUARANTINE)
    with pytest.raises(ValueError, match="1 loaded and 0 rejected rows do not make 2"):
        loading._store(rows, ingest.Ingested(split.valid, split.rejected.limit(0)), "login_log", str(tmp_path))


def test_text_lines_by_position(spark, tmp_path):
    # Invented lines, some deliberately malformed.
    lines = {
        "login_log": ["7,192.0.2.1,fail,100", "7,,success,101,more,fields", "x,192.0.2.1,fail,100", ",192.0.2.1,fail,100", "7,a"],
        "order_log": ["5,pay,t1,200", "5,create,,199", "5,create,,99999999999999999999"],
        "ad_click_log": ["7,3, north ,alpha,300"],
        "receipt_log": ["t1,card,201", ",card,202"],
    }
    for log, text in lines.items():
        (tmp_path / "in" / log).mkdir(parents=True)
        (tmp_path / "in" / log / "part").write_text("\n".join(text) + "\n")
    events = loading.load_text_logs(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    got = {(r.log, int(r.t), r.user_id, r.ip, r.event_type, r.order_id, r.tx_id, r.ad_id, r.province, r.city, r.pay_channel)
           for r in events.withColumn("t", F.unix_seconds("ts")).collect()}
    assert got == {
        ("login_log", 100, 7, "192.0.2.1", "fail", None, None, None, None, None, None),
        ("login_log", 101, 7, None, "success", None, None, None, None, None, None),
        ("order_log", 200, None, None, "pay", 5, "t1", None, None, None, None),
        ("order_log", 199, None, None, "create", 5, None, None, None, None, None),
        ("ad_click_log", 300, 7, None, None, None, None, 3, " north ", "alpha", None),
        ("receipt_log", 201, None, None, None, None, "t1", None, None, None, "card"),
    }
    bad = spark.read.parquet(str(tmp_path / "out" / "login_log-rejected"))
    assert bad.columns == ["log", "line", "reason"]
    assert {r.line for r in bad.collect()} == {"x,192.0.2.1,fail,100", ",192.0.2.1,fail,100", "7,a"}
