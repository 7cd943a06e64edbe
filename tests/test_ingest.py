"""Ingest keeps valid rows exactly, quarantines the rest, and fails by default."""

import pytest
from pyspark.sql import types as T

from shoplens.sources import ingest
from shoplens.sources.messages import behavior_messages
from shoplens.sources.schemas import USER_BEHAVIOR
from shoplens.sources.text import ingest_delimited


def test_access_lines(spark):
    # Invented access lines, some deliberately malformed.
    lines = [
        ("192.0.2.1 - - 06/05/24:00:00:05 +0000 GET /a", 1),
        ("192.0.2.1 - - 06/05/2024:00:00:05 +0000 GET /a HTTP/1.1 200 12", 2),
        ("192.0.2.1  - - 06/05/2024:00:00:05 +0000 GET /a", 3),
        ("192.0.2.1 - - 31/02/2024:00:00:05 +0000 GET /a", 4),
        ("192.0.2.1 - - 06-05-2024 00:00:05 +0000 GET /a", 5),
        ("", 6),
        ("192.0.2.1 - - 06/05/2024:00:0", 7),
        ("192.0.2.1 u7 - 06/05/2024:23:59:59 +0000 POST /b?q=%C3%A9", 8),
        ("192.0.2.1 - - 06/05/2024:00:00:05\n +0000 GET /a", 9),
        ("192.0.2.1 - - 06/05/24:00:00:05\n +0000 GET /a", 10),
    ]
    df = spark.createDataFrame(lines, "line string, seq long")
    out = ingest.access_lines(df, on_error=ingest.QUARANTINE)
    valid = {r.seq: (r.ip, r.user_id, r.ts.isoformat(), r.method, r.url) for r in out.valid.collect()}
    assert valid == {
        1: ("192.0.2.1", "-", "2024-05-06T00:00:05", "GET", "/a"),
        2: ("192.0.2.1", "-", "2024-05-06T00:00:05", "GET", "/a"),
        8: ("192.0.2.1", "u7", "2024-05-06T23:59:59", "POST", "/b?q=%C3%A9"),
    }
    assert sorted(r.seq for r in out.rejected.collect()) == [3, 4, 5, 6, 7, 9, 10]
    with pytest.raises(Exception):
        ingest.access_lines(df).valid.collect()


def test_behavior_quarantine_and_failure(spark):
    rows = [(1, 2, 3, "pv", 10, 1), (1, None, 3, "pv", 10, 2), (1, 2, None, None, 10, 3), (1, 2, 3, None, 10, 4)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, "
                                     "epoch_s long, seq long")
    out = ingest.behavior(df, on_error=ingest.QUARANTINE)
    assert sorted(r.seq for r in out.valid.collect()) == [1, 4]
    assert sorted((r.seq, r.reason) for r in out.rejected.collect()) == [(2, "item_id"), (3, "category_id")]
    with pytest.raises(Exception):
        ingest.behavior(df).valid.count()


def test_empty_transaction_id_becomes_null(spark):
    rows = [(1, "create", "", 5, 1), (1, "pay", "t1", 6, 2), (1, "create", None, 7, 3)]
    df = spark.createDataFrame(rows, "order_id long, event_type string, tx_id string, epoch_s long, seq long")
    assert [r.tx_id for r in ingest.order_events(df).valid.orderBy("seq").collect()] == [None, "t1", None]


def test_messages_round_trip(spark):
    rows = [(1, 2, 3, "pv", 10, 1), (4, 5, None, None, 11, 2), (6, 7, 8, " pv", 12, 3)]
    schema = "user_id long, item_id long, category_id int, behavior string, epoch_s long, seq long"
    df = spark.createDataFrame(rows, schema)
    msgs = behavior_messages(df)
    assert sorted(r.value for r in msgs.collect()) == ["1,2,3,pv,10", "4,5,,,11", "6,7,8, pv,12"]
    five = T.StructType(USER_BEHAVIOR.fields[:5])
    back = ingest_delimited(msgs.withColumnRenamed("value", "line"), five).valid
    assert sorted(back.collect(), key=str) == sorted(df.drop("seq").collect(), key=str)


def test_second_sixty_is_no_time(spark):
    from shoplens.functions.access import parse_lines
    lines = [f"10.0.0.1 - - 06/05/{year}:00:00:{second} +0000 GET /a" for year in ("2024", "24") for second in ("59", "60")]
    parsed = parse_lines(spark.createDataFrame(list(enumerate(lines)), "seq long, line string")).orderBy("seq").collect()
    assert [r.reason is None for r in parsed] == [True, False, True, False]
