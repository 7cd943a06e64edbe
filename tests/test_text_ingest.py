"""Logs written as delimited text and read back give the same rows; bad lines are caught."""

import tempfile

import pytest

from shoplens.sources import schemas
from shoplens.sources.ingest import QUARANTINE
from shoplens.sources.tables import read_log
from shoplens.sources.text import ingest_delimited, read_lines, write_delimited

from .helpers import spark_rows


@pytest.mark.parametrize("log", ["user_behavior", "ad_click_log", "login_log", "order_log", "receipt_log"])
def test_text_round_trip(spark, sf_dir, log):
    table = read_log(spark, sf_dir, log)
    fields = [f for f in schemas.LOGS[log].fields]
    folder = tempfile.mkdtemp(prefix="shoplens-text-")
    write_delimited(table, f"{folder}/{log}", [f.name for f in fields])
    back = ingest_delimited(read_lines(spark, f"{folder}/{log}"), schemas.LOGS[log], on_error=QUARANTINE)
    expected = table
    if log == "order_log":
        from pyspark.sql import functions as F
        expected = table.withColumn("tx_id", F.when(F.col("tx_id") != "", F.col("tx_id")))
    assert spark_rows(back.valid) == spark_rows(expected)
    assert back.rejected.count() == 0


def test_bad_lines(spark):
    # Invented lines: one good, one short, one with a non-numeric id.
    lines = spark.createDataFrame([("7,501,12,pv,1704067200,1",), ("7,501,12",), ("x7,501,12,pv,1704067200,2",)],
                                  "line string")
    out = ingest_delimited(lines, schemas.USER_BEHAVIOR, on_error=QUARANTINE)
    assert [tuple(r) for r in out.valid.collect()] == [(7, 501, 12, "pv", 1704067200, 1)]
    assert sorted(r.reason for r in out.rejected.collect()) == ["bad user_id", "fewer than 6 fields"]
    with pytest.raises(Exception):
        ingest_delimited(lines, schemas.USER_BEHAVIOR).valid.collect()
