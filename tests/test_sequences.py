"""The chunked per-key scans equal single-window scans, whatever the chunk length."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators import sequences


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(7)
    rows = []
    seq = 0
    for _ in range(600):
        seq += 1
        row = (rng.choice([1, 2, 3, 3, 3]), rng.randrange(0, 50), seq, rng.random() < 0.4)
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    return spark.createDataFrame(rows, "k long, t long, seq long, hit boolean")


@pytest.mark.parametrize("chunk", [1, 7, 1000])
def test_scans_equal_plain_windows(spark, events, chunk):
    w = Window.partitionBy("k").orderBy("t", "seq")
    plain = events.select(
        "k", "t", "seq", "hit",
        F.lag("t").over(w).alias("prev_t"),
        F.lead("t").over(w).alias("next_t"),
        F.first(F.when(F.col("hit"), F.col("t")), ignorenulls=True).over(
            w.rowsBetween(1, Window.unboundedFollowing)).alias("match_t"),
        F.last(F.when(F.col("hit"), F.col("seq")), ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, 0)).alias("last_seq"),
        F.row_number().over(w).cast("long").alias("ord"))
    s = sequences.previous_row(events, ["k"], ["t", "seq"], ["t"], "p", chunk)
    s = sequences.next_row(s, ["k"], ["t", "seq"], ["t"], "n", chunk)
    both = sequences.neighbours(events, ["k"], ["t", "seq"], ["t"], "p", "n", chunk)
    one_pass = sorted(tuple(r) for r in both.select("k", "t", "seq", "p.t", "n.t").collect())
    lag_lead = sorted(tuple(r) for r in plain.select("k", "t", "seq", "prev_t", "next_t").collect())
    assert one_pass == lag_lead
    s = sequences.next_matching(s, ["k"], ["t", "seq"], F.col("hit"), ["t"], "m", chunk)
    s = sequences.last_value(s, ["k"], ["t", "seq"], F.when(F.col("hit"), F.col("seq")), "l", chunk)
    s = sequences.ordinal(s, ["k"], ["t", "seq"], "ord", chunk)
    got = s.select("k", "t", "seq", "hit", F.col("p.t").alias("prev_t"), F.col("n.t").alias("next_t"),
                   F.col("m.t").alias("match_t"), F.col("l").alias("last_seq"), "ord")
    # Copies tie in the order, and separate window passes may place them
    # differently, so each derived column is compared on its own.
    for col in ["prev_t", "next_t", "match_t", "last_seq", "ord"]:
        a = sorted(tuple(r) for r in plain.select("k", "t", "seq", "hit", col).collect())
        b = sorted(tuple(r) for r in got.select("k", "t", "seq", "hit", col).collect())
        assert a == b, col
