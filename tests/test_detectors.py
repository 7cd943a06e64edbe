"""Failure bursts and pairs against a direct event-by-event implementation of the rule."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoplens.plans import logins

from .helpers import diff, spark_rows


def brute_bursts(rows, span=2, min_count=2):
    """rows: (key, t, seq, is_fail, user). Returns Counter of (key, t0, last, count, users)."""
    by_key = defaultdict(list)
    for key, t, seq, fail, user in rows:
        by_key[key].append((t, seq, fail, user))
    out = Counter()
    for key, events in by_key.items():
        events.sort(key=lambda e: (e[0], e[1]))
        burst = None

        def close(b):
            if b and len(b["times"]) >= min_count:
                out[(key, b["t0"], max(b["times"]), len(b["times"]), len(set(b["users"])))] += 1

        for t, _seq, fail, user in events:
            if burst is not None:
                if t <= burst["t0"] + span:
                    if fail:
                        burst["times"].append(t)
                        burst["users"].append(user)
                    else:
                        burst = None
                    continue
                close(burst)
                burst = None
            if fail:
                burst = {"t0": t, "times": [t], "users": [user]}
        close(burst)
    return out


def _login_rows(spark, folder):
    df = spark.read.parquet(f"{folder}/login_log.parquet")
    return [(r.user_id, r.ip, r.epoch_s, r.seq, r.event_type == "fail", r.user_id) for r in df.collect()]


def test_bursts_match_event_by_event_rule(spark, sf_dir):
    rows = _login_rows(spark, sf_dir)
    want = brute_bursts([(u, t, s, f, usr) for u, _ip, t, s, f, usr in rows])
    got_df = logins.login_fail_bursts(spark, sf_dir).select(
        "user_id", F.unix_seconds("first_ts"), F.unix_seconds("last_ts"), "fail_count")
    got = spark_rows(got_df)
    want_cmp = Counter({k[:4]: v for k, v in want.items()})
    assert got == want_cmp, diff(got, want_cmp)
    assert sum(got.values()) > 0


def test_bursts_by_ip_match_event_by_event_rule(spark, sf_dir):
    rows = _login_rows(spark, sf_dir)
    want = brute_bursts([(ip, t, s, f, usr) for _u, ip, t, s, f, usr in rows if ip is not None])
    got = spark_rows(logins.login_fail_bursts_by_ip(spark, sf_dir).select(
        "ip", F.unix_seconds("first_ts"), F.unix_seconds("last_ts"), "fail_count", "users"))
    assert got == want, diff(got, want)


EDGE = [
    ("fail at 0, 1, 2", [("fail", 0), ("fail", 1), ("fail", 2)], [(0, 2, 3)]),
    ("cancelled by a success at 2", [("fail", 0), ("fail", 1), ("success", 2)], []),
    ("two bursts", [("fail", 0), ("fail", 2), ("fail", 3), ("fail", 5)], [(0, 2, 2), (3, 5, 2)]),
    ("single failure", [("fail", 0)], []),
    ("success first", [("success", 0), ("fail", 0), ("fail", 1)], [(0, 1, 2)]),
    ("long streak", [("fail", t) for t in range(0, 10)], [(0, 2, 3), (3, 5, 3), (6, 8, 3)]),
    ("very long streak", [("fail", t) for t in range(0, 200)],
     [(t, t + 2, 3) for t in range(0, 198, 3)] + [(198, 199, 2)]),
    ("long streak ended by a success", [("fail", t) for t in range(0, 8)] + [("success", 8)],
     [(0, 2, 3), (3, 5, 3)]),
]


@pytest.mark.parametrize("name,events,expected", EDGE, ids=[e[0] for e in EDGE])
def test_burst_edge_cases(spark, name, events, expected):
    rows = [(7, "192.0.2.1", kind, t, i + 1) for i, (kind, t) in enumerate(events)]
    df = spark.createDataFrame(rows, "user_id long, ip string, event_type string, epoch_s long, seq long")
    got = sorted((r[0], r[1], r[2]) for r in logins.fail_bursts(df).select(
        F.unix_seconds("first_ts"), F.unix_seconds("last_ts"), "fail_count").collect())
    assert got == expected


PAIR_EDGE = [
    ("three in a row", [("fail", 0), ("fail", 1), ("fail", 2)], [(0, 1), (1, 2)]),
    ("two seconds apart", [("fail", 0), ("fail", 2)], []),
    ("success between at the same second", [("fail", 0), ("success", 0), ("fail", 1)], []),
]


@pytest.mark.parametrize("name,events,expected", PAIR_EDGE, ids=[e[0] for e in PAIR_EDGE])
def test_pair_edge_cases(spark, name, events, expected):
    rows = [(7, "192.0.2.1", kind, t, i + 1) for i, (kind, t) in enumerate(events)]
    df = spark.createDataFrame(rows, "user_id long, ip string, event_type string, epoch_s long, seq long")
    got = sorted((r[0], r[1]) for r in logins.fail_pairs(df).select(
        F.unix_seconds("first_ts"), F.unix_seconds("second_ts")).collect())
    assert got == expected


def test_empty_input_keeps_schema(spark):
    df = spark.createDataFrame([], "user_id long, ip string, event_type string, epoch_s long, seq long")
    out = logins.fail_bursts(df)
    assert out.count() == 0
    assert out.columns == ["user_id", "first_ts", "last_ts", "fail_count"]
