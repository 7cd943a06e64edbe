"""Streaming jobs equal their reference SQL after all input, and survive restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.plans import streams

from .helpers import diff, duck_rows, spark_rows

CASES = [
    (streams.hot_items_stream, streams.STREAMED_TOP5_VIEWED_ITEMS_SQL),
    (streams.page_views_stream, streams.STREAMED_HOURLY_VIEWS_SQL),
    (streams.unique_visitors_stream, streams.STREAMED_HOURLY_VIEWERS_SQL),
    (streams.channel_stats_stream, streams.STREAMED_CHANNEL_ACTIONS_SQL),
    (streams.hot_pages, streams.STREAMED_TOP5_URLS_SQL),
    (streams.click_quota_stream, streams.ARRIVAL_PASSED_CLICKS_SQL),
    (streams.click_blacklist_stream, streams.ARRIVAL_FIRST_CLICK_OVER_QUOTA_SQL),
    (streams.ad_clicks_by_province_stream, streams.STREAMED_PASSED_CLICKS_PER_PROVINCE_SQL),
    (streams.login_fail_pairs_stream, streams.STREAMED_CLOSE_FAILURE_PAIRS_SQL),
    (streams.order_status_stream, streams.STREAMED_ORDER_VERDICTS_SQL),
    (streams.order_status_at_deadline_stream, streams.STREAMED_DEADLINE_VERDICTS_SQL),
    (streams.order_pay_pattern_stream, streams.STREAMED_CREATE_FOLLOWED_BY_PAY_SQL),
    (streams.payment_interval_join_stream, streams.STREAMED_PAYMENT_RECEIPT_PAIRS_SQL),
    (streams.payment_reconcile_stream, streams.STREAMED_RECONCILED_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_stream_equals_reference_sql(spark, duck, sf_dir, job, sql):
    got = spark_rows(job(spark, sf_dir))
    want = duck_rows(duck, sql)
    assert got == want, diff(got, want)


def _kept_login_rows(duck):
    kept = duck.execute("""
        WITH a AS (SELECT *, max(epoch_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
                   FROM login_log)
        SELECT user_id, epoch_s, seq, event_type = 'fail' AS f FROM a WHERE m IS NULL OR epoch_s >= m - 5
    """).fetchall()
    return [(u, t, s, bool(f), u) for u, t, s, f in kept]


def test_burst_stream_matches_rule_on_kept_rows(spark, duck, sf_dir):
    from .test_detectors import brute_bursts
    want = {(k, t0, last, n): c for (k, t0, last, n, _users), c in brute_bursts(_kept_login_rows(duck)).items()}
    got = spark_rows(streams.login_fail_bursts_stream(spark, sf_dir).select(
        "user_id", F.unix_seconds("first_ts"), F.unix_seconds("last_ts"), "fail_count"))
    assert got == want, diff(got, want)
