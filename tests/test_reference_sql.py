"""Every job whose result SQL can state exactly equals its reference SQL at sf0.01."""

import pytest

from shoplens.plans import access, alerts, behavior, journeys, lateness, logins, marketing, orders, payments

from .helpers import diff, duck_rows, spark_rows

CASES = [
    (behavior.hot_items, behavior.TOP5_VIEWED_ITEMS_SQL),
    (behavior.hot_items_table, behavior.TOP5_VIEWED_ITEMS_SQL),
    (behavior.hot_items_sql, behavior.TOP5_VIEWED_ITEMS_SQL),
    (behavior.sliding_item_counts, behavior.VIEWS_PER_SLIDING_HOUR_SQL),
    (behavior.item_window_rank, behavior.RANKED_VIEWS_PER_SLIDING_HOUR_SQL),
    (behavior.leaderboard_text, behavior.LEADERBOARD_TEXT_SQL),
    (behavior.hot_categories, behavior.TOP5_VIEWED_CATEGORIES_SQL),
    (behavior.hot_purchased_items, behavior.TOP5_BOUGHT_ITEMS_SQL),
    (behavior.ingest_behavior_log, behavior.VALID_BEHAVIOR_ROWS_SQL),
    (behavior.publish_behavior_log, behavior.BEHAVIOR_MESSAGES_SQL),
    (behavior.page_views, behavior.HOURLY_VIEWS_SQL),
    (behavior.unique_visitors, behavior.HOURLY_DISTINCT_VIEWERS_SQL),
    (behavior.hourly_behavior_counts, behavior.HOURLY_BEHAVIOR_ROWS_SQL),
    (logins.ingest_logins, logins.VALID_LOGINS_SQL),
    (logins.login_fail_pairs, logins.CLOSE_FAILURE_PAIRS_SQL),
    (logins.login_fail_hourly, logins.HOURLY_LOGIN_FAILURES_SQL),
    (marketing.ingest_app_events, marketing.VALID_APP_EVENTS_SQL),
    (marketing.channel_stats, marketing.CHANNEL_ACTIONS_PER_SLIDING_HOUR_SQL),
    (marketing.channel_unique_users, marketing.HOURLY_CHANNEL_USERS_SQL),
    (marketing.ingest_ad_clicks, marketing.VALID_AD_CLICKS_SQL),
    (marketing.click_quota, marketing.NUMBERED_CLICKS_SQL),
    (marketing.click_blacklist, marketing.FIRST_CLICK_OVER_QUOTA_SQL),
    (marketing.ad_clicks_by_province, marketing.PASSED_CLICKS_PER_PROVINCE_SQL),
    (marketing.click_quota_daily_summary, marketing.DAILY_QUOTA_SUMMARY_SQL),
    (marketing.top_ad_provinces, marketing.TOP5_PROVINCES_SQL),
    (orders.ingest_order_events, orders.VALID_ORDER_EVENTS_SQL),
    (orders.order_status, orders.ORDER_VERDICTS_SQL),
    (orders.order_status_at_deadline, orders.DEADLINE_VERDICTS_SQL),
    (orders.order_pay_pattern, orders.CREATE_FOLLOWED_BY_PAY_SQL),
    (orders.order_outcomes_hourly, orders.HOURLY_ORDER_OUTCOMES_SQL),
    (payments.ingest_receipts, payments.VALID_RECEIPTS_SQL),
    (payments.payment_interval_join, payments.PAYMENT_RECEIPT_PAIRS_SQL),
    (payments.payment_reconcile, payments.RECONCILED_TRANSACTIONS_SQL),
    (payments.unmatched_payments, payments.LONE_PAYMENTS_SQL),
    (payments.unmatched_receipts, payments.LONE_RECEIPTS_SQL),
    (payments.payment_match_by_channel, payments.HOURLY_CHANNEL_MATCHES_SQL),
    (access.ingest_access_log, access.VALID_ACCESS_EVENTS_SQL),
    (access.hot_pages_batch, access.TOP5_URLS_SQL),
    (access.sliding_url_counts, access.URL_REQUESTS_PER_SLIDING_WINDOW_SQL),
    (access.unique_visitors_by_url, access.HOURLY_URL_REACH_SQL),
    (alerts.alert_feed, alerts.STANDING_ALERTS_SQL),
    (access.page_flow, access.MOVES_BETWEEN_PAGES_SQL),
    (journeys.user_retention, journeys.RETURNING_USERS_SQL),
    (lateness.watermark_delays, lateness.LATENESS_BY_LOG_SQL),
    (journeys.user_sessions, journeys.VISITS_SQL),
    (journeys.item_funnel, journeys.VIEWERS_WHO_WENT_ON_SQL),
    (journeys.ad_attribution, journeys.LAST_CLICK_BEFORE_PURCHASE_SQL),
    (logins.login_break_ins, logins.GUESSED_PASSWORDS_SQL),
    (payments.settle_orders, payments.SETTLED_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_reference_sql(spark, duck, sf_dir, job, sql):
    got = spark_rows(job(spark, sf_dir))
    want = duck_rows(duck, sql)
    assert got == want, diff(got, want)


@pytest.fixture(scope="module")
def odd_dir():
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    from .conftest import duck_for
    con = duck_for(odd_dir)
    yield con
    con.close()


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_reference_sql_on_odd_rows(spark, odd_duck, odd_dir, job, sql):
    got = spark_rows(job(spark, odd_dir))
    want = duck_rows(odd_duck, sql)
    assert got == want, diff(got, want)
