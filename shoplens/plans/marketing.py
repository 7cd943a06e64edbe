"""Jobs over app marketing events and ad clicks.

App events are counted per behaviour and channel, uninstalls (behaviour
exactly ``UNINSTALL``) excluded, in 1-hour windows sliding by 10 seconds;
values are compared exactly as stored and a null channel is its own
group. Ad clicks first pass the daily click quota (100 per user, ad and
UTC day) and are then counted per province in the same sliding windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import HOUR, SECOND, bucket_end, event_ts
from ..operators import quota, ranking, windows
from ..session import ensure_utc
from ..sources.tables import read_log
from .loading import loaded

SIZE_S = HOUR
SLIDE_S = 10 * SECOND
TOP_N = 5


def app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_log(spark, data_dir, "app_events")


def ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_log(spark, data_dir, "ad_click_log")


def not_uninstall():
    """Every row whose behaviour is not exactly ``UNINSTALL`` (a missing behaviour included)."""
    return F.coalesce(F.col("behavior") != F.lit("UNINSTALL"), F.lit(True))


def channel_counts(events: DataFrame, size_s: int = SIZE_S, slide_s: int = SLIDE_S) -> DataFrame:
    counts = windows.sliding_counts(events.filter(not_uninstall()), ["behavior", "channel"], "epoch_ms",
                                    size_s * 1000, slide_s * 1000)
    return counts.select(event_ts(F.col("window_end") - F.lit(size_s * 1000), 1000).alias("window_start"),
                         event_ts("window_end", 1000).alias("window_end"), "behavior", "channel", "cnt")


def channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """App actions per behaviour and channel in every hour sliding by 10 seconds."""
    return channel_counts(app_events(spark, data_dir))


def channel_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per channel per UTC hour, uninstalls excluded."""
    rows = app_events(spark, data_dir).filter(not_uninstall())
    return (rows.select(bucket_end("epoch_ms", HOUR * 1000).alias("hour_end"), "channel", "user_id")
            .groupBy("hour_end", "channel")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
            .select(event_ts("hour_end", 1000).alias("window_end"), "channel", "events", "users"))


def ingest_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid app events with millisecond ``ts``; rows lacking a field are quarantined."""
    return loaded(spark, data_dir, "app_events")


def ingest_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ad clicks with ``ts``; rows lacking a numeric field are quarantined."""
    return loaded(spark, data_dir, "ad_click_log")


def click_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click marked with its day, ordinal in its (user, ad, day) group and pass flag."""
    marked = quota.mark_quota(ad_clicks(spark, data_dir))
    return marked.select("user_id", "ad_id", "province", "city", "seq", event_ts("epoch_s").alias("ts"), "day",
                         "ordinal", "passed")


def passed_clicks(clicks: DataFrame) -> DataFrame:
    return quota.first_clicks(clicks)


def click_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """One warning per (user, ad, day) at the first click over the daily quota."""
    return quota.blacklist(ad_clicks(spark, data_dir)).select(
        "user_id", "ad_id", "day", event_ts("epoch_s").alias("ts"), "seq")


def click_quota_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: clicks, passed, dropped and blocked (user, ad) pairs."""
    return quota.daily_summary(ad_clicks(spark, data_dir))


def province_counts(passed: DataFrame) -> DataFrame:
    return windows.sliding_counts(passed.select("province", "epoch_s"), ["province"], "epoch_s", SIZE_S, SLIDE_S)


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quota-passed clicks per province in every hour sliding by 10 seconds."""
    counts = province_counts(passed_clicks(ad_clicks(spark, data_dir)))
    return counts.select(event_ts("window_end").alias("window_end"), "province", "cnt")


def top_ad_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 provinces by quota-passed clicks per sliding hour."""
    counts = province_counts(passed_clicks(ad_clicks(spark, data_dir)))
    ranked = ranking.rank_within(counts, ["window_end"], "cnt", ["province"], TOP_N)
    return ranked.select(event_ts("window_end").alias("window_end"), "rank", "province", "cnt")


# Reference SQL (DuckDB dialect) stating what the jobs return.

# App actions per behaviour and channel in the 360 sliding-hour windows (10 s slide) holding them.
CHANNEL_ACTIONS_PER_SLIDING_HOUR_SQL = """
WITH v AS (SELECT behavior, channel, epoch_ms FROM app_events WHERE behavior IS DISTINCT FROM 'UNINSTALL'),
w AS (SELECT behavior, channel, (floor(epoch_ms / 10000)::BIGINT + 1 + r.i) * 10000 AS e
      FROM v, range(360) AS r(i))
SELECT make_timestamp((e - 3600000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       behavior, channel, count(*) AS cnt
FROM w GROUP BY e, behavior, channel
"""

# Events and distinct users per channel per UTC hour.
HOURLY_CHANNEL_USERS_SQL = """
SELECT make_timestamp((floor(epoch_ms / 3600000)::BIGINT + 1) * 3600000 * 1000) AS window_end, channel,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM app_events WHERE behavior IS DISTINCT FROM 'UNINSTALL' GROUP BY 1, 2
"""

# App events with all fields present, stamped with millisecond time.
VALID_APP_EVENTS_SQL = """
SELECT user_id, behavior, channel, epoch_ms, seq, make_timestamp(epoch_ms * 1000) AS ts
FROM app_events
WHERE user_id IS NOT NULL AND behavior IS NOT NULL AND channel IS NOT NULL AND epoch_ms IS NOT NULL
"""

# Ad clicks with user, ad and time present.
VALID_AD_CLICKS_SQL = """
SELECT user_id, ad_id, province, city, epoch_s, seq, make_timestamp(epoch_s * 1000000) AS ts
FROM ad_click_log WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL
"""

# Every click numbered within its (user, ad, UTC day) by time then seq.
NUMBERED_CLICKS_SQL = """
WITH d AS (SELECT *, DATE '1970-01-01' + floor(epoch_s / 86400)::INTEGER AS day FROM ad_click_log),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY epoch_s, seq) AS ordinal FROM d)
SELECT user_id, ad_id, province, city, seq, make_timestamp(epoch_s * 1000000) AS ts, day, ordinal,
       ordinal <= 100 AS passed
FROM n
"""

# The 101st click of every (user, ad, UTC day).
FIRST_CLICK_OVER_QUOTA_SQL = """
WITH d AS (SELECT *, DATE '1970-01-01' + floor(epoch_s / 86400)::INTEGER AS day FROM ad_click_log),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY epoch_s, seq) AS ordinal FROM d)
SELECT user_id, ad_id, day, make_timestamp(epoch_s * 1000000) AS ts, seq FROM n WHERE ordinal = 101
"""

# Clicks seen, passed, dropped and blocked pairs per UTC day.
DAILY_QUOTA_SUMMARY_SQL = """
WITH g AS (SELECT DATE '1970-01-01' + floor(epoch_s / 86400)::INTEGER AS day, user_id, ad_id, count(*) AS n
           FROM ad_click_log GROUP BY 1, 2, 3)
SELECT day, sum(n)::BIGINT AS clicks, sum(least(n, 100))::BIGINT AS passed,
       sum(greatest(n - 100, 0))::BIGINT AS dropped, count(*) FILTER (WHERE n > 100) AS blocked_pairs
FROM g GROUP BY day
"""

# Quota-passed clicks per province in the 360 sliding-hour windows holding them.
PASSED_CLICKS_PER_PROVINCE_SQL = """
WITH d AS (SELECT *, DATE '1970-01-01' + floor(epoch_s / 86400)::INTEGER AS day FROM ad_click_log),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY epoch_s, seq) AS ordinal FROM d),
w AS (SELECT province, (floor(epoch_s / 10)::BIGINT + 1 + r.i) * 10 AS e
      FROM n, range(360) AS r(i) WHERE ordinal <= 100)
SELECT make_timestamp(e * 1000000) AS window_end, province, count(*) AS cnt FROM w GROUP BY e, province
"""

# The five provinces with most quota-passed clicks per sliding hour.
TOP5_PROVINCES_SQL = """
WITH d AS (SELECT *, DATE '1970-01-01' + floor(epoch_s / 86400)::INTEGER AS day FROM ad_click_log),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY epoch_s, seq) AS ordinal FROM d),
w AS (SELECT province, (floor(epoch_s / 10)::BIGINT + 1 + r.i) * 10 AS e
      FROM n, range(360) AS r(i) WHERE ordinal <= 100),
c AS (SELECT e, province, count(*) AS cnt FROM w GROUP BY e, province),
k AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, province) AS rk FROM c)
SELECT make_timestamp(e * 1000000) AS window_end, rk::INTEGER AS rank, province, cnt FROM k WHERE rk <= 5
"""
