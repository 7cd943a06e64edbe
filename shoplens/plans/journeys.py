"""What shoppers do over time: visits, the way from a view to a purchase, and the ads that led there.

Rows equal in ``seq`` are copies of one event and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import DAY, MINUTE, event_ts, floor_div
from ..operators import sequences
from .behavior import behavior_log
from .marketing import ad_clicks

VISIT_GAP_S = 30 * MINUTE


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's visits; more than 30 minutes without an event end a visit.

    Events in the same aligned half hour are never that far apart, so they are
    added up first. Only these sums are put in order per user, and their number
    depends on the time covered, not on how busy the user was.
    """
    events = behavior_log(spark, data_dir).select("seq", "user_id", "epoch_s", "behavior").distinct()
    spans = events.groupBy("user_id", floor_div("epoch_s", VISIT_GAP_S).alias("half_hour")).agg(
        F.min("epoch_s").alias("start"), F.max("epoch_s").alias("end"), F.count("*").alias("events"),
        F.count_if(F.col("behavior") == "pv").alias("views"), F.count_if(F.col("behavior") == "buy").alias("purchases"))
    in_order = Window.partitionBy("user_id").orderBy("half_hour")
    is_new = F.coalesce(F.col("start") - F.lag("end").over(in_order) > VISIT_GAP_S, F.lit(False))
    spans = spans.withColumn("is_new", is_new.cast("int")).withColumn("visit", F.sum("is_new").over(in_order))
    return spans.groupBy("user_id", "visit").agg(
        event_ts(F.min("start")).alias("start_ts"), event_ts(F.max("end")).alias("end_ts"), F.sum("events").alias("events"),
        F.sum("views").alias("views"), F.sum("purchases").alias("purchases")).drop("visit")


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users who first came on a day, how many came back, and bought, on each later day.

    Users are reduced to one row a day first, so what is put in order per user depends on the days covered.
    """
    days = behavior_log(spark, data_dir).groupBy("user_id", floor_div("epoch_s", DAY).alias("day")).agg(
        F.coalesce(F.bool_or(F.col("behavior") == "buy"), F.lit(False)).alias("buys"))
    since = days.withColumn("first", F.min("day").over(Window.partitionBy("user_id")))
    counts = since.groupBy("first", (F.col("day") - F.col("first")).cast("int").alias("days_later")).agg(
        F.count("*").alias("active"), F.count_if("buys").alias("buyers"))
    users = F.max(F.when(F.col("days_later") == 0, F.col("active"))).over(Window.partitionBy("first"))  # one row a day
    return counts.select(F.date_from_unix_date(F.col("first").cast("int")).alias("first_day"), "days_later",
                         users.alias("users"), "active", "buyers")


def item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: its viewers, and how many of them put it in the cart, marked or bought it after their first view."""
    when = lambda behavior: F.when(F.col("behavior") == behavior, F.col("epoch_s"))
    rows = behavior_log(spark, data_dir).filter(F.col("behavior").isin("pv", "cart", "fav", "buy"))
    users = rows.groupBy("item_id", "user_id").agg(
        F.min(when("pv")).alias("viewed"), F.max(when("cart")).alias("cart"), F.max(when("fav")).alias("fav"),
        F.max(when("buy")).alias("buy")).filter(F.col("viewed").isNotNull())
    later = lambda step: F.count_if(F.col(step) >= F.col("viewed"))
    return users.groupBy("item_id").agg(F.count("*").alias("viewers"), later("cart").alias("carted"),
                                        later("fav").alias("favoured"), later("buy").alias("bought"))


def ad_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the last ad its buyer clicked before it, or at the same second.

    Clicks and purchases form one timeline per user, along which the last click
    is carried forward. Only a second's last click can matter, so bots shrink first.
    """
    log = behavior_log(spark, data_dir).filter(F.col("behavior") == "buy")
    buys = log.select("user_id", "epoch_s", "seq", "item_id").distinct().withColumn("is_buy", F.lit(True))
    clicks = (ad_clicks(spark, data_dir).groupBy("user_id", "epoch_s")
              .agg(F.max("seq").alias("seq"), F.max_by("ad_id", "seq").alias("ad_id")).withColumn("is_buy", F.lit(False)))
    timeline = buys.unionByName(clicks, allowMissingColumns=True)
    click = F.when(~F.col("is_buy"), F.struct("ad_id", "epoch_s"))
    found = sequences.last_value(timeline, ["user_id"], ["epoch_s", "is_buy", "seq"], click, "click")
    return found.filter("is_buy").select("seq", "user_id", "item_id", event_ts("epoch_s").alias("ts"),
                                         F.col("click.ad_id").alias("ad_id"), event_ts("click.epoch_s").alias("click_ts"))


# Reference SQL (DuckDB dialect) stating what the jobs return.

# Visits: a user's events with no gap over 30 minutes.
VISITS_SQL = """
WITH e AS (SELECT DISTINCT seq, user_id, epoch_s, behavior FROM user_behavior),
g AS (SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS gap FROM e),
v AS (SELECT *, count(*) FILTER (WHERE gap > 1800) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS visit FROM g)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS start_ts, make_timestamp(max(epoch_s) * 1000000) AS end_ts,
       count(*) AS events, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'buy') AS purchases
FROM v GROUP BY user_id, visit
"""

# Viewers of each item, and those with a later cart, favourite or purchase.
VIEWERS_WHO_WENT_ON_SQL = """
WITH f AS (SELECT item_id, user_id, min(epoch_s) AS t FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2)
SELECT f.item_id, count(DISTINCT f.user_id) AS viewers,
       count(DISTINCT f.user_id) FILTER (WHERE b.behavior = 'cart') AS carted,
       count(DISTINCT f.user_id) FILTER (WHERE b.behavior = 'fav') AS favoured,
       count(DISTINCT f.user_id) FILTER (WHERE b.behavior = 'buy') AS bought
FROM f JOIN user_behavior b ON b.item_id = f.item_id AND b.user_id = f.user_id AND b.epoch_s >= f.t
GROUP BY f.item_id
"""

# Purchases with their buyer's last click up to then.
LAST_CLICK_BEFORE_PURCHASE_SQL = """
WITH b AS (SELECT DISTINCT seq, user_id, item_id, epoch_s FROM user_behavior WHERE behavior = 'buy')
SELECT b.seq, b.user_id, b.item_id, make_timestamp(b.epoch_s * 1000000) AS ts, c.ad_id,
       make_timestamp(c.epoch_s * 1000000) AS click_ts
FROM b LEFT JOIN ad_click_log c ON c.user_id = b.user_id AND c.epoch_s <= b.epoch_s
QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.epoch_s DESC, c.seq DESC) = 1
"""

# Users by the day they first came, and how many of them came and bought so many days later.
RETURNING_USERS_SQL = """
WITH d AS (SELECT user_id, floor(epoch_s / 86400)::INTEGER AS day, coalesce(bool_or(behavior = 'buy'), false) AS buys
           FROM user_behavior GROUP BY ALL),
f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first FROM d),
u AS (SELECT first, count(DISTINCT user_id) AS users FROM f GROUP BY first)
SELECT DATE '1970-01-01' + first AS first_day, day - first AS days_later, users, count(*) AS active,
       count(*) FILTER (WHERE buys) AS buyers
FROM f JOIN u USING (first) GROUP BY first, day, users
"""
