"""Fixed schemas of the shop's raw event logs.

Every log carries ``seq``, its arrival position (a log offset). A row
delivered twice keeps its ``seq``, so rows equal in ``seq`` are copies.
Time columns are epoch numbers as the producers wrote them.
"""

from pyspark.sql import types as T

USER_BEHAVIOR = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("seq", T.LongType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("seq", T.LongType()),
])

APP_EVENTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("epoch_ms", T.LongType()),
    T.StructField("seq", T.LongType()),
])

AD_CLICK_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("seq", T.LongType()),
])

LOGIN_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("seq", T.LongType()),
])

ORDER_LOG = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("seq", T.LongType()),
])

RECEIPT_LOG = T.StructType([
    T.StructField("tx_id", T.StringType()),
    T.StructField("pay_channel", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("seq", T.LongType()),
])

LOGS = {
    "user_behavior": USER_BEHAVIOR,
    "access_log": ACCESS_LOG,
    "app_events": APP_EVENTS,
    "ad_click_log": AD_CLICK_LOG,
    "login_log": LOGIN_LOG,
    "order_log": ORDER_LOG,
    "receipt_log": RECEIPT_LOG,
}

# The event-time column of each log and its unit, in units per second.
TIME_COLUMN = {
    "user_behavior": ("epoch_s", 1),
    "app_events": ("epoch_ms", 1000),
    "ad_click_log": ("epoch_s", 1),
    "login_log": ("epoch_s", 1),
    "order_log": ("epoch_s", 1),
    "receipt_log": ("epoch_s", 1),
}
