"""Jobs over the product behaviour log: leaderboards and traffic counts.

A view is a behaviour row whose ``behavior`` is exactly ``pv`` (case and
spaces matter, null never matches). Event time is ``epoch_s`` as a UTC
instant. Sliding leaderboards use 1-hour windows sliding by 5 minutes and
rank by count descending, then by key ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import HOUR, MINUTE, bucket_end, event_ts, floor_div
from ..operators import ranking, sketches, windows
from ..session import ensure_utc
from ..sources.tables import read_log
from .loading import loaded

HOT_SIZE = HOUR
HOT_SLIDE = 5 * MINUTE
TOP_N = 5


def behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_log(spark, data_dir, "user_behavior")


def rows_with_behavior(spark: SparkSession, data_dir: str, behavior: str = "pv") -> DataFrame:
    return behavior_log(spark, data_dir).filter(F.col("behavior") == F.lit(behavior))


def top_keys(rows: DataFrame, key: str, size: int = HOT_SIZE, slide: int = HOT_SLIDE, n: int | None = TOP_N,
             value_name: str = "cnt") -> DataFrame:
    """Per sliding window, keys ranked by row count; ``window_end, rank, key, cnt``."""
    counts = windows.sliding_counts(rows.select(key, "epoch_s"), [key], "epoch_s", size, slide)
    ranked = ranking.rank_within(counts, ["window_end"], "cnt", [key], n)
    return ranked.select(event_ts("window_end").alias("window_end"), "rank", key,
                         F.col("cnt").alias(value_name))


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 most viewed items in every hour sliding by 5 minutes."""
    return top_keys(rows_with_behavior(spark, data_dir, "pv"), "item_id")


def hot_purchased_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 most bought items in every hour sliding by 5 minutes."""
    return top_keys(rows_with_behavior(spark, data_dir, "buy"), "item_id")


def hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 most viewed categories per sliding hour; rows without a category are left out."""
    views = rows_with_behavior(spark, data_dir, "pv").filter(F.col("category_id").isNotNull())
    return top_keys(views, "category_id")


def sliding_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """View count of every item in every hour sliding by 5 minutes."""
    views = rows_with_behavior(spark, data_dir, "pv").select("item_id", "epoch_s")
    counts = windows.sliding_counts(views, ["item_id"], "epoch_s", HOT_SIZE, HOT_SLIDE)
    return counts.select(event_ts("window_end").alias("window_end"), "item_id", "cnt")


def item_window_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every viewed item of every sliding hour with its rank in that window."""
    views = rows_with_behavior(spark, data_dir, "pv").select("item_id", "epoch_s")
    counts = windows.sliding_counts(views, ["item_id"], "epoch_s", HOT_SIZE, HOT_SLIDE)
    ranked = ranking.full_rank(counts, "window_end", "cnt", "item_id")
    return ranked.select(event_ts("window_end").alias("window_end"), "item_id", "cnt", "rank")


def leaderboard_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-items leaderboard as one printable text block per window."""
    return ranking.leaderboard_text(hot_items(spark, data_dir), "item_id")


def hot_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate hot items: counts within N/1000 of exact, bounded memory per window."""
    views = rows_with_behavior(spark, data_dir, "pv").select("item_id", "epoch_s")
    top = sketches.approx_top_n(views, "item_id", "epoch_s", HOT_SIZE, HOT_SLIDE, TOP_N, 1000)
    return top.select(event_ts("window_end").alias("window_end"), "rank", "item_id", "est")


# The behaviour log as a named table with an event-time attribute.
BEHAVIOR_VIEW = "user_behavior_events"


def register_behavior_view(spark: SparkSession, data_dir: str, name: str = BEHAVIOR_VIEW) -> str:
    """Register the behaviour log with ``ts`` as a temporary view and return its name."""
    behavior_log(spark, data_dir).withColumn("ts", event_ts("epoch_s")).createOrReplaceTempView(name)
    return name


def hot_items_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot items written as table expressions over the registered behaviour table."""
    table = spark.table(register_behavior_view(spark, data_dir))
    panes = (table.filter(F.col("behavior") == "pv")
             .groupBy("item_id", F.window("ts", "5 minutes").alias("pane")).agg(F.count("*").alias("cnt"))
             .select("item_id", floor_div(F.unix_seconds("pane.end"), HOT_SLIDE).alias("pane_end"), "cnt"))
    last = F.col("pane_end") + F.lit(HOT_SIZE // HOT_SLIDE - 1)
    counts = windows.delta_plan(panes, ["item_id"], F.col("pane_end"), last)
    rank = F.row_number().over(Window.partitionBy("end_idx").orderBy(F.col("cnt").desc(), F.col("item_id")))
    return (counts.withColumn("rank", rank).filter(F.col("rank") <= TOP_N)
            .select(event_ts(F.col("end_idx") * HOT_SLIDE).alias("window_end"), "rank", "item_id", "cnt"))


# The hot-items leaderboard as one Spark SQL statement over the registered view. Views are
# counted per 5-minute pane first. A pane's count enters the hour's count at the first of its
# 12 windows and leaves it after the last; between two changes the count holds.
HOT_ITEMS_SPARK_SQL = """
WITH panes AS (
  SELECT item_id, (unix_seconds(ts) - pmod(unix_seconds(ts), 300)) DIV 300 + 1 AS pane_end, count(*) AS cnt
  FROM {view}
  WHERE behavior = 'pv'
  GROUP BY 1, 2
),
changes AS (
  SELECT item_id, t, sum(d) OVER (PARTITION BY item_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS cnt,
         lead(t) OVER (PARTITION BY item_id ORDER BY t) AS next_t
  FROM panes LATERAL VIEW stack(2, pane_end, cnt, pane_end + 12, -cnt) s AS t, d
),
counts AS (
  SELECT item_id, end_idx, cnt
  FROM changes LATERAL VIEW explode(sequence(t, next_t - 1)) e AS end_idx
  WHERE cnt > 0 AND next_t > t
),
ranked AS (
  SELECT end_idx, item_id, cnt,
         row_number() OVER (PARTITION BY end_idx ORDER BY cnt DESC, item_id ASC) AS rank
  FROM counts
)
SELECT timestamp_seconds(end_idx * 300) AS window_end, rank, item_id, cnt
FROM ranked
WHERE rank <= 5
"""


def hot_items_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot items as a single SQL statement over the registered behaviour view."""
    view = register_behavior_view(spark, data_dir)
    return spark.sql(HOT_ITEMS_SPARK_SQL.format(view=view))


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per UTC hour."""
    views = rows_with_behavior(spark, data_dir, "pv")
    return (windows.tumbling_counts(views, [], "epoch_s", HOUR)
            .select(event_ts("window_end").alias("window_end"), F.col("cnt").alias("pv")))


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct viewers per UTC hour."""
    views = rows_with_behavior(spark, data_dir, "pv")
    return (views.select(bucket_end("epoch_s", HOUR).alias("hour_end"), "user_id")
            .groupBy("hour_end").agg(F.count_distinct("user_id").alias("uv"))
            .select(event_ts("hour_end").alias("window_end"), "uv"))


def unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct viewers per hour with a fixed-size sketch per hour."""
    views = rows_with_behavior(spark, data_dir, "pv").select(bucket_end("epoch_s", HOUR).alias("hour_end"),
                                                               "user_id")
    return (sketches.approx_distinct(views, "hour_end", "user_id")
            .select(event_ts("hour_end").alias("window_end"), "uv_est"))


def hourly_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per UTC hour and behaviour value exactly as recorded (null is its own value)."""
    rows = behavior_log(spark, data_dir)
    return (windows.tumbling_counts(rows, ["behavior"], "epoch_s", HOUR)
            .select(event_ts("window_end").alias("window_end"), "behavior", "cnt"))


def ingest_behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid behaviour rows with ``ts``; rows missing a numeric field are quarantined."""
    return loaded(spark, data_dir, "user_behavior")


def publish_behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The behaviour log as keyless comma-separated messages, ready for a topic."""
    from ..sources.messages import behavior_messages
    return behavior_messages(behavior_log(spark, data_dir))


# Reference SQL (DuckDB dialect, logs registered as views under their own
# names) stating what each job returns. Tests compare the jobs with it.

# Views counted in each of the 12 one-hour windows (5-minute slide) holding them.
VIEWS_PER_SLIDING_HOUR_SQL = """
WITH v AS (SELECT item_id, epoch_s FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, (floor(epoch_s / 300)::BIGINT + 1 + r.i) * 300 AS e FROM v, range(12) AS r(i))
SELECT make_timestamp(e * 1000000) AS window_end, item_id, count(*) AS cnt FROM w GROUP BY e, item_id
"""

# Every item of every sliding hour, ranked by views descending then id.
RANKED_VIEWS_PER_SLIDING_HOUR_SQL = """
WITH v AS (SELECT item_id, epoch_s FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, (floor(epoch_s / 300)::BIGINT + 1 + r.i) * 300 AS e FROM v, range(12) AS r(i)),
c AS (SELECT e, item_id, count(*) AS cnt FROM w GROUP BY e, item_id)
SELECT make_timestamp(e * 1000000) AS window_end, item_id, cnt,
       (row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id))::INTEGER AS rank
FROM c
"""

# The five most viewed items of every sliding hour.
TOP5_VIEWED_ITEMS_SQL = """
WITH v AS (SELECT item_id, epoch_s FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, (floor(epoch_s / 300)::BIGINT + 1 + r.i) * 300 AS e FROM v, range(12) AS r(i)),
c AS (SELECT e, item_id, count(*) AS cnt FROM w GROUP BY e, item_id),
k AS (SELECT e, item_id, cnt, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS rk FROM c)
SELECT make_timestamp(e * 1000000) AS window_end, rk::INTEGER AS rank, item_id, cnt FROM k WHERE rk <= 5
"""

# The five most bought items of every sliding hour.
TOP5_BOUGHT_ITEMS_SQL = TOP5_VIEWED_ITEMS_SQL.replace("behavior = 'pv'", "behavior = 'buy'")

# The five most viewed categories of every sliding hour.
TOP5_VIEWED_CATEGORIES_SQL = """
WITH v AS (SELECT category_id, epoch_s FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL),
w AS (SELECT category_id, (floor(epoch_s / 300)::BIGINT + 1 + r.i) * 300 AS e FROM v, range(12) AS r(i)),
c AS (SELECT e, category_id, count(*) AS cnt FROM w GROUP BY e, category_id),
k AS (SELECT e, category_id, cnt, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, category_id) AS rk
      FROM c)
SELECT make_timestamp(e * 1000000) AS window_end, rk::INTEGER AS rank, category_id, cnt FROM k WHERE rk <= 5
"""

# The top-5 board of each sliding hour as text.
LEADERBOARD_TEXT_SQL = """
WITH v AS (SELECT item_id, epoch_s FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, (floor(epoch_s / 300)::BIGINT + 1 + r.i) * 300 AS e FROM v, range(12) AS r(i)),
c AS (SELECT e, item_id, count(*) AS cnt FROM w GROUP BY e, item_id),
k AS (SELECT e, item_id, cnt, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS rk FROM c)
SELECT make_timestamp(e * 1000000) AS window_end,
       'time: ' || strftime(make_timestamp(e * 1000000 - 1000), '%Y-%m-%d %H:%M:%S.%g') || chr(10)
       || string_agg('No.' || rk || ': item_id=' || item_id || ' count=' || cnt, chr(10) ORDER BY rk)
       || chr(10) || repeat('-', 29) AS board
FROM k WHERE rk <= 5 GROUP BY e
"""

# Views per UTC hour.
HOURLY_VIEWS_SQL = """
SELECT make_timestamp((floor(epoch_s / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end, count(*) AS pv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

# Distinct viewers per UTC hour.
HOURLY_DISTINCT_VIEWERS_SQL = """
SELECT make_timestamp((floor(epoch_s / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

# Rows per UTC hour and recorded behaviour value.
HOURLY_BEHAVIOR_ROWS_SQL = """
SELECT make_timestamp((floor(epoch_s / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end, behavior,
       count(*) AS cnt
FROM user_behavior GROUP BY 1, 2
"""

# Behaviour rows with all numeric fields present, stamped with their time.
VALID_BEHAVIOR_ROWS_SQL = """
SELECT user_id, item_id, category_id, behavior, epoch_s, seq, make_timestamp(epoch_s * 1000000) AS ts
FROM user_behavior
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND epoch_s IS NOT NULL
"""

# Each behaviour row as a comma-separated message.
BEHAVIOR_MESSAGES_SQL = """
SELECT coalesce(user_id::VARCHAR, '') || ',' || coalesce(item_id::VARCHAR, '') || ','
       || coalesce(category_id::VARCHAR, '') || ',' || coalesce(behavior, '') || ','
       || coalesce(epoch_s::VARCHAR, '') AS value
FROM user_behavior
"""
