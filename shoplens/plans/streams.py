"""Streaming jobs: the shop's logs followed as they grow, and what follows from them.

Each job first takes what is new in its logs into tables of its own. What it
returns depends on whether the input has ended:

* It has (the default): the result over all rows taken so far, as it stands now.
  Lateness is judged per row against the rows of smaller ``seq``, so it depends neither
  on how the input is sliced into files and batches nor on restarts.
* It goes on (``ended=False``, for jobs that have this parameter): only results that
  are final by event time. Each run appends them to a table, and no later run repeats or
  changes one (see :mod:`shoplens.streaming.closing`).

Run a job again with the same ``root`` to go on where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import access as access_fn
from ..functions.time import HOUR, event_ts, utc_day
from ..operators import detectors, ranking, reconcile, windows
from ..operators import orders as order_ops
from ..operators.quota import DAILY_LIMIT
from ..session import ensure_utc, shared_dir
from ..sources.schemas import LOGS
from ..sources.tables import path_exists
from ..streaming.closing import Feed, close_results, complete_parts, open_rows, take_new
from ..streaming.follow import arrival_marks, cut_index, follow, read_slices
from ..streaming.revisions import closed_window_steps
from . import orders as order_plans

LOGIN_DISORDER_S = 5
ORDER_DISORDER_S = 0
PAGE_DISORDER_S, PAGE_LATENESS_S, PAGE_WINDOW_S = 60, 60, 600
TOLERANCE_S = 5
CLICK_GROUP = ["user_id", "ad_id", "day"]


def _root(spark: SparkSession, name: str, root: str | None) -> str:
    ensure_utc(spark)
    return root or shared_dir(spark, name)


def _marked(spark: SparkSession, data_dir: str, log: str, time_col: str, root: str) -> DataFrame:
    """All rows of a log taken so far, with their arrival mark ``m``."""
    return arrival_marks(follow(spark, data_dir, log, root), time_col)


def _kept(spark: SparkSession, data_dir: str, log: str, delay: int, root: str) -> DataFrame:
    """Rows no more than ``delay`` seconds behind those that arrived before them."""
    rows = _marked(spark, data_dir, log, "epoch_s", root)
    return rows.filter(F.col("m").isNull() | (F.col("epoch_s") >= F.col("m") - F.lit(delay))).drop("m", "batch")


def _judged(spark: SparkSession, data_dir: str, root: str, ended: bool, logs: list[str], delay: int,
            judge: Callable[..., DataFrame], reach: int) -> DataFrame:
    """What ``judge`` makes of the rows of ``logs`` that are not late.

    ``closes`` says when a result would be final if no row came late; the delay is added here.
    """
    if ended:
        return judge(*(_kept(spark, data_dir, log, delay, root) for log in logs), earlier=None)

    def results(*rows: DataFrame, earlier: DataFrame | None) -> DataFrame:
        kept = (log.filter(F.col("m").isNull() | (F.col("epoch_s") >= F.col("m") - F.lit(delay))).drop("m") for log in rows)
        # Another row of the same second may still come.
        return judge(*kept, earlier=earlier).withColumn("closes", F.col("closes") + F.lit(delay + 1))

    return close_results(spark, data_dir, f"{root}/final", [Feed(log) for log in logs], results, reach + delay + 1)


def _on_time(rows: DataFrame, keys: list[str], time_col: str, size: int, slide: int, allowance: int = 0) -> DataFrame:
    """Counts per key in windows that were open when each row arrived."""
    return windows.sliding_counts(rows, keys, time_col, size, slide, cut_index(F.col("m"), allowance, slide))


def _windows(spark: SparkSession, data_dir: str, root: str, ended: bool, feed: Feed, count: Callable[[DataFrame], DataFrame],
             size: int, allowance: int = 0) -> DataFrame:
    """What ``count`` makes of a log's rows and their marks: rows per ``window_end``, each final ``allowance`` later."""
    if ended:
        return count(arrival_marks(feed.read(follow(spark, data_dir, feed.log, root)), feed.time_col))
    results = lambda rows, earlier: count(rows).withColumn("closes", F.col("window_end") + allowance)
    return close_results(spark, data_dir, f"{root}/final", [feed], results, size + allowance)


VIEWS = Feed("user_behavior")


def _is_view() -> Column:
    return F.col("behavior") == "pv"


def hot_items_stream(spark: SparkSession, data_dir: str, root: str | None = None, ended: bool = True) -> DataFrame:
    """Top 5 viewed items per sliding hour over the behaviour stream, late views dropped."""
    def count(rows: DataFrame) -> DataFrame:
        return ranking.rank_within(_on_time(rows.filter(_is_view()), ["item_id"], "epoch_s", HOUR, 300), ["window_end"], "cnt", ["item_id"], 5)

    top = _windows(spark, data_dir, _root(spark, "hot-items-stream", root), ended, VIEWS, count, HOUR)
    return top.select(event_ts("window_end").alias("window_end"), "rank", "item_id", "cnt")


def page_views_stream(spark: SparkSession, data_dir: str, root: str | None = None, ended: bool = True) -> DataFrame:
    """Views per hour over the behaviour stream."""
    count = lambda rows: _on_time(rows.filter(_is_view()), [], "epoch_s", HOUR, HOUR)
    counts = _windows(spark, data_dir, _root(spark, "page-views-stream", root), ended, VIEWS, count, HOUR)
    return counts.select(event_ts("window_end").alias("window_end"), F.col("cnt").alias("pv"))


def unique_visitors_stream(spark: SparkSession, data_dir: str, root: str | None = None, ended: bool = True) -> DataFrame:
    """Distinct viewers per hour over the behaviour stream."""
    def count(rows: DataFrame) -> DataFrame:
        users = _on_time(rows.filter(_is_view()), ["user_id"], "epoch_s", HOUR, HOUR)  # a user has one row per hour
        return users.groupBy("window_end").agg(F.count("*").alias("uv"))

    counts = _windows(spark, data_dir, _root(spark, "visitors-stream", root), ended, VIEWS, count, HOUR)
    return counts.select(event_ts("window_end").alias("window_end"), "uv")


def channel_stats_stream(spark: SparkSession, data_dir: str, root: str | None = None, ended: bool = True) -> DataFrame:
    """App actions per behaviour and channel per sliding hour, over the app event stream."""
    def count(rows: DataFrame) -> DataFrame:
        kept = rows.filter(F.coalesce(F.col("behavior") != "UNINSTALL", F.lit(True)))
        return _on_time(kept, ["behavior", "channel"], "epoch_ms", HOUR * 1000, 10_000)

    counts = _windows(spark, data_dir, _root(spark, "channel-stats-stream", root), ended, Feed("app_events", "epoch_ms", 1000), count, HOUR * 1000)
    return counts.select(event_ts(F.col("window_end") - F.lit(HOUR * 1000), 1000).alias("window_start"),
                         event_ts("window_end", 1000).alias("window_end"), "behavior", "channel", "cnt")


def _requests(rows: DataFrame, *others: str) -> DataFrame:
    parsed = access_fn.parse_lines(rows, *others)
    return parsed.filter(F.col("reason").isNull()).select("url", F.unix_seconds("ts").alias("t"), "seq", *others)


def _page_counts(rows: DataFrame) -> DataFrame:
    """Requests per URL and window, of parsed rows with their marks."""
    return _on_time(rows, ["url"], "t", PAGE_WINDOW_S, 5, PAGE_DISORDER_S + PAGE_LATENESS_S)


def hot_pages(spark: SparkSession, data_dir: str, root: str | None = None, ended: bool = True) -> DataFrame:
    """Top 5 URLs per 10-minute window sliding by 5 s over the access stream.

    One minute of disorder plus one minute of allowed lateness: a line counts
    in a window that ended up to two minutes before the newest line seen.
    """
    count = lambda rows: ranking.rank_within(_page_counts(rows), ["window_end"], "cnt", ["url"], 5)
    top = _windows(spark, data_dir, _root(spark, "hot-pages", root), ended, Feed("access_log", "t", read=_requests), count,
                   PAGE_WINDOW_S, PAGE_DISORDER_S + PAGE_LATENESS_S)
    return top.select(event_ts("window_end").alias("window_end"), "rank", "url", "cnt")


def _numbered_clicks(clicks: DataFrame) -> DataFrame:
    """Each group's clicks up to the one over the quota, numbered as they came: by batch, then by seq.

    Spark cuts every group to that many rows before it shuffles them.
    """
    order = Window.partitionBy(*CLICK_GROUP).orderBy("batch", "seq")
    numbered = clicks.withColumn("day", utc_day("epoch_s")).withColumn("ordinal", F.row_number().over(order))
    return numbered.filter(F.col("ordinal") <= DAILY_LIMIT + 1).withColumn("ordinal", F.col("ordinal").cast("long"))


def _arriving_clicks(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The clicks numbered as they came, each slice once.

    A slice's numbers go on from those of the same days before it. So counters of a
    day are read as long as clicks of that day arrive, and never afterwards.
    """
    slices, numbered = f"{root}/ad_click_log", f"{root}/ad_click_log-derived"

    def number(batch: int) -> DataFrame:
        clicks = _numbered_clicks(read_slices(spark, slices).filter(F.col("batch") == batch)).drop("batch")
        if not path_exists(spark, f"{numbered}/batch=0"):
            return clicks
        days = [day for (day,) in clicks.select("day").distinct().collect()]
        before = read_slices(spark, numbered).filter((F.col("batch") < batch) & F.col("day").isin(days))
        counters = before.groupBy(*CLICK_GROUP).agg(F.max("ordinal").alias("so_far"))
        return (clicks.join(counters, CLICK_GROUP, "left").withColumn("ordinal", F.col("ordinal") + F.coalesce("so_far", F.lit(0)))
                .filter(F.col("ordinal") <= DAILY_LIMIT + 1).drop("so_far"))

    return follow(spark, data_dir, "ad_click_log", root, then=number)


def click_quota_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clicks among the first 100 of their user, ad and UTC day to arrive. A click passes at once, so every run adds to the rows."""
    clicks = _arriving_clicks(spark, data_dir, _root(spark, "click-quota-stream", root))
    return clicks.filter(F.col("ordinal") <= DAILY_LIMIT).select(
        "user_id", "ad_id", "province", "city", "seq", event_ts("epoch_s").alias("ts"), "day", "ordinal")


def click_blacklist_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One warning per user, ad and UTC day at the 101st arriving click."""
    clicks = _arriving_clicks(spark, data_dir, _root(spark, "click-blacklist-stream", root))
    return clicks.filter(F.col("ordinal") == DAILY_LIMIT + 1).select(
        "user_id", "ad_id", "day", event_ts("epoch_s").alias("ts"), "seq")


def ad_clicks_by_province_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Quota-passed clicks per province per sliding hour over the click stream."""
    clicks = _numbered_clicks(_marked(spark, data_dir, "ad_click_log", "epoch_s", _root(spark, "province-stream", root)))
    counts = _on_time(clicks.filter(F.col("ordinal") <= DAILY_LIMIT), ["province"], "epoch_s", HOUR, 10)
    return counts.select(event_ts("window_end").alias("window_end"), "province", "cnt")


def _is_fail() -> Column:
    return F.coalesce(F.col("event_type") == "fail", F.lit(False))


def login_fail_bursts_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Failure-burst alerts over the login stream with 5 s of allowed disorder."""
    kept = _kept(spark, data_dir, "login_log", LOGIN_DISORDER_S, _root(spark, "login-bursts-stream", root))
    found = detectors.failure_bursts(kept, "user_id", "epoch_s", "seq", _is_fail(), 2, 2)
    return found.select("user_id", event_ts("first_time").alias("first_ts"), event_ts("last_time").alias("last_ts"), "fail_count")


def login_fail_pairs_stream(spark: SparkSession, data_dir: str, root: str | None = None, ended: bool = True) -> DataFrame:
    """Close failure pairs over the login stream with 5 s of allowed disorder."""
    def judge(logins: DataFrame, earlier: DataFrame | None) -> DataFrame:
        pairs = detectors.failure_pairs(logins, "user_id", "epoch_s", "seq", _is_fail(), 2)
        return pairs.withColumn("closes", F.col("second_time"))

    found = _judged(spark, data_dir, _root(spark, "login-pairs-stream", root), ended, ["login_log"], LOGIN_DISORDER_S, judge, 2)
    return found.select("user_id", event_ts("first_time").alias("first_ts"), event_ts("second_time").alias("second_ts"),
                        "first_seq", "second_seq")


def _once(found: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Leave out orders that have had their verdict."""
    return found if earlier is None else found.join(earlier.select("order_id"), "order_id", "left_anti")


def order_status_stream(spark: SparkSession, data_dir: str, delay: int = ORDER_DISORDER_S,
                        root: str | None = None, ended: bool = True) -> DataFrame:
    """Order verdicts over the order stream, one per order, each as early as it is certain.

    While the input goes on, a pay without a create is reported without waiting
    for one that comes too late; ``create_ts`` tells of it only if it was there by then.
    """
    def judge(orders: DataFrame, earlier: DataFrame | None) -> DataFrame:
        timeout = F.col("c") + F.lit(order_ops.TIMEOUT_S - 1)
        return _once(order_ops.status(orders), earlier).withColumn("closes", F.coalesce("p", timeout))

    found = _judged(spark, data_dir, _root(spark, "order-status-stream", root), ended, ["order_log"], delay, judge, order_ops.TIMEOUT_S)
    return found.select("order_id", "status", event_ts("c").alias("create_ts"), event_ts("p").alias("pay_ts"))


def order_status_at_deadline_stream(spark: SparkSession, data_dir: str, delay: int = ORDER_DISORDER_S,
                                    root: str | None = None, ended: bool = True) -> DataFrame:
    """Order verdicts at each order's 15-minute deadline over the order stream."""
    def judge(orders: DataFrame, earlier: DataFrame | None) -> DataFrame:
        verdicts = order_ops.status_at_deadline(orders).withColumn("closes", F.col("c") + F.lit(order_ops.TIMEOUT_S))
        # An order paid before its create has no verdict, but must be remembered as long as a create may come.
        paid_first = order_ops.status(orders).filter(F.col("status") == order_ops.PAY_WITHOUT_CREATE)
        unjudged = paid_first.select("order_id", F.lit(None).cast("string").alias("status"), "c", "p", F.col("p").alias("closes"))
        return _once(verdicts.unionByName(unjudged), earlier)

    found = _judged(spark, data_dir, _root(spark, "order-deadline-stream", root), ended, ["order_log"], delay, judge, order_ops.TIMEOUT_S)
    return found.filter("status IS NOT NULL").select("order_id", "status", event_ts("c").alias("create_ts"), event_ts("p").alias("pay_ts"))


def order_pay_pattern_stream(spark: SparkSession, data_dir: str, delay: int = ORDER_DISORDER_S,
                             root: str | None = None, ended: bool = True) -> DataFrame:
    """Create-followed-by-pay within 15 minutes, or timed out, over the order stream."""
    def judge(orders: DataFrame, earlier: DataFrame | None) -> DataFrame:
        return order_ops.pay_pattern(orders).withColumn("closes", F.col("c") + F.lit(order_ops.TIMEOUT_S))

    found = _judged(spark, data_dir, _root(spark, "order-pattern-stream", root), ended, ["order_log"], delay, judge, order_ops.TIMEOUT_S)
    return found.select("order_id", event_ts("c").alias("create_ts"), "create_seq", "status", event_ts("p").alias("pay_ts"))


def _payments(orders: DataFrame) -> DataFrame:
    return orders.filter("event_type = 'pay' AND tx_id <> ''")


def payment_interval_join_stream(spark: SparkSession, data_dir: str, delay: int = 0,
                                 root: str | None = None, ended: bool = True) -> DataFrame:
    """Payment-receipt pairs within 5 s over both logs read as streams."""
    def judge(orders: DataFrame, receipts: DataFrame, earlier: DataFrame | None) -> DataFrame:
        pays = _payments(orders).select("tx_id", "order_id", F.col("epoch_s").alias("pay_t"), F.col("seq").alias("pay_seq"))
        recs = receipts.select("tx_id", F.col("epoch_s").alias("receipt_t"), F.col("seq").alias("receipt_seq"), "pay_channel")
        pairs = reconcile.interval_join(pays, recs, "tx_id", "pay_t", "receipt_t", -TOLERANCE_S, TOLERANCE_S)
        return pairs.withColumn("closes", F.greatest("pay_t", "receipt_t"))

    pairs = _judged(spark, data_dir, _root(spark, "payment-join-stream", root), ended, ["order_log", "receipt_log"], delay, judge, TOLERANCE_S)
    return pairs.select("tx_id", "order_id", event_ts("pay_t").alias("pay_ts"), "pay_seq",
                        event_ts("receipt_t").alias("receipt_ts"), "receipt_seq", "pay_channel")


def payment_reconcile_stream(spark: SparkSession, data_dir: str, delay: int = 0,
                             root: str | None = None, ended: bool = True) -> DataFrame:
    """One-to-one reconciliation over both streams; lone payments and receipts have rows of their own."""
    def judge(orders: DataFrame, receipts: DataFrame, earlier: DataFrame | None) -> DataFrame:
        pays = _payments(orders)
        if earlier is not None:  # of a transaction, only the first payment and the first receipt count
            pays = pays.join(earlier.filter("pay_t IS NOT NULL").select("tx_id"), "tx_id", "left_anti")
            receipts = receipts.join(earlier.filter("receipt_t IS NOT NULL").select("tx_id"), "tx_id", "left_anti")
        alone = F.coalesce("pay_t", "receipt_t") + F.lit(TOLERANCE_S)
        return reconcile.reconcile(pays, receipts).withColumn(
            "closes", F.when(F.col("status") == reconcile.MATCHED, F.greatest("pay_t", "receipt_t")).otherwise(alone))

    found = _judged(spark, data_dir, _root(spark, "payment-reconcile-stream", root), ended, ["order_log", "receipt_log"], delay, judge,
                    2 * TOLERANCE_S)
    return found.select("tx_id", "status", "order_id", event_ts("pay_t").alias("pay_ts"), event_ts("receipt_t").alias("receipt_ts"), "pay_channel")


def _view_counts(rows: DataFrame) -> DataFrame:
    return windows.sliding_counts(rows.filter(F.col("behavior") == "pv"), ["item_id"], "epoch_s", HOUR, 300)


def item_counts_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The per-window item view counts after merging every slice of the stream.

    Each slice adds its own counts under its own number, so a slice that is run
    again replaces them; readers sum them up. The windows a slice touched are
    those under its number.
    """
    counts = follow(spark, data_dir, "user_behavior", _root(spark, "item-counts", root), keep=_view_counts)
    total = counts.groupBy("window_end", "item_id").agg(F.sum("cnt").alias("cnt"))
    return total.select(event_ts("window_end").alias("window_end"), "item_id", "cnt")


def _contenders(panes: DataFrame, reach: int) -> DataFrame:
    """Leave out counts that can't bring an item into the top 5 of any window, from their slice on.

    In every window that holds a pane, five items have at least the fifth largest count
    of that pane and slice. An item with fewer views in all panes around isn't among them.
    """
    group = ["pane_end", "slice"]
    fifth = ranking.rank_within(panes, group, "cnt", ["item_id"], 5).filter(F.col("rank") == 5).select(*group, F.col("cnt").alias("fifth"))
    around = Window.partitionBy("item_id").orderBy("pane_end").rangeBetween(-reach, reach)
    near = panes.repartition("item_id").withColumn("near", F.sum("cnt").over(around))
    return near.join(F.broadcast(fifth), group, "left").filter(F.col("near") >= F.coalesce("fifth", F.lit(0))).drop("near", "fifth")


def hot_items_changelog(spark: SparkSession, data_dir: str, files_per_trigger: int = 1,
                        root: str | None = None) -> DataFrame:
    """Add and remove records of the hot-items ranking as each slice of ``files_per_trigger`` files changes the counts.

    Replaying them in the order of ``batch_id``, removals first, gives the ranking after any slice.
    All slices that are new are compared at once. Of earlier ones, only the counts of days
    that the new ones touch are read.
    """
    root, slide = _root(spark, "hot-items-changelog", root), 300
    reach = HOUR // slide - 1

    def keep(rows: DataFrame) -> DataFrame:
        panes = windows.pane_counts(rows.filter(_is_view()), ["slice", "item_id"], "epoch_s", slide)
        return panes.withColumn("day", utc_day(F.col("pane_end") * slide))

    def changes(batch: int) -> DataFrame:
        panes = read_slices(spark, f"{root}/user_behavior")
        new, first = panes.filter(F.col("batch") == batch), 0
        if batch:
            first = new.agg(F.min("slice")).first()[0] or 0
            shares_window = F.explode(F.array(*(utc_day((F.col("pane_end") + n) * slide) for n in (-reach, reach))))
            days = [day for (day,) in new.select(shares_window).distinct().collect()]
            # What came earlier counts as one slice, just before the new ones.
            earlier = panes.filter((F.col("batch") < batch) & F.col("day").isin(days)).withColumn("slice", F.lit(first - 1).cast("long"))
            new = new.unionByName(earlier)
        steps = _contenders(new, reach).select("item_id", "slice", "cnt", F.col("pane_end").alias("start"),
                                               (F.col("pane_end") + reach).alias("last"))
        counts = windows.counts_over_slices(steps, "item_id", slide)
        return ranking.boards_over_slices(counts, "item_id", 5, ranking.changed_rows).filter(F.col("slice") >= first)

    found = follow(spark, data_dir, "user_behavior", root, keep=keep, files_per_slice=files_per_trigger, then=changes)
    return found.select(F.col("slice").alias("batch_id"), "is_add", event_ts("window_end").alias("window_end"), "rank", "item_id", "cnt")


def _top_pages(requests: DataFrame) -> DataFrame:
    """The five most requested URLs of every window, from requests with their marks."""
    return ranking.rank_within(_page_counts(requests), ["window_end"], "cnt", ["url"], 5).select("window_end", "rank", "url", "cnt")


def _revisions_in_order(spark: SparkSession, data_dir: str, files_per_trigger: int, root: str) -> DataFrame:
    """The closed windows whose ranking each slice changes, from the lines that may still count in them."""
    feed, folder = Feed("access_log", "t", read=_requests), f"{root}/revisions"

    def revised(earlier: dict[int, int], taken: dict[int, int]) -> DataFrame:
        late = max(earlier.values()) - PAGE_DISORDER_S - PAGE_LATENESS_S if earlier else None

        def closed(slices: dict[int, int]) -> DataFrame:
            ranked = _top_pages(open_rows(spark, root, feed, slices, None if late is None else late - PAGE_WINDOW_S))
            ranked = ranked.filter(F.col("window_end") <= max(slices.values()) - PAGE_DISORDER_S)
            return ranked if late is None else ranked.filter(F.col("window_end") > late)

        now = closed(taken)
        return now.join(now.exceptAll(closed(earlier)).select("window_end").distinct(), "window_end", "left_semi") if earlier else now

    newest, taken = take_new(spark, data_dir, root, feed, files_per_trigger), {}
    done = complete_parts(spark, folder, "revision")
    for number in sorted(newest):
        earlier, taken = taken, taken | {number: newest[number]}
        if number not in done:
            revised(earlier, taken).write.mode("overwrite").parquet(f"{folder}/revision={number}")
    if newest:
        return spark.read.parquet(folder).withColumn("revision", F.col("revision").cast("long"))
    none = _requests(spark.createDataFrame([], LOGS["access_log"])).withColumn("m", F.lit(None).cast("long"))
    return _top_pages(none).withColumn("revision", F.lit(0).cast("long"))


def hot_pages_revisions(spark: SparkSession, data_dir: str, files_per_trigger: int = 1, root: str | None = None,
                        in_order: bool = False) -> DataFrame:
    """Hot-pages rankings as first emitted and as revised by late lines.

    A window's ranking comes out when lines more than a minute past its end have
    been seen, and again with each slice that changes it; ``revision`` is the
    slice. Windows still open when the input ends are not ranked yet.

    If files come in the order of ``seq``, say so with ``in_order``: a slice then
    changes only windows that late lines may still enter, and no older lines are read.
    """
    root = _root(spark, "hot-pages-revisions", root)
    if in_order:
        found = _revisions_in_order(spark, data_dir, files_per_trigger, root)
        return found.select(event_ts("window_end").alias("window_end"), "rank", "url", "cnt", "revision")

    def revised(batch: int) -> DataFrame:
        requests = read_slices(spark, f"{root}/access_log").filter(F.col("batch") <= batch)
        first = requests.filter(F.col("batch") == batch).agg(F.min("slice")).first()[0] or 0
        folder = f"{root}/window-steps"
        closed_window_steps(requests, "url", PAGE_WINDOW_S, 5, PAGE_DISORDER_S, PAGE_LATENESS_S).write.mode("overwrite").parquet(folder)
        steps = spark.read.parquet(folder)
        shrinking = steps.filter("shrinks").select(F.explode(F.sequence(F.col("start") * 5, F.col("last") * 5, F.lit(5))).alias("window_end")).distinct()
        boards = ranking.boards_over_slices(windows.counts_over_slices(steps, "url", 5), "url", 5, ranking.revised_board,
                                            None if shrinking.isEmpty() else shrinking)
        return boards.filter(F.col("slice") >= first)

    found = follow(spark, data_dir, "access_log", root, keep=lambda rows: _requests(rows, "slice"), files_per_slice=files_per_trigger, then=revised)
    return found.select(event_ts("window_end").alias("window_end"), "rank", "url", "cnt", F.col("slice").alias("revision"))


# Reference SQL (DuckDB dialect) stating what the streaming jobs return
# after all input. ``m`` is the largest event time of the rows that arrived
# earlier (smaller seq).

_MARKED_BEHAVIOR = """
WITH a AS (SELECT *, max(epoch_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM user_behavior)
"""

# Top-5 viewed items per sliding hour, a view counting only in windows ending after its mark.
STREAMED_TOP5_VIEWED_ITEMS_SQL = _MARKED_BEHAVIOR + """
, w AS (SELECT item_id, (floor(epoch_s / 300)::BIGINT + 1 + r.i) * 300 AS e, m
        FROM a, range(12) AS r(i) WHERE behavior = 'pv'),
c AS (SELECT e, item_id, count(*) AS cnt FROM w WHERE m IS NULL OR e > m GROUP BY e, item_id),
k AS (SELECT e, item_id, cnt, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS rk FROM c)
SELECT make_timestamp(e * 1000000) AS window_end, rk::INTEGER AS rank, item_id, cnt FROM k WHERE rk <= 5
"""

# Views per hour, a view counting only if its hour ends after its mark.
STREAMED_HOURLY_VIEWS_SQL = _MARKED_BEHAVIOR + """
, h AS (SELECT (floor(epoch_s / 3600)::BIGINT + 1) * 3600 AS e, m, user_id FROM a WHERE behavior = 'pv')
SELECT make_timestamp(e * 1000000) AS window_end, count(*) AS pv FROM h WHERE m IS NULL OR e > m GROUP BY e
"""

# Distinct viewers per hour among the views kept by the same rule.
STREAMED_HOURLY_VIEWERS_SQL = _MARKED_BEHAVIOR + """
, h AS (SELECT (floor(epoch_s / 3600)::BIGINT + 1) * 3600 AS e, m, user_id FROM a WHERE behavior = 'pv')
SELECT make_timestamp(e * 1000000) AS window_end, count(DISTINCT user_id) AS uv FROM h WHERE m IS NULL OR e > m
GROUP BY e
"""

# App actions per behaviour and channel per sliding hour, kept in windows ending after the mark.
STREAMED_CHANNEL_ACTIONS_SQL = """
WITH a AS (SELECT *, max(epoch_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM app_events),
w AS (SELECT behavior, channel, (floor(epoch_ms / 10000)::BIGINT + 1 + r.i) * 10000 AS e, m
      FROM a, range(360) AS r(i) WHERE behavior IS DISTINCT FROM 'UNINSTALL')
SELECT make_timestamp((e - 3600000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       behavior, channel, count(*) AS cnt
FROM w WHERE m IS NULL OR e > m GROUP BY e, behavior, channel
"""

# Top-5 URLs per sliding 10 minutes, a valid line counting in windows ending after its mark minus 120 s.
STREAMED_TOP5_URLS_SQL = r"""
WITH s AS (SELECT seq, string_split(line, ' ') AS f FROM access_log WHERE line IS NOT NULL AND line <> ''),
t AS (SELECT seq, f, CASE
        WHEN regexp_full_match(f[4], '\d{2}/\d{2}/\d{4}:\d{2}:\d{2}:\d{2}') THEN f[4]
        WHEN regexp_full_match(f[4], '\d{2}/\d{2}/\d{2}:\d{2}:\d{2}:\d{2}') THEN substr(f[4], 1, 6) || '20'
             || substr(f[4], 7) END AS tf
      FROM s WHERE len(f) >= 7),
e AS (SELECT f[7] AS url, epoch(try_strptime(tf, '%d/%m/%Y:%H:%M:%S'))::BIGINT AS ts, seq FROM t),
v AS (SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM e WHERE ts IS NOT NULL),
w AS (SELECT url, (floor(ts / 5)::BIGINT + 1 + r.i) * 5 AS we, m FROM v, range(120) AS r(i)),
c AS (SELECT we, url, count(*) AS cnt FROM w WHERE m IS NULL OR we > m - 120 GROUP BY we, url),
k AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, url) AS rk FROM c)
SELECT make_timestamp(we * 1000000) AS window_end, rk::INTEGER AS rank, url, cnt FROM k WHERE rk <= 5
"""

_ARRIVAL_NUMBERED_CLICKS = """
WITH a AS (SELECT *, max(epoch_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
                  DATE '1970-01-01' + floor(epoch_s / 86400)::INTEGER AS day
           FROM ad_click_log),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY seq) AS ordinal FROM a)
"""

# Clicks among the first 100 by arrival of their (user, ad, UTC day).
ARRIVAL_PASSED_CLICKS_SQL = _ARRIVAL_NUMBERED_CLICKS + """
SELECT user_id, ad_id, province, city, seq, make_timestamp(epoch_s * 1000000) AS ts, day, ordinal
FROM n WHERE ordinal <= 100
"""

# The 101st arriving click of every (user, ad, UTC day).
ARRIVAL_FIRST_CLICK_OVER_QUOTA_SQL = _ARRIVAL_NUMBERED_CLICKS + """
SELECT user_id, ad_id, day, make_timestamp(epoch_s * 1000000) AS ts, seq FROM n WHERE ordinal = 101
"""

# Arrival-quota-passed clicks per province per sliding hour, kept in windows ending after the mark.
STREAMED_PASSED_CLICKS_PER_PROVINCE_SQL = _ARRIVAL_NUMBERED_CLICKS + """
, w AS (SELECT province, (floor(epoch_s / 10)::BIGINT + 1 + r.i) * 10 AS e, m
        FROM n, range(360) AS r(i) WHERE ordinal <= 100)
SELECT make_timestamp(e * 1000000) AS window_end, province, count(*) AS cnt FROM w WHERE m IS NULL OR e > m
GROUP BY e, province
"""

_KEPT_LOGINS = """
WITH a AS (SELECT *, max(epoch_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM login_log),
k AS (SELECT * FROM a WHERE m IS NULL OR epoch_s >= m - 5)
"""

# Close failure pairs among the login rows not more than 5 s late.
STREAMED_CLOSE_FAILURE_PAIRS_SQL = _KEPT_LOGINS + """
, l AS (
  SELECT user_id, epoch_s, seq, coalesce(event_type = 'fail', false) AS f,
         lag(epoch_s) OVER w AS pe, lag(seq) OVER w AS ps, lag(coalesce(event_type = 'fail', false)) OVER w AS pf
  FROM k WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq))
SELECT user_id, make_timestamp(pe * 1000000) AS first_ts, make_timestamp(epoch_s * 1000000) AS second_ts,
       ps AS first_seq, seq AS second_seq
FROM l WHERE f AND pf AND epoch_s - pe < 2
"""

_KEPT_ORDERS = """
WITH a AS (SELECT *, max(epoch_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM order_log),
order_log_kept AS (SELECT * FROM a WHERE m IS NULL OR epoch_s >= m)
"""


def _on_kept_orders(sql: str) -> str:
    body = sql.strip()
    assert body.startswith("WITH ")
    return _KEPT_ORDERS + ", " + body[len("WITH "):].replace("FROM order_log", "FROM order_log_kept")


# The three order verdicts over the order rows that are not late (default disorder 0 s).
STREAMED_ORDER_VERDICTS_SQL = _on_kept_orders(order_plans.ORDER_VERDICTS_SQL)
STREAMED_DEADLINE_VERDICTS_SQL = _on_kept_orders(order_plans.DEADLINE_VERDICTS_SQL)
STREAMED_CREATE_FOLLOWED_BY_PAY_SQL = _on_kept_orders(order_plans.CREATE_FOLLOWED_BY_PAY_SQL)

_KEPT_BOTH = """
WITH ao AS (SELECT *, max(epoch_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
            FROM order_log),
ar AS (SELECT *, max(epoch_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
       FROM receipt_log),
pk AS (SELECT * FROM ao WHERE (m IS NULL OR epoch_s >= m) AND event_type = 'pay' AND tx_id <> ''),
rk AS (SELECT * FROM ar WHERE m IS NULL OR epoch_s >= m)
"""

# Payment-receipt pairs within 5 s among the rows of both logs that are not late.
STREAMED_PAYMENT_RECEIPT_PAIRS_SQL = _KEPT_BOTH + """
SELECT p.tx_id, p.order_id, make_timestamp(p.epoch_s * 1000000) AS pay_ts, p.seq AS pay_seq,
       make_timestamp(r.epoch_s * 1000000) AS receipt_ts, r.seq AS receipt_seq, r.pay_channel
FROM pk p JOIN rk r ON p.tx_id = r.tx_id AND r.epoch_s BETWEEN p.epoch_s - 5 AND p.epoch_s + 5
"""

# Reconciliation on the first kept row per side by arrival.
STREAMED_RECONCILED_TRANSACTIONS_SQL = _KEPT_BOTH + """
, p AS (SELECT tx_id, order_id, epoch_s FROM pk QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY seq) = 1),
r AS (SELECT tx_id, pay_channel, epoch_s FROM rk QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY seq) = 1),
j AS (SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.epoch_s AS pt, r.epoch_s AS rt, r.pay_channel,
             p.tx_id IS NOT NULL AS has_p, r.tx_id IS NOT NULL AS has_r,
             coalesce(abs(r.epoch_s - p.epoch_s) <= 5, false) AS matched
      FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id)
SELECT tx_id, 'matched' AS status, order_id, make_timestamp(pt * 1000000) AS pay_ts,
       make_timestamp(rt * 1000000) AS receipt_ts, pay_channel FROM j WHERE matched
UNION ALL
SELECT tx_id, 'lone_payment', order_id, make_timestamp(pt * 1000000), NULL, NULL FROM j WHERE has_p AND NOT matched
UNION ALL
SELECT tx_id, 'lone_receipt', NULL, NULL, make_timestamp(rt * 1000000), pay_channel FROM j
WHERE has_r AND NOT matched
"""
