"""Jobs over the raw web access log: parsing, URL leaderboards and reach.

Only lines that parse count (see :mod:`shoplens.functions.access`).
Leaderboards use 10-minute windows sliding by 5 seconds and rank URLs by
count descending, then by URL in code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import HOUR, MINUTE, SECOND, bucket_end, event_ts
from ..operators import ranking, sequences, windows
from ..session import ensure_utc
from ..sources import ingest
from ..sources.tables import read_log
from .loading import loaded

SIZE_S = 10 * MINUTE
SLIDE_S = 5 * SECOND
TOP_N = 5
VISIT_GAP_S = 30 * MINUTE


def access_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed access events (invalid lines left out)."""
    ensure_utc(spark)
    return ingest.access_lines(read_log(spark, data_dir, "access_log"), on_error=ingest.QUARANTINE).valid


def url_counts(events: DataFrame, size_s: int = SIZE_S, slide_s: int = SLIDE_S) -> DataFrame:
    rows = events.select("url", F.unix_seconds("ts").alias("t"))
    return windows.sliding_counts(rows, ["url"], "t", size_s, slide_s)


def hot_pages_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 URLs per 10-minute window sliding by 5 s over the whole log, late lines included."""
    ranked = ranking.rank_within(url_counts(access_events(spark, data_dir)), ["window_end"], "cnt", ["url"], TOP_N)
    return ranked.select(event_ts("window_end").alias("window_end"), "rank", "url", "cnt")


def sliding_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per URL in every 10-minute window sliding by 5 s."""
    counts = url_counts(access_events(spark, data_dir))
    return counts.select(event_ts("window_end").alias("window_end"), "url", "cnt")


def unique_visitors_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and distinct client addresses per URL per UTC hour."""
    events = access_events(spark, data_dir)
    return (events.select(bucket_end(F.unix_seconds("ts"), HOUR).alias("hour_end"), "url", "ip")
            .groupBy("hour_end", "url")
            .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("unique_ips"))
            .select(event_ts("hour_end").alias("window_end"), "url", "hits", "unique_ips"))


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed access events; invalid lines go to quarantine with seq, line and reason."""
    return loaded(spark, data_dir, "access_log")


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors go from each page to each next one; ``next_page`` is null where a visit ends.

    A visitor is an address, a page its URL without the query. More than 30
    minutes without a request end a visit. Rows equal in ``seq`` are one request.
    """
    page = F.substring_index("url", "?", 1).alias("page")
    requests = access_events(spark, data_dir).select("ip", F.unix_seconds("ts").alias("t"), "seq", page).distinct()
    moves = sequences.next_row(requests, ["ip"], ["t", "seq"], ["t", "page"])
    in_visit = F.col("next.t") - F.col("t") <= VISIT_GAP_S
    return (moves.select("page", F.when(in_visit, F.col("next.page")).alias("next_page"))
            .groupBy("page", "next_page").agg(F.count("*").alias("moves")))


# Reference SQL (DuckDB dialect) stating what the jobs return.

# Fields of every line with enough of them; ts is null unless its time is a real one.
PARSED_LINES_SQL = r"""
WITH s AS (SELECT seq, string_split(line, ' ') AS f FROM access_log WHERE line IS NOT NULL AND line <> ''),
t AS (SELECT seq, f, CASE
        WHEN regexp_full_match(f[4], '\d{2}/\d{2}/\d{4}:\d{2}:\d{2}:[0-5]\d') THEN f[4]
        WHEN regexp_full_match(f[4], '\d{2}/\d{2}/\d{2}:\d{2}:\d{2}:[0-5]\d') THEN substr(f[4], 1, 6) || '20'
             || substr(f[4], 7) END AS tf
      FROM s WHERE len(f) >= 7),
e AS (SELECT f[1] AS ip, f[2] AS user_id, try_strptime(tf, '%d/%m/%Y:%H:%M:%S')::TIMESTAMP AS ts, f[6] AS method,
             f[7] AS url, seq FROM t)
"""

# Parsed access events of the valid lines.
VALID_ACCESS_EVENTS_SQL = PARSED_LINES_SQL + "SELECT * FROM e WHERE ts IS NOT NULL"

# Requests per URL in the 120 ten-minute windows (5 s slide) holding them.
URL_REQUESTS_PER_SLIDING_WINDOW_SQL = PARSED_LINES_SQL + """
, w AS (SELECT url, (floor(epoch(ts) / 5)::BIGINT + 1 + r.i) * 5 AS we FROM e, range(120) AS r(i)
        WHERE ts IS NOT NULL)
SELECT make_timestamp(we * 1000000) AS window_end, url, count(*) AS cnt FROM w GROUP BY we, url
"""

# The five most requested URLs of every sliding ten-minute window.
TOP5_URLS_SQL = PARSED_LINES_SQL + """
, w AS (SELECT url, (floor(epoch(ts) / 5)::BIGINT + 1 + r.i) * 5 AS we FROM e, range(120) AS r(i)
        WHERE ts IS NOT NULL),
c AS (SELECT we, url, count(*) AS cnt FROM w GROUP BY we, url),
k AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, url) AS rk FROM c)
SELECT make_timestamp(we * 1000000) AS window_end, rk::INTEGER AS rank, url, cnt FROM k WHERE rk <= 5
"""

# Hits and distinct client addresses per URL per UTC hour.
HOURLY_URL_REACH_SQL = PARSED_LINES_SQL + """
SELECT make_timestamp((floor(epoch(ts) / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end, url,
       count(*) AS hits, count(DISTINCT ip) AS unique_ips
FROM e WHERE ts IS NOT NULL GROUP BY 1, 2
"""

# Moves from page to page within visits, by address.
MOVES_BETWEEN_PAGES_SQL = PARSED_LINES_SQL + """
, r AS (SELECT DISTINCT ip, epoch(ts)::BIGINT AS t, seq, string_split(url, '?')[1] AS page FROM e WHERE ts IS NOT NULL),
n AS (SELECT page, t, lead(t) OVER w AS nt, lead(page) OVER w AS np FROM r WINDOW w AS (PARTITION BY ip ORDER BY t, seq))
SELECT page, CASE WHEN nt - t <= 1800 THEN np END AS next_page, count(*) AS moves FROM n GROUP BY 1, 2
"""
