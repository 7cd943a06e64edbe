"""Security jobs over the login log.

A failure is a login row whose ``event_type`` is exactly ``fail``; every
other row is a non-failure. Events of a key are taken in (time, seq)
order, copies of a row being separate events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import HOUR, bucket_end, event_ts
from ..operators import detectors, sequences
from ..session import ensure_utc, write_and_read
from ..sources.tables import read_log
from .loading import loaded

SPAN_S = 2
MIN_FAILURES = 2


def login_log(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_log(spark, data_dir, "login_log")


def is_failure():
    return F.coalesce(F.col("event_type") == F.lit("fail"), F.lit(False))


def fail_bursts(logins: DataFrame, span: int = SPAN_S, min_count: int = MIN_FAILURES) -> DataFrame:
    """Per user: bursts of failures within ``span`` seconds not cancelled by another login event."""
    alerts = detectors.failure_bursts(logins, "user_id", "epoch_s", "seq", is_failure(), span, min_count)
    return alerts.select("user_id", event_ts("first_time").alias("first_ts"),
                         event_ts("last_time").alias("last_ts"), "fail_count")


def fail_pairs(logins: DataFrame, span: int = SPAN_S) -> DataFrame:
    pairs = detectors.failure_pairs(logins, "user_id", "epoch_s", "seq", is_failure(), span)
    return pairs.select("user_id", event_ts("first_time").alias("first_ts"),
                        event_ts("second_time").alias("second_ts"), "first_seq", "second_seq")


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users failing at least twice within 2 s with no other login event in between."""
    return fail_bursts(login_log(spark, data_dir))


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair of consecutive failed logins of a user less than 2 s apart."""
    return fail_pairs(login_log(spark, data_dir))


def login_fail_bursts_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure bursts per source address, with the number of distinct accounts tried."""
    logins = login_log(spark, data_dir).filter(F.col("ip").isNotNull())
    alerts = detectors.failure_bursts(logins, "ip", "epoch_s", "seq", is_failure(), SPAN_S, MIN_FAILURES,
                                      extra_distinct="user_id")
    return alerts.select("ip", event_ts("first_time").alias("first_ts"), event_ts("last_time").alias("last_ts"),
                         "fail_count", F.col("distinct_user_id").alias("users"))


def login_break_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful logins right after two or more rapid failures: passwords that were probably guessed.

    Rows equal in ``seq`` are one event. Each failure of the run is at most 2 s before the next event.
    The alerts are written to a table in the shared folder and read from it.
    """
    events = login_log(spark, data_dir).select("user_id", "epoch_s", "seq", "ip", "event_type").distinct()
    follows = lambda before, event: (before["event_type"] == "fail") & (event["epoch_s"] - before["epoch_s"] <= SPAN_S)
    found = sequences.runs(events, ["user_id"], ["epoch_s", "seq"], ["event_type"], follows)
    alerts = (found.withColumn("fail_count", F.col("run.position") - 1)
              .filter((F.col("event_type") == "success") & (F.col("fail_count") >= MIN_FAILURES))
              .select("seq", "user_id", "ip", event_ts("epoch_s").alias("ts"), "fail_count",
                      event_ts("run.epoch_s").alias("first_fail_ts")))
    return write_and_read(alerts, "login-break-ins")


def login_fail_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, failures and distinct failing users per UTC hour."""
    logins = login_log(spark, data_dir)
    fail = is_failure()
    return (logins.select(bucket_end("epoch_s", HOUR).alias("hour_end"), fail.alias("fail"), "user_id")
            .groupBy("hour_end")
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if("fail").cast("long").alias("failures"),
                 F.count_distinct(F.when(F.col("fail"), F.col("user_id"))).alias("failing_users"))
            .select(event_ts("hour_end").alias("window_end"), "attempts", "failures", "failing_users"))


def ingest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid login rows with ``ts``; rows lacking user or time are quarantined."""
    return loaded(spark, data_dir, "login_log")


# Reference SQL (DuckDB dialect) stating what the jobs return.

# Neighbouring failures of a user less than 2 s apart.
CLOSE_FAILURE_PAIRS_SQL = """
WITH l AS (
  SELECT user_id, epoch_s, seq, coalesce(event_type = 'fail', false) AS f,
         lag(epoch_s) OVER w AS pe, lag(seq) OVER w AS ps, lag(coalesce(event_type = 'fail', false)) OVER w AS pf
  FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq))
SELECT user_id, make_timestamp(pe * 1000000) AS first_ts, make_timestamp(epoch_s * 1000000) AS second_ts,
       ps AS first_seq, seq AS second_seq
FROM l WHERE f AND pf AND epoch_s - pe < 2
"""

# Attempts, failures and failing users per UTC hour.
HOURLY_LOGIN_FAILURES_SQL = """
SELECT make_timestamp((floor(epoch_s / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end,
       count(*) AS attempts, count(*) FILTER (WHERE event_type = 'fail') AS failures,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'fail') AS failing_users
FROM login_log GROUP BY 1
"""

# Login rows with user and time present.
VALID_LOGINS_SQL = """
SELECT user_id, ip, event_type, epoch_s, seq, make_timestamp(epoch_s * 1000000) AS ts
FROM login_log WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
"""

# Successes that end a run of two or more failures with no gap over 2 s.
GUESSED_PASSWORDS_SQL = """
WITH e AS (SELECT DISTINCT seq, user_id, ip, event_type, epoch_s FROM login_log),
p AS (SELECT *, coalesce(lag(event_type) OVER w = 'fail' AND epoch_s - lag(epoch_s) OVER w <= 2, false) AS follows
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)),
r AS (SELECT *, count(*) FILTER (WHERE NOT follows) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS run FROM p),
n AS (SELECT *, count(*) OVER g - 1 AS fail_count, min(epoch_s) OVER g AS first FROM r WINDOW g AS (PARTITION BY user_id, run))
SELECT seq, user_id, ip, make_timestamp(epoch_s * 1000000) AS ts, fail_count, make_timestamp(first * 1000000) AS first_fail_ts
FROM n WHERE event_type = 'success' AND fail_count >= 2
"""
