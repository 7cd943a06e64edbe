"""Loading the shop's logs into typed tables.

Valid rows go to one table per log, rejected rows go whole, with a reason, to
another, so that they can be repaired and loaded again. A load fails unless
both together hold as many rows as the input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import event_ts
from ..session import ensure_utc, shared_dir
from ..sources import ingest
from ..sources.schemas import LOGS
from ..sources.tables import read_log
from ..sources.text import ingest_delimited, read_lines

RULES = {
    "user_behavior": ingest.behavior,
    "access_log": ingest.access_lines,
    "app_events": ingest.app_events,
    "ad_click_log": ingest.ad_clicks,
    "login_log": ingest.logins,
    "order_log": ingest.order_events,
    "receipt_log": ingest.receipts,
}
TEXT_LOGS = ["login_log", "order_log", "ad_click_log", "receipt_log"]
EVENT_COLUMNS = ["log", "ts", "user_id", "ip", "event_type", "order_id", "tx_id", "ad_id", "province", "city", "pay_channel"]


def _store(rows: DataFrame, split: ingest.Ingested, log: str, out_dir: str) -> ingest.Ingested:
    """Write both outputs of a log, check that they add up to its rows, and return them as read back."""
    paths = [f"{out_dir}/{log}", f"{out_dir}/{log}-rejected"]
    split.write(*paths, mode="overwrite")
    stored = ingest.Ingested(*[rows.sparkSession.read.parquet(path) for path in paths])
    counts = stored.valid.count(), stored.rejected.count(), rows.count()
    if counts[0] + counts[1] != counts[2]:
        raise ValueError(f"{log}: {counts[0]} loaded and {counts[1]} rejected rows do not make {counts[2]}")
    return stored


def load_log(spark: SparkSession, data_dir: str, log: str, out_dir: str) -> ingest.Ingested:
    """Load one log into ``out_dir``: its valid rows, and the rejected ones in a table of their own."""
    ensure_utc(spark)
    rows = read_log(spark, data_dir, log)
    return _store(rows, RULES[log](rows, on_error=ingest.QUARANTINE), log, out_dir)


def loaded(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    """The valid rows of one log, loaded into a fresh shared folder."""
    return load_log(spark, data_dir, log, shared_dir(spark, "load")).valid


def load_logs(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Load all seven logs into ``out_dir``; return ``log, seq, reason`` of every rejected row."""
    rejected = []
    for log in RULES:
        rejected.append(load_log(spark, data_dir, log, out_dir).rejected.select(F.lit(log).alias("log"), "seq", "reason"))
    return reduce(DataFrame.unionByName, rejected)


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """What loading the logs rejects, loaded into a fresh shared folder."""
    return load_logs(spark, data_dir, shared_dir(spark, "load"))


def load_text_logs(spark: SparkSession, text_dir: str, out_dir: str) -> DataFrame:
    """Load login, order, ad click and receipt logs from comma-separated lines into one table of events.

    ``text_dir`` has a folder of text files per log, with its columns in order
    but for ``seq``. Numbers and a receipt's transaction id must not be empty.
    """
    ensure_utc(spark)
    events = []
    for log in TEXT_LOGS:
        schema = T.StructType([f for f in LOGS[log].fields if f.name != "seq"])
        required = [f.name for f in schema.fields if not isinstance(f.dataType, T.StringType)]
        lines = read_lines(spark, f"{text_dir}/{log}")
        split = ingest_delimited(lines, schema, on_error=ingest.QUARANTINE,
                                 required=required + (["tx_id"] if log == "receipt_log" else []))
        split = ingest.Ingested(split.valid, split.rejected.select(F.lit(log).alias("log"), "line", "reason"))
        valid = _store(lines, split, log, out_dir).valid
        events.append(valid.withColumn("log", F.lit(log)).withColumn("ts", event_ts("epoch_s")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), events).select(*EVENT_COLUMNS)


# Reference SQL (DuckDB dialect): the rows that lack what their log requires. Lines of the access log
# have other reasons, so only their positions are comparable.
ROWS_LACKING_A_COLUMN_SQL = """
SELECT 'user_behavior' AS log, seq FROM user_behavior
WHERE user_id IS NULL OR item_id IS NULL OR category_id IS NULL OR epoch_s IS NULL
UNION ALL SELECT 'app_events', seq FROM app_events
WHERE user_id IS NULL OR behavior IS NULL OR channel IS NULL OR epoch_ms IS NULL
UNION ALL SELECT 'ad_click_log', seq FROM ad_click_log WHERE user_id IS NULL OR ad_id IS NULL OR epoch_s IS NULL
UNION ALL SELECT 'login_log', seq FROM login_log WHERE user_id IS NULL OR epoch_s IS NULL
UNION ALL SELECT 'order_log', seq FROM order_log WHERE order_id IS NULL OR event_type IS NULL OR epoch_s IS NULL
UNION ALL SELECT 'receipt_log', seq FROM receipt_log WHERE tx_id IS NULL OR tx_id = '' OR epoch_s IS NULL
"""
