"""Results that come out when they are final, and only then.

Each run takes what is new in the logs, and appends to a table of its own those
results that the newest event time has closed. No later run changes or repeats
them. Rows are stored by the hour of their event time, each with its arrival mark,
so a run reads only the hours that can still matter to an open result, however
long the history is.

This needs files that come in the order of ``seq``, as a log hands them out. A row
that comes again in a later file counts as arriving then: it is late once its
results are closed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import HOUR, floor_div
from ..sources.schemas import LOGS
from ..sources.tables import path_exists, stream_log
from .follow import arrival_marks


@dataclass(frozen=True)
class Feed:
    """A log, how its rows are read, and their integer event time."""
    log: str
    time_col: str = "epoch_s"
    units: int = 1
    read: Callable[[DataFrame], DataFrame] = lambda rows: rows


def complete_parts(spark: SparkSession, folder: str, name: str) -> dict[int, str]:
    """Folders ``<name>=<number>`` that were written to the end, by number."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not path_exists(spark, folder):
        return {}
    found = [status.getPath().toString() for status in files.listStatus(path) if status.isDirectory()]
    return {int(part.rsplit("=", 1)[1]): part for part in found if f"/{name}=" in part and path_exists(spark, f"{part}/_SUCCESS")}


def newest_times(spark: SparkSession, root: str, feed: Feed) -> dict[int, int]:
    """The newest event time of every slice that has rows: one number each."""
    parts = complete_parts(spark, f"{root}/newest-{feed.log}", "batch")
    if not parts:
        return {}
    rows = spark.read.option("basePath", f"{root}/newest-{feed.log}").parquet(*parts.values()).filter("newest IS NOT NULL")
    return {row["batch"]: row["newest"] for row in rows.collect()}


def take_new(spark: SparkSession, data_dir: str, root: str, feed: Feed, files_per_trigger: int | None = None) -> dict[int, int]:
    """Store a log's new rows with their marks; returns the newest event time of every slice."""
    def take(rows: DataFrame, batch: int) -> None:
        earlier = max((time for number, time in newest_times(spark, root, feed).items() if number < batch), default=None)
        marked = arrival_marks(feed.read(rows), feed.time_col).withColumn("m", F.greatest("m", F.lit(earlier).cast("long")))
        folder, hour = f"{root}/rows-{feed.log}/batch={batch}", floor_div(feed.time_col, HOUR * feed.units).alias("hour")
        marked.select("*", hour).write.mode("overwrite").partitionBy("hour").parquet(folder)
        newest = spark.read.schema(marked.schema).parquet(folder).agg(F.max(feed.time_col).cast("long").alias("newest"))
        newest.write.mode("overwrite").parquet(f"{root}/newest-{feed.log}/batch={batch}")

    (stream_log(spark, data_dir, feed.log, files_per_trigger).writeStream.foreachBatch(take)
     .option("checkpointLocation", f"{root}/checkpoint-{feed.log}").trigger(availableNow=True).start().awaitTermination())
    return newest_times(spark, root, feed)


def open_rows(spark: SparkSession, root: str, feed: Feed, slices: dict[int, int], since: int | None) -> DataFrame:
    """Rows from the hour of ``since`` on. Slices and hours before it are neither listed nor read."""
    folder = f"{root}/rows-{feed.log}"
    wanted = [f"{folder}/batch={number}" for number, newest in slices.items() if since is None or newest >= since]
    rows = spark.read.option("basePath", folder).parquet(*wanted)
    if since is not None:
        rows = rows.filter(F.col("hour") >= since // (HOUR * feed.units))
    return rows.drop("hour", "batch")


def close_results(spark: SparkSession, data_dir: str, root: str, feeds: list[Feed],
                  results: Callable[..., DataFrame], reach: int) -> DataFrame:
    """Append the results closed since the last run, and return all closed ones.

    ``results`` gets the rows of every feed, with their marks ``m``, and ``earlier``,
    what earlier runs closed (or None). It returns rows with ``closes``, the event
    time from which on a result can't change. That may depend only on rows of
    up to ``reach`` before, and on earlier results.
    """
    folder = f"{root}/closed"
    slices = [take_new(spark, data_dir, root, feed) for feed in feeds]
    closed = complete_parts(spark, folder, "until")
    before = max(closed, default=None)
    read = lambda parts: spark.read.option("basePath", folder).parquet(*parts.values()).drop("until") if parts else None
    if all(slices):
        now = min(max(newest.values()) for newest in slices)
        if before is None or now > before:
            since = None if before is None else before - reach
            rows = [open_rows(spark, root, feed, newest, since) for feed, newest in zip(feeds, slices)]
            found = results(*rows, earlier=read(closed)).filter(F.col("closes") <= now)
            if before is not None:
                found = found.filter(F.col("closes") > before)
            found.write.mode("overwrite").parquet(f"{folder}/until={now}")
            closed = complete_parts(spark, folder, "until")
    if not closed:
        none = [feed.read(spark.createDataFrame([], LOGS[feed.log])).withColumn("m", F.lit(None).cast("long")) for feed in feeds]
        return results(*none, earlier=None)
    return read(closed)
