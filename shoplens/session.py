"""Session helpers: the settings every job relies on."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Jobs compute all calendar fields (hours, days, window bounds) from epoch
# numbers, so they do not depend on the zone; the zone only affects how
# timestamps are rendered as text and handed to Python.
SESSION_ZONE = "UTC"

_made: ContextVar[list[str] | None] = ContextVar("folders made", default=None)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shoplens",
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", SESSION_ZONE)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Render timestamps in UTC, which is how every job's outputs are defined."""
    if spark.conf.get("spark.sql.session.timeZone", None) != SESSION_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_ZONE)


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder, seen by every machine, for tables that a job writes and reads again.

    It lies under ``spark.checkpoint.dir``, which on a cluster names a shared,
    fault-tolerant folder. The path is resolved by Hadoop, so one without a
    scheme lands on the cluster's default file system. Only a local session,
    whose driver and tasks share one machine, may go without the setting; it
    then gets a temporary folder. Any other session without it is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
        root = f"file://{tempfile.mkdtemp(prefix='shoplens-')}"
        context.setCheckpointDir(root)
    path = context._jvm.org.apache.hadoop.fs.Path(root.rstrip("/"), f"{purpose}-{uuid.uuid4().hex}")
    files = path.getFileSystem(context._jsc.hadoopConfiguration())
    files.mkdirs(path)
    folder = files.makeQualified(path).toString()
    if (made := _made.get()) is not None:
        made.append(folder)
    return folder


@contextmanager
def folders_made() -> Iterator[list[str]]:
    """Lists the shared folders that this thread makes inside the block, in order."""
    made: list[str] = []
    token = _made.set(made)
    try:
        yield made
    finally:
        _made.reset(token)


def remove_made(spark: SparkSession, made: list[str]) -> None:
    """Remove folders that ``folders_made`` listed, once nothing reads them any more."""
    for folder in made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def arrow_batches_of(spark: SparkSession, size: str) -> Iterator[None]:
    """Hand rows to Python in batches of about ``size`` while jobs run inside the block: long texts take much memory."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_and_read(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a shared folder and return it as read back.

    Cuts the lineage: what follows neither repeats the work before it nor
    depends on executors that may be lost.
    """
    folder = shared_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
