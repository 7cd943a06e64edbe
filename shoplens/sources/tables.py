"""Batch and streaming readers for the logs, always with their fixed schema.

A log lives as Parquet named ``<log>.parquet`` (a file or a folder of part
files) inside a data folder. Reading with the declared schema, never an
inferred one, keeps column types stable and lets Catalyst push filters and
column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import LOGS


def log_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one log as a batch DataFrame with its fixed schema."""
    return spark.read.schema(LOGS[name]).parquet(log_path(data_dir, name))


def _status(spark: SparkSession, path: str):
    """What the path's own file system says of it, null if it doesn't exist; any other failure is raised."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(path) if files.exists(path) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path) is not None


def stream_log(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read one log as a stream; a batch takes all new files unless ``files_per_trigger`` limits it.

    The file source needs a folder: when the log is a folder of part files it
    is read directly, otherwise the data folder is read with a file-name
    filter so that only this log's file is picked up. Progress is tracked by
    the streaming checkpoint, so a restarted query skips files it finished.
    """
    path = log_path(data_dir, name)
    reader = spark.readStream.schema(LOGS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    status = _status(spark, path)
    if status is not None and status.isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)
